"""A small synthetic dataset that is much dirtier than real data, with many ties and boundary values.

Timestamps cluster around month ends, a daylight saving transition and the boundaries of sessions and heart rate
windows. The data is skewed: one player has about half of all rows.
"""

import json
import random
from datetime import timedelta

from rookery.functions.results import DRAW_CODES
from rookery.schemas import TIME_CLASSES
from tests.support import (
    ABSENT,
    make_archive,
    make_archive_list,
    to_epoch_seconds,
    make_game,
    instant,
    make_fetch_log_entry,
    make_raw_game,
)

TIME_ZONES = {
    "Ada": "America/New_York",
    "ada": "Asia/Kathmandu",
    "Bo": "Europe/Berlinn",
    "Émile": "Pacific/Auckland",
    "Жора": None,
    "007": "IST",
}
PLAYERS = ["Ada"] * 6 + [*TIME_ZONES, "Ada ", "Untracked"]
OPPONENTS = ["ADA", "bo", "ÉMILE", "ЖОРА", "Cy", "cy", "Di ", "", None]
MONTHS = [(2024, 2), (2024, 3), (2024, 11), (2024, 12), (2025, 2), (2025, 3)]
ANCHOR_TIMES = [
    to_epoch_seconds("2024-02-29T23:00"),
    to_epoch_seconds("2024-03-10T06:00"),
    to_epoch_seconds("2024-11-30T23:30"),
    to_epoch_seconds("2025-03-01T00:00"),
]
PGN_SAMPLES = [
    '[ECO "C50"]\r\n\r\n1. e4 {[%clk 0:09:58.5]} 1... e5 {[%clk 0:00:59.99]} 2. Nf3 {[%clk 0:01:00]} 1-0',
    '[ECO "c50"] [ECO  "A10"] [ECO "A007"]\n1. e4 {an aside ] over\ntwo lines} e5 2. Nf3 Nc6 3. Bc4 Bc5 4. c3 Nf6 *',
    "1. d4 {[%clk 0:00:17.9]} d5 {eval 0.35} 2. c4 [never closed 3. Nc3",
    "1.e4 e5\t2. Nf3\x0bNc6 é1. 3. Bb5 {never closed a6 ½-½",
    '[Event "a {b] c}"] 1. e4 e5 2. Nf3 Nc6 3. Bc4 Nf6',
    "",
    None,
]
# Deliberately malformed response bodies.
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "null",
    "<html>busy</html>",
    '{"games": [{"url"',
    '{"games": []} trailing',
    "{'games': []}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables as lists of records."""
    rng = random.Random(seed)
    games = list(
        {
            (g["username"], g["game_id"]): g
            for g in (_random_game(rng) for _ in range(900))
        }.values()
    )
    player_months = [
        (name, *month) for name in sorted(set(PLAYERS)) for month in MONTHS
    ]
    class_options = [
        None,
        [],
        ["Bullet"],
        ["bullet", "bullet", None],
        ["daily", "rapid", "chess960"],
        list(TIME_CLASSES),
    ]
    return {
        "tracked_players": [
            {"username": name, "time_zone": zone, "time_classes": time_classes}
            for (name, zone), time_classes in zip(
                TIME_ZONES.items(), rng.sample(class_options, len(class_options))
            )
        ],
        "games": _with_duplicates(rng, games),
        "incoming_games": [
            {**_random_game_version(rng, games), "arrival_id": i}
            for i in rng.sample(range(200), 200)
        ],
        "fetch_log": [
            make_fetch_log_entry(y, m, _random_fetch_time(rng), name)
            for name, y, m in rng.sample(player_months, len(player_months) // 2)
        ],
        "archive_lists": [_random_archive_list(rng, i) for i in range(30)],
        "monthly_archives": [_random_archive(rng, i) for i in range(120)],
        "game_payloads": _with_duplicates(
            rng, [_random_payload(rng, i) for i in rng.sample(range(400), 400)]
        ),
        "daily_factors": [
            _random_factor_entry(rng, i) for i in rng.sample(range(400), 400)
        ],
        "sleep_logs": _with_duplicates(
            rng, [_random_sleep_log(rng, i) for i in range(200)]
        ),
        "heart_readings": _with_duplicates(
            rng, [_random_heart_reading(rng, i) for i in range(400)]
        ),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    duplicated_rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 20
    return rng.sample(duplicated_rows, len(duplicated_rows))


def _time(rng: random.Random) -> int:
    offset = rng.choice([0, 1, 599, 600, 3_599, 3_600, 3_601, 7_200, 7_202, 40_000])
    return (
        rng.choice(ANCHOR_TIMES)
        + rng.choice([-7, -1, 0, 0, 0, 1, 2, 8]) * 86_400
        + offset
    )


def _random_fetch_time(rng: random.Random) -> int:
    return to_epoch_seconds(
        rng.choice(["2024-03-01", "2024-04-01", "2024-12-01", "2025-03-01"])
    ) + rng.choice([-1, 0, 5])


def _random_game(rng: random.Random) -> dict:
    return make_game(
        rng.randrange(700) if rng.random() < 0.97 else "",
        rng.choice(PLAYERS),
        _time(rng) if rng.random() < 0.98 else 0,
        rng.choice(["win", "win", "loss", "loss", "loss", "draw"]),
        color=rng.choice(["white", "black"]),
        opponent=rng.choice(OPPONENTS),
        my_rating=rng.choice([0, 1399, 1400, 1500, 1500, 1501, 1720]),
        opponent_rating=rng.choice([0, 1400, 1500, 1601]),
        result_detail=rng.choice(["timeout", "Timeout", "resigned", "", None]),
        time_class=rng.choice([*TIME_CLASSES, "rapid", "rapid"]),
        time_control=rng.choice(
            ["600", "600", "180+2", "0", "1/86400", "600\n", "1234567890", "", None]
        ),
        eco_code=rng.choice(
            [None, None, *(f"{letter}{n}" for letter in "ABC" for n in (1, 10, 2, 20))]
        ),
        num_moves=rng.randrange(60),
        my_accuracy=rng.choice([None, None, 0.0, 61.3, 77.7, 100.0]),
        opponent_accuracy=rng.choice([None, 55.5, 90.1]),
        pgn=rng.choice(PGN_SAMPLES),
        fen=rng.choice(["8/8", "", None]),
    )


def _random_game_version(rng: random.Random, games: list[dict]) -> dict:
    existing_game = rng.choice(games[:60])
    new_game = _random_game(rng)
    updated_game = {
        **new_game,
        "username": existing_game["username"],
        "game_id": existing_game["game_id"],
    }
    return rng.choice(
        [
            existing_game,
            new_game,
            updated_game,
            {**existing_game, "my_accuracy": None, "fen": ""},
        ]
    )


def _random_side(rng: random.Random):
    if rng.random() < 0.08:
        return rng.choice([ABSENT, None, {}, {"uuid": "x"}, [1], "white"])
    return {
        "username": rng.choice([*OPPONENTS, "ADA", "ADA", 7]),
        "rating": rng.choice(
            [1500, 1234, "1499", "1499.9", 1500.7, -3.7, "unrated", True, None, [1]]
        ),
        "result": rng.choice(
            ["win", "win", "win", "WIN", "timeout", *DRAW_CODES, None, 1]
        ),
    }


def _random_raw_game(rng: random.Random):
    if rng.random() < 0.05:
        return rng.choice([None, 5, [], {}, json.dumps(make_raw_game())])

    def maybe_corrupt(value, *edge_cases):
        return value if rng.random() < 0.85 else rng.choice([ABSENT, None, *edge_cases])

    return make_raw_game(
        url=maybe_corrupt(
            f"https://example.org/game/{rng.randrange(120)}"
            + rng.choice(["", "", "//"]),
            17,
            "",
            "/",
        ),
        end_time=maybe_corrupt(_time(rng), 0, "1704067200", 1704067200.0, 1.5, True),
        time_class=maybe_corrupt(
            rng.choice([*TIME_CLASSES, "rapid", "blitz"]), "Rapid", ["rapid"]
        ),
        time_control=maybe_corrupt("600", 600),
        eco=maybe_corrupt(
            "x/openings/"
            + rng.choice(["B20-Name", "A123x", "Name", "b20", "F10", "C/openings/D4"]),
            {},
        ),
        pgn=maybe_corrupt(rng.choice(PGN_SAMPLES), 1.5),
        accuracies=maybe_corrupt(
            {"white": rng.choice([91, 80.13, "70", None]), "black": 0.1},
            [],
            {"white": False},
        ),
        white=_random_side(rng),
        black=_random_side(rng),
    )


def _random_http_status(rng: random.Random) -> int | None:
    return rng.choice([200] * 8 + [404, None])


def _random_archive_list(rng: random.Random, list_id: int) -> dict:
    malformed_urls = [
        None,
        5,
        "2024/02//",
        "x/2024/1e1",
        "x/20240000000/02",
        "x/999999999/13",
        "x/2024/ 3",
        "3",
        ["a/1/2"],
    ]
    body = rng.choice(
        [rng.sample(MONTHS, 4)] * 4
        + [json.dumps({"archives": malformed_urls}), "{}", rng.choice(MALFORMED_BODIES)]
    )
    return make_archive_list(
        list_id, body, rng.choice(sorted(set(PLAYERS))), _random_http_status(rng)
    )


def _random_archive(rng: random.Random, archive_id: int) -> dict:
    games = [_random_raw_game(rng) for _ in range(rng.randrange(12))]
    body = rng.choice(
        [games] * 5
        + [
            rng.choice(["{}", '{"games": null}', '{"games": 3}']),
            rng.choice(MALFORMED_BODIES),
        ]
    )
    return make_archive(
        archive_id,
        body,
        rng.choice(PLAYERS),
        *rng.choice(MONTHS),
        _random_fetch_time(rng),
        _random_http_status(rng),
    )


def _random_payload(rng: random.Random, payload_id: int) -> dict:
    payload = (
        json.dumps(_random_raw_game(rng), ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.95
        else rng.choice(MALFORMED_BODIES)
    )
    return {
        "payload_id": payload_id,
        "username": rng.choice(PLAYERS),
        "received_at": instant(0),
        "payload": payload,
    }


def _random_factor_entry(rng: random.Random, entry_id: int) -> dict:
    username = rng.choice(PLAYERS)
    return {
        "entry_id": entry_id,
        "username": username,
        "local_day": (
            instant(_time(rng)).date() - timedelta(rng.randrange(2))
            if rng.random() < 0.95
            else None
        ),
        "sleep_hours": (
            7.1
            if username == "Bo"
            else rng.choice([None, -0.5, 0.0, 5.9, 6.5, 7.0, 8.3, 24.0, 24.5])
        ),
        "resting_bpm": None if username == "ada" else rng.randrange(50, 70),
        "steps": rng.choice([None, 0, 4_000, 9_000, 9_001, 20_000]),
        "caffeine_mg": rng.choice([0, 0, 80, 200, None]),
    }


def _random_sleep_log(rng: random.Random, sleep_id: int) -> dict:
    woke_up = _time(rng) + rng.choice([0, 0, 0, 0.25])
    fell_asleep = woke_up - rng.choice([-60, 0, 0.25, 1, 600, 3_600, 28_800, 200_000])
    times = [
        instant(epoch_seconds) if rng.random() < 0.95 else None
        for epoch_seconds in (fell_asleep, woke_up)
    ]
    return {
        "sleep_id": sleep_id,
        "username": rng.choice(PLAYERS),
        "fell_asleep": times[0],
        "woke_up": times[1],
    }


def _random_heart_reading(rng: random.Random, reading_id: int) -> dict:
    measured_at = instant(
        _time(rng)
        + rng.choice([-600, -599.999999, -599, -300.5, -0.000001, 0, 0.000001])
    )
    bpm = rng.choice([None, 0, 60, 75, 131])
    return {
        "reading_id": reading_id,
        "username": rng.choice(PLAYERS),
        "measured_at": measured_at,
        "bpm": bpm,
    }
