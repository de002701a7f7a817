"""Check GameHistory queries against hand-computed results for six games."""

import pytest

from rookery import GameHistory
from tests.support import (
    to_epoch_seconds,
    make_game,
    write_input_tables,
    collect_tuples,
)

# game ID, username, end time, result, colour, rating, time class, ECO code, move count, accuracy
GAMES = [
    (1, "Ada", "2024-01-01T00:00:00", "win", "white", 1500, "rapid", "B20", 30, 80.0),
    (2, "Ada", "2024-01-01T00:30:00", "loss", "black", 1492, "rapid", "B20", 40, None),
    (3, "Ada", "2024-01-07T23:59:59", "draw", "white", 1493, "rapid", "B20", 50, 90.0),
    (4, "Ada", "2024-01-31T23:59:59", "win", "black", 1200, "blitz", "C50", 20, None),
    (5, "Ada", "2024-02-01T00:00:00", "win", "white", 1208, "blitz", None, 25, 70.5),
    (6, "Bo", "2024-02-29T23:59:59", "loss", "black", 0, "rapid", "C50", 0, None),
]
OTHER_COLUMNS = (
    "color",
    "my_rating",
    "time_class",
    "eco_code",
    "num_moves",
    "my_accuracy",
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    games = [
        make_game(
            i, name, to_epoch_seconds(end), result, **dict(zip(OTHER_COLUMNS, rest))
        )
        for i, name, end, result, *rest in GAMES
    ]
    return write_input_tables(tmp_path_factory.mktemp("history"), games=reversed(games))


@pytest.fixture
def history(spark, folder):
    return GameHistory(spark, folder)


@pytest.mark.parametrize(
    "filters, ids",
    [
        ({}, "123456"),
        ({"time_class": "rapid", "color": "white", "result": "win"}, "1"),
        ({"username": "ada"}, ""),
        ({"color": ""}, ""),
        ({"end_date": "2024-01-31"}, "1234"),
        ({"end_date": "2024-01"}, "1234"),
        ({"start_date": "2024-02-01"}, "56"),
    ],
)
def test_games_applies_filters(history, filters, ids):
    assert collect_tuples(history.games(**filters), "game_id") == [
        (game_id,) for game_id in ids
    ]


def test_games_includes_pgn_only_when_requested(history):
    assert set(history.games(include_pgn=True).columns) - set(
        history.games().columns
    ) == {"pgn"}


def test_rating_history(spark, folder, history):
    assert collect_tuples(history.rating_history(), "my_rating") == [
        (1500,),
        (1492,),
        (1493,),
        (0,),
    ]
    assert collect_tuples(
        GameHistory(spark, folder, "Bo").rating_history(), "my_rating"
    ) == [(0,)]


def test_performance_by_hour(history):
    assert collect_tuples(history.performance_by_hour()) == [
        (0, 3, 2, 1, 0, 2 / 3),
        (23, 3, 1, 1, 1, 1 / 3),
    ]


def test_performance_by_day(history):
    assert collect_tuples(history.performance_by_day("blitz")) == [
        (2, 1, 1, 0, 0, 1.0, "Wed"),
        (3, 1, 1, 0, 0, 1.0, "Thu"),
    ]


def test_opening_stats(history):
    assert collect_tuples(history.opening_stats(2)) == [
        ("B20", 3, 1, 85.0, 40.0, 1 / 3),
        ("C50", 2, 1, None, 10.0, 0.5),
    ]
    assert collect_tuples(history.opening_stats(1, "blitz"), "eco_code", "n_games") == [
        ("C50", 1)
    ]
    assert collect_tuples(history.opening_stats()) == []


def test_summary(history):
    assert sorted(collect_tuples(history.players())) == [("Ada",), ("Bo",)]
    assert history.summary() == {
        "total_games": 6,
        "win_rate": 0.5,
        "wins": 3,
        "losses": 2,
        "draws": 1,
        "first_game": "2024-01-01T00:00:00+00:00",
        "last_game": "2024-02-29T23:59:59+00:00",
        "n_players": 2,
        "games_by_type": {"rapid": 4, "blitz": 2},
        "avg_my_accuracy": 80.2,
    }
