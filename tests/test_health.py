"""Boundary cases for time zones, factor tables and wearable device records."""

from datetime import date

import pytest

from rookery.frames import create_literal_df
from rookery.operators import correlation, factors, wearables
from rookery.operators.local_time import convert_to_local_time, with_local_time
from rookery.schemas import DATE, DOUBLE, TEXT, build_schema
from tests.support import (
    NEW_YEAR_EPOCH,
    assert_same_rows,
    make_game,
    instant,
    create_input_df,
    collect_tuples,
)

HOUR, DAY = 3_600, 86_400


def create_sleep_df(spark, *intervals: tuple[float, float]):
    """Build Ada's sleep logs from (start, end) hour offsets from NEW_YEAR_EPOCH, duplicating each row."""
    timestamps = [
        [instant(NEW_YEAR_EPOCH + hour * HOUR) for hour in interval]
        for interval in intervals
    ]
    rows = [
        {"sleep_id": i, "username": "Ada", "fell_asleep": start, "woke_up": end}
        for i, (start, end) in enumerate(timestamps)
    ]
    return create_input_df(spark, "sleep_logs", rows * 2)


def test_non_iana_time_zones_fall_back_to_utc(spark):
    expected_hours = {
        "Asia/Kolkata": 5,
        "Etc/GMT+3": 21,
        "Japan": 9,
        "EST": 19,
        "ROC": 8,
    }
    expected_hours |= dict.fromkeys(
        [
            None,
            "",
            "Asia/Kolkatta",
            "asia/kolkata",
            "IST",
            "+05:30",
            "UTC+3",
            "SystemV/EST5",
        ],
        0,
    )
    players = create_input_df(
        spark,
        "tracked_players",
        [{"username": repr(zone), "time_zone": zone} for zone in expected_hours],
    )
    games = create_input_df(
        spark,
        "games",
        [make_game(1, repr(zone)) for zone in [*expected_hours, "untracked"]],
    )
    actual_hours = dict(
        collect_tuples(with_local_time(games, players), "username", "local_hour")
    )
    assert actual_hours == {
        repr(zone): hour for zone, hour in {**expected_hours, "untracked": 0}.items()
    }


def test_correlation_supports_custom_factors_with_large_values(spark):
    game_rows = [
        make_game(i, "Ada", NEW_YEAR_EPOCH + i * DAY, result)
        for i, result in enumerate(["win", "win", "loss", "draw"])
    ]
    games = convert_to_local_time(
        create_input_df(spark, "games", game_rows), "Europe/Berlin"
    )
    factor_rows = [
        ("Ada", date(2024, 1, 1 + i), 1e12 + mood, 0.1)
        for i, mood in enumerate([3, 3, 1, 1])
    ]
    factors_df = create_literal_df(
        spark,
        factor_rows,
        build_schema(username=TEXT, local_day=DATE, mood=DOUBLE, dose=DOUBLE),
    )

    assert sorted(
        collect_tuples(factors.join_daily_factors(games, factors_df), "game_id", "mood")
    )[2] == ("2", 1e12 + 1)
    factor_cols = ["mood", "dose"]
    assert_same_rows(
        collect_tuples(
            correlation.correlate_with_winning(games, factors_df, factor_cols)
        ),
        [("mood", 4, 1.0), ("dose", 4, None)],
    )
    slopes = correlation.estimate_within_player_effects(games, factors_df, factor_cols)
    assert_same_rows(
        collect_tuples(slopes), [("mood", 1, 4, 0.5), ("dose", 1, 4, None)]
    )


def test_merges_adjacent_and_nested_sleep_intervals(spark, tiny_blocks):
    nested_intervals = [(i / 4, i / 4 + 0.125) for i in range(20)]
    sleep_logs = create_sleep_df(
        spark, (-2, 6), *nested_intervals, (6, 7), (14, 14.5), (20, 20), (22, 21)
    )
    nightly_sleep = wearables.aggregate_nightly_sleep(
        sleep_logs, create_input_df(spark, "tracked_players", [])
    )
    assert collect_tuples(nightly_sleep) == [("Ada", date(2024, 1, 1), 2, 9.5, 9.0)]


def test_last_sleep_matches_games_within_24_hours_after_waking(spark):
    games = create_input_df(
        spark,
        "games",
        [
            make_game(offset, "Ada", NEW_YEAR_EPOCH + offset)
            for offset in (-1, 0, DAY, DAY + 1)
        ],
    )
    result_df = wearables.find_last_sleep_before_games(
        games, create_sleep_df(spark, (-8, 0), (-6, 0))
    )
    assert sorted(
        collect_tuples(result_df, "game_id", "sleep_id", "hours_slept", "hours_awake")
    ) == [
        ("-1", None, None, None),
        ("0", 1, 6.0, 0.0),
        ("86400", 1, 6.0, 24.0),
        ("86401", None, None, None),
    ]


@pytest.mark.parametrize("end_time", [NEW_YEAR_EPOCH, NEW_YEAR_EPOCH + 599])
def test_heart_rate_window_excludes_start_and_includes_end(spark, end_time):
    bpm_by_offset = {-600: 200, -599.999999: 60, -1: 0, -0.5: 70, 0: 110, 0.000001: 200}
    readings = [
        {
            "reading_id": i,
            "username": "Ada",
            "measured_at": instant(end_time + offset),
            "bpm": bpm,
        }
        for i, (offset, bpm) in enumerate(bpm_by_offset.items())
    ]
    games = create_input_df(
        spark,
        "games",
        [make_game(1, "Ada", end_time), make_game(1, "ada", end_time)] * 2,
    )
    result_df = wearables.compute_game_heart_rates(
        games, create_input_df(spark, "heart_readings", readings * 2)
    )
    assert sorted(collect_tuples(result_df)) == [
        ("Ada", "1", "win", 3, 80.0, 110),
        ("ada", "1", "win", 0, None, None),
    ]
