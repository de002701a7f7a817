"""Test ties, minimum thresholds, nulls and duplicates on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from rookery.plans.catalog import PINNED_JOBS
from tests.support import (
    NEW_YEAR_EPOCH,
    make_archive,
    make_archive_list,
    assert_same_rows,
    to_epoch_seconds,
    make_game,
    instant,
    write_input_tables,
    make_fetch_log_entry,
    make_raw_game,
    collect_tuples,
)

HOUR, DAY = 3_600, 86_400


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: collect_tuples(
        PINNED_JOBS[job](spark, write_input_tables(tmp_path, **tables))
    )


def make_daily_entry(entry_id, day, **factors):
    return {
        "entry_id": entry_id,
        "username": "Ada",
        "local_day": day and date(2024, 1, day),
        **factors,
    }


def make_sleep_record(sleep_id, start_hour, end_hour):
    timestamps = {
        "fell_asleep": instant(NEW_YEAR_EPOCH + start_hour * HOUR),
        "woke_up": instant(NEW_YEAR_EPOCH + end_hour * HOUR),
    }
    return {"sleep_id": sleep_id, "username": "Ada", **timestamps}


@pytest.mark.parametrize(
    "job, codes",
    [
        ("most_played_openings", "B2 A1 A10 A2 C1 C2 D1 E1"),
        ("best_openings", "A1 B2 A10 A2 C1"),
        ("worst_openings", "C2 C1 B2 A10 A2"),
    ],
)
def test_opening_rankings_apply_min_games_and_break_ties_by_count_then_code(
    run, job, codes
):
    opening_stats = {
        "A1": (10, 9),
        "A2": (10, 5),
        "A10": (10, 5),
        "B2": (20, 10),
        "C1": (10, 1),
        "C2": (10, 0),
    }
    opening_stats |= {"D1": (9, 9), "E1": (5, 0), "E2": (4, 4), None: (30, 30)}
    games = [
        make_game(
            f"{code}{i < wins}", result="win" if i < wins else "draw", eco_code=code
        )
        for code, (n_games, wins) in opening_stats.items()
        for i in range(n_games)
    ]
    expected = [
        (
            code,
            *opening_stats[code],
            80.0,
            3.0,
            opening_stats[code][1] / opening_stats[code][0],
        )
        for code in codes.split()
    ]
    assert run(job, games=games) == expected


def test_fetched_months_are_sorted_per_case_sensitive_username(run):
    fetch_log = [
        make_fetch_log_entry(2024, 2),
        make_fetch_log_entry(2023, 12),
        make_fetch_log_entry(2024, 10),
        make_fetch_log_entry(2024, 2, username="ada"),
    ]
    assert sorted(run("fetched_months", fetch_log=fetch_log)) == [
        ("Ada", 3, [202312, 202402, 202410]),
        ("ada", 1, [202402]),
    ]


def test_upsert_changes_compare_latest_version_and_distinguish_null_from_empty(run):
    versions = [
        make_game(1, fen="x"),
        make_game(1),
        make_game(2, result="draw", my_accuracy=None, fen=None),
        make_game(1, "ada"),
    ]
    incoming = [{**row, "arrival_id": i} for i, row in enumerate(versions)]
    assert sorted(
        run(
            "upsert_changes",
            games=[make_game(1), make_game(1), make_game(2, fen="")],
            incoming_games=incoming,
        )
    ) == [
        ("Ada", "1", 1, 2, "unchanged", ""),
        ("Ada", "2", 2, 1, "update", "result,result_detail,my_accuracy,fen"),
        ("ada", "1", 3, 1, "insert", ""),
    ]


def test_run_report_prefers_successful_response_and_falls_back_to_latest(run):
    archives = [
        make_archive(1, [make_raw_game(1)] * 5, month=1, fetched_at=1),
        make_archive(
            2,
            [
                make_raw_game(1),
                make_raw_game(1),
                make_raw_game(2, time_class="bullet"),
                7,
            ],
            month=1,
            fetched_at=2,
        ),
        make_archive(3, "", month=1, fetched_at=3, status=500),
        make_archive(4, "[]", month=2, fetched_at=2),
        make_archive(5, "", month=2, fetched_at=1, status=500),
        make_archive(6, "[]", month=3),
        make_archive(7, [], month=3, status=None),
        make_archive(8, "{}", year=2025, month=3),
    ]
    archive_lists = [
        make_archive_list(1, [*((2024, month) for month in range(1, 6)), (2025, 3)])
    ]
    fetch_log = [make_fetch_log_entry(2024, 5), make_fetch_log_entry(2025, 3)]
    assert sorted(
        run(
            "ingest_run_report",
            archive_lists=archive_lists,
            monthly_archives=archives,
            fetch_log=fetch_log,
        )
    ) == [
        ("Ada", 2024, 1, "loaded", 3, 2),
        ("Ada", 2024, 2, "unreadable", 2, None),
        ("Ada", 2024, 3, "http_error", 2, None),
        ("Ada", 2024, 4, "missing", 0, None),
        ("Ada", 2025, 3, "loaded", 1, 0),
    ]


def test_coverage_unions_listed_logged_and_stored_months(run):
    games = [make_game(1), make_game(1), make_game(""), make_game(2, end_time=0)]
    archive_lists = [make_archive_list(1, [(2024, 1), (2024, 2)])]
    fetch_log = [make_fetch_log_entry(2024, 2), make_fetch_log_entry(2024, 3)]
    assert sorted(
        run(
            "store_coverage",
            games=games,
            archive_lists=archive_lists,
            fetch_log=fetch_log,
        )
    ) == [
        ("Ada", 1970, 1, False, False, 1),
        ("Ada", 2024, 1, True, False, 2),
        ("Ada", 2024, 2, True, True, 0),
        ("Ada", 2024, 3, False, True, 0),
    ]


def test_completeness_deduplicates_games_before_counting_missing_values(run):
    incomplete_game = make_game(
        "",
        my_rating=0,
        opponent_rating=0,
        eco_code=None,
        my_accuracy=None,
        result_detail="",
        pgn="",
    )
    games = [
        incomplete_game,
        incomplete_game,
        make_game(1, opponent_rating=0, pgn=None),
        make_game(2),
    ]
    assert run("store_completeness", games=games) == [
        ("2024-01", "rapid", 4, 3, 1, 2, 1, 1, 1, 2)
    ]


def test_daily_ratings_forward_fill_inactive_days_and_break_ties_by_string_id(run):
    games = [
        make_game(9, my_rating=1510),
        make_game(10, my_rating=1490),
        make_game(10, my_rating=1490),
        make_game(4, end_time=0),
    ]
    games += [
        make_game(2, end_time=NEW_YEAR_EPOCH + DAY, my_rating=0),
        make_game(3, end_time=NEW_YEAR_EPOCH + 2 * DAY, my_rating=1520),
    ]
    assert sorted(row[2:] for row in run("daily_ratings", games=games)) == [
        (date(2024, 1, 1), 2, 1510, 1490, 1510),
        (date(2024, 1, 2), 0, 1510, None, None),
        (date(2024, 1, 3), 1, 1520, 1520, 1520),
    ]


def test_opening_previous_share_is_zero_if_unplayed_and_null_after_empty_month(run):
    game_specs = [
        ("01", "A1", "win"),
        ("02", "A1", "win"),
        ("02", "A1", "loss"),
        ("02", "A1", "win"),
        ("02", "B1", "draw"),
    ]
    game_specs += [("03", None, "win"), ("04", "A1", "win")]
    games = [
        make_game(i, "Ada", to_epoch_seconds(f"2024-{month}-05"), result, eco_code=code)
        for i, (month, code, result) in enumerate(game_specs)
    ]
    assert sorted(run("opening_trends", games=games + games[:2])) == [
        ("2024-01", "A1", 1, 1.0, 1.0, None),
        ("2024-02", "A1", 3, 2 / 3, 0.75, 1.0),
        ("2024-02", "B1", 1, 0.0, 0.25, 0.0),
        ("2024-04", "A1", 1, 1.0, 1.0, None),
    ]


def test_distinct_games_prefer_white_perspective(run):
    black_fields = {"color": "black", "opponent": "ZED"}
    games = [
        make_game(1, "Ada", 5, "win", **black_fields),
        make_game(1, "Zed", 6, "win", opponent="ADA"),
        make_game(""),
    ]
    games += [
        make_game(2, "Ada", 7, "loss", **black_fields),
        make_game(2, "Zed", 7, opponent=""),
        make_game(3, result="draw"),
    ]
    assert sorted(run("distinct_games", games=games * 2)) == [
        ("1", "zed", "ada", "white", 6, 2, False),
        ("2", "zed", None, "white", 7, 2, True),
        ("3", "ada", "bo", "draw", NEW_YEAR_EPOCH, 1, True),
    ]


def test_player_days_use_local_day_latest_entry_and_seven_calendar_day_window(run):
    games = [make_game(1, end_time=NEW_YEAR_EPOCH - HOUR)] * 2 + [
        make_game(2, result="loss", my_accuracy=None)
    ]
    sleep_entries = [
        (1, 1, 5.0),
        (2, 1, 6.0),
        (3, 7, 8.0),
        (4, 8, 1.0),
        (5, 8, None),
        (6, None, 9.0),
    ]
    daily_factors = [
        make_daily_entry(entry_id, day, sleep_hours=hours)
        for entry_id, day, hours in sleep_entries
    ]
    players = [{"username": "Ada", "time_zone": "Asia/Tokyo"}]
    assert sorted(
        run(
            "player_days",
            games=games,
            daily_factors=daily_factors,
            tracked_players=players,
        )
    ) == [
        ("Ada", date(2024, 1, 1), 2, 1, 80.0, 6.0, 6.0),
        ("Ada", date(2024, 1, 7), 0, 0, None, 8.0, 7.0),
        ("Ada", date(2024, 1, 8), 0, 0, None, None, 8.0),
    ]


def test_player_correlation_is_null_for_constant_factor_and_omitted_for_missing_factor(
    run,
):
    game_specs = [("loss", 90.0), ("win", 70.0), ("win", None)]
    games = [
        make_game(i, "Ada", NEW_YEAR_EPOCH + i * DAY, result, my_accuracy=accuracy)
        for i, (result, accuracy) in enumerate(game_specs)
    ]
    daily_factors = [
        make_daily_entry(day, day, sleep_hours=5.0 + day, steps=100)
        for day in (1, 2, 3)
    ]
    actual = run(
        "player_factor_correlation",
        games=games + games[:1],
        daily_factors=daily_factors,
        tracked_players=[],
    )
    assert_same_rows(
        actual,
        [
            ("Ada", "sleep_hours", 3, 3**0.5 / 2, 2, -1.0),
            ("Ada", "steps", 3, None, 2, None),
        ],
    )


def test_measured_sleep_correlation_merges_overlapping_intervals(run):
    games = [
        make_game(1, end_time=NEW_YEAR_EPOCH + 12 * HOUR),
        make_game(2, "Ada", NEW_YEAR_EPOCH + 36 * HOUR, "loss"),
    ]
    sleep_logs = [
        make_sleep_record(1, 0, 5),
        make_sleep_record(2, 4, 6),
        make_sleep_record(3, 24, 27),
        make_sleep_record(4, 28, 31),
    ]
    actual = run(
        "measured_sleep_correlation",
        games=games,
        sleep_logs=sleep_logs,
        tracked_players=[],
    )
    assert_same_rows(
        actual,
        [("sleep_hours", 2, None), ("longest_hours", 2, 1.0), ("n_periods", 2, -1.0)],
    )


def test_hours_awake_are_floored_and_limited_to_one_day_after_waking(run):
    results_by_offset = {
        -1: "win",
        0: "win",
        HOUR - 1: "loss",
        HOUR: "draw",
        DAY + 1: "win",
    }
    games = [
        make_game(offset, "Ada", NEW_YEAR_EPOCH + 7 * HOUR + offset, result)
        for offset, result in results_by_offset.items()
    ]
    actual = run(
        "performance_by_hours_awake",
        games=games * 2,
        sleep_logs=[make_sleep_record(1, 0, 7)],
    )
    assert actual == [(0, 2, 1, 1, 0, 0.5), (1, 1, 0, 0, 1, 0.0)]


def test_game_heart_rate_averages_valid_readings_in_last_ten_minutes(run):
    bpm_samples = [
        (0, 70),
        (0, 70),
        (-599, 90),
        (-600, 200),
        (1, 200),
        (-5, 0),
        (-6, None),
    ]
    readings = [
        {
            "reading_id": offset,
            "username": "Ada",
            "measured_at": instant(NEW_YEAR_EPOCH + offset),
            "bpm": bpm,
        }
        for offset, bpm in bpm_samples
    ]
    actual = run(
        "performance_by_pulse",
        games=[make_game(1), make_game(2, "Bo")],
        heart_readings=readings,
    )
    assert actual == [(80, 1, 1, 0, 0, 1.0)]


def test_unmatched_username_suggests_player_only_if_unambiguous(run):
    players = [{"username": name} for name in ("Ada", "Bo", "BO")]
    daily_factors = [
        {"entry_id": i, "username": name}
        for i, name in enumerate(["Ada", "ada ", "ada ", "bo", "Cy"])
    ]
    health_tables = {
        "daily_factors": daily_factors,
        "sleep_logs": [],
        "heart_readings": [],
    }
    actual = run("unmatched_health_names", tracked_players=players, **health_tables)
    assert sorted(row[1:] for row in actual) == [
        ("Cy", 1, None),
        ("ada ", 2, "Ada"),
        ("bo", 1, None),
    ]
