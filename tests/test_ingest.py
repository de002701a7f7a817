"""Batch ingestion tests. All responses are synthetic, and some are deliberately malformed."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from rookery import GameStore, ingest
from rookery.operators.months import find_partial_months, pending_months
from rookery.sources.responses import fetches
from rookery.workflows.ingest import backfill, reload_partial_months
from tests.support import (
    make_archive,
    make_archive_list,
    to_epoch_seconds,
    list_parquet_files,
    make_game,
    make_fetch_log_entry,
    make_raw_game,
    create_input_df,
    collect_tuples,
)

IN_MARCH = datetime(2024, 3, 20)
FIRST_QUARTER = [(2024, 1), (2024, 2), (2024, 3)]


@pytest.fixture
def store(spark, tmp_path):
    return GameStore(spark, tmp_path / "store")


@pytest.fixture
def responses(spark):
    def build_responses(*archives, months=FIRST_QUARTER):
        archive_lists = [
            make_archive_list(i, months, name) for i, name in enumerate(("Ada", "Bo"))
        ]
        return create_input_df(spark, "archive_lists", archive_lists), create_input_df(
            spark, "monthly_archives", archives
        )

    return build_responses


def collect_stored_games(store, *columns):
    return sorted(collect_tuples(store.games(), "game_id", *columns))


def get_summary_metrics(summary):
    month_counts = summary.months_loaded, summary.months_failed
    return (
        summary.status,
        *month_counts,
        summary.games_loaded,
        summary.games_added,
        summary.games_stored,
    )


def collect_logged_months(store):
    return sorted(month for (month,) in collect_tuples(store.fetch_log(), "month"))


def test_logs_empty_months_and_retries_failed_months(store, responses):
    months = [(2024, month) for month in range(1, 8)]
    archives = [
        make_archive(1, [None, make_raw_game(1), make_raw_game(2, black={})], month=1),
        make_archive(2, [], month=2),
        make_archive(3, "{}", month=3),
        make_archive(4, [make_raw_game(3, time_class="bullet")], month=4),
        make_archive(5, '{"games": [{"url"', month=5),
        make_archive(6, [make_raw_game(4)], month=6, status=429),
        make_archive(7, [make_raw_game(5)], month=12),
    ]
    summary = ingest(store, *responses(*archives, months=months))
    assert get_summary_metrics(summary) == ("partial", 4, 10, 1, 1, 1)
    causes = dict(
        collect_tuples(summary.failures.filter("username = 'Ada'"), "month", "cause")
    )
    assert causes == {5: "unreadable", 6: "http_error", 7: "missing"}
    assert (collect_stored_games(store), collect_logged_months(store)) == (
        [("1",)],
        [1, 2, 3, 4],
    )

    archives += [
        make_archive(8, [make_raw_game(6)], month=5),
        make_archive(9, [make_raw_game(7)], month=1),
    ]
    assert get_summary_metrics(ingest(store, *responses(*archives, months=months))) == (
        "partial",
        1,
        9,
        1,
        1,
        2,
    )
    assert (collect_stored_games(store), collect_logged_months(store)) == (
        [("1",), ("6",)],
        [1, 2, 3, 4, 5],
    )


def test_keeps_latest_version_of_every_game_across_fetches(store, responses):
    archives = [
        make_archive(
            9,
            [make_raw_game(1, fen="stale"), make_raw_game(2, fen="only here")],
            fetched_at=100,
        ),
        make_archive(1, [make_raw_game(1, fen="landed first")], fetched_at=200),
        make_archive(
            2,
            [make_raw_game(1, fen="listed first"), make_raw_game(1, fen="wins")],
            fetched_at=200,
        ),
    ]
    ingest(store, *responses(*archives))
    assert collect_stored_games(store, "fen") == [("1", "wins"), ("2", "only here")]
    assert collect_tuples(store.fetch_log()) == [("Ada", 2024, 1, 200)]


def test_skips_logged_months_except_current_month(spark, store, responses):
    store.save_fetch_log(
        create_input_df(
            spark,
            "fetch_log",
            [make_fetch_log_entry(2024, 1), make_fetch_log_entry(2024, 3)],
        )
    )
    ingest(
        store,
        *responses(*(make_archive(m, [make_raw_game(m)], month=m) for m in (1, 2, 3))),
        run_time=IN_MARCH,
    )
    assert collect_stored_games(store) == [("2",), ("3",)]


def test_rerun_does_not_restore_stale_game_from_current_month(store, responses):
    response_dfs = responses(
        make_archive(1, [make_raw_game(1, fen="corrected")], month=2, fetched_at=200),
        make_archive(2, [make_raw_game(1, fen="stale")], month=3, fetched_at=100),
    )
    for _ in range(2):
        ingest(store, *response_dfs, run_time=IN_MARCH)
        assert collect_stored_games(store, "fen") == [("1", "corrected")]


def test_skips_writes_when_no_months_are_pending(spark, store, responses):
    store.adopt(
        create_input_df(spark, "games", [make_game(1), make_game(1)]),
        create_input_df(spark, "fetch_log", [make_fetch_log_entry(2024, 1)]),
    )
    files_before = list_parquet_files(store.folder)
    summary = ingest(
        store,
        *responses(make_archive(1, [make_raw_game(2)]), months=[(2024, 1)]),
        players=["Ada"],
    )
    assert (get_summary_metrics(summary), list_parquet_files(store.folder)) == (
        ("up_to_date", 0, 0, 0, 0, 2),
        files_before,
    )


def test_filters_by_player_and_time_class(store, responses):
    games = [make_raw_game(1), make_raw_game(2, time_class="daily")]
    ingest(
        store,
        *responses(make_archive(1, games), make_archive(2, games, "Bo")),
        players=["Bo"],
        time_classes=["daily"],
    )
    assert collect_stored_games(store, "username", "color") == [("2", "Bo", "black")]


@pytest.mark.parametrize(
    "time_classes", [["Rapid"], ["rapid", "classical"], [], "rapid"]
)
def test_rejects_invalid_time_classes(store, responses, time_classes):
    with pytest.raises(ValueError, match="time classes"):
        ingest(store, *responses(), time_classes=time_classes)


@pytest.mark.parametrize("failing_step", ["upsert_newer_games", "record_fetches"])
def test_interrupted_load_logs_no_fetches_and_completes_on_restart(
    spark, store, responses, monkeypatch, failing_step
):
    def raise_connection_error(*args, **kwargs):
        raise ConnectionError

    store.save_games(create_input_df(spark, "games", [make_game(1)]))
    response_dfs = responses(make_archive(1, [make_raw_game(2)]))
    monkeypatch.setattr(store, failing_step, raise_connection_error)
    with pytest.raises(ConnectionError):
        ingest(store, *response_dfs)
    assert ("1",) in collect_stored_games(store) and collect_logged_months(store) == []

    reopened_store = GameStore(spark, store.folder)
    ingest(reopened_store, *response_dfs)
    assert (
        collect_stored_games(reopened_store),
        collect_logged_months(reopened_store),
    ) == ([("1",), ("2",)], [1])


def test_backfill_adds_newly_tracked_time_classes_to_logged_months(
    spark, store, responses
):
    store.adopt(
        create_input_df(spark, "games", [make_game(1)]),
        create_input_df(spark, "fetch_log", [make_fetch_log_entry(2024, 1)]),
    )
    games = [
        make_raw_game(2, time_class="bullet"),
        make_raw_game(3, time_class="blitz"),
    ]
    players = create_input_df(
        spark,
        "tracked_players",
        [{"username": "Ada", "time_classes": ["bullet", "Blitz"]}],
    )
    backfill(
        store, *responses(make_archive(1, games), make_archive(2, games, "Bo")), players
    )
    assert collect_stored_games(store, "username") == [
        ("1", "Ada"),
        ("2", "Ada"),
        ("3", "Bo"),
    ]


def test_reloads_partial_month_once(spark, store, responses):
    store.adopt(
        create_input_df(spark, "games", [make_game(1)]),
        create_input_df(
            spark,
            "fetch_log",
            [make_fetch_log_entry(2024, 1, to_epoch_seconds("2024-01-15"))],
        ),
    )
    _, archives = responses(
        make_archive(1, [make_raw_game(9)], fetched_at=to_epoch_seconds("2024-01-15")),
        make_archive(
            2,
            [make_raw_game(1), make_raw_game(2), make_raw_game(2)],
            fetched_at=to_epoch_seconds("2024-02-01"),
        ),
    )
    report = reload_partial_months(store, archives, run_time=IN_MARCH)
    assert collect_tuples(report) == [
        ("Ada", 2024, 1, True, to_epoch_seconds("2024-02-01"), 1)
    ]
    assert collect_stored_games(store) == [("1",), ("2",)]
    assert find_partial_months(store.fetch_log(), IN_MARCH).isEmpty()


def test_current_month_is_determined_in_utc(spark):
    fetch_log = create_input_df(
        spark,
        "fetch_log",
        [make_fetch_log_entry(2024, 2), make_fetch_log_entry(2024, 3)],
    )
    just_past_midnight = datetime(
        2024, 3, 1, 0, 30, tzinfo=timezone(timedelta(hours=1))
    )
    assert collect_tuples(
        pending_months(fetch_log.drop("fetched_at"), fetch_log, just_past_midnight)
    ) == [("Ada", 2024, 2, "current")]


def test_rejects_trailing_data_and_accepts_duplicate_keys_with_default_conf(
    store, responses, set_conf
):
    set_conf({"spark.sql.variant.allowDuplicateKeys": "false"})
    first_json, second_json = (json.dumps(make_raw_game(game_id)) for game_id in (1, 2))
    bodies = [
        '{"games":[' + first_json + ']},"x":1',
        '{"games":[]}}]]<html>',
        '{"games":[]}},{"x":1',
        '{"games":[' + second_json + ',{"k":1,"k":2}]}',
    ]
    archives = [
        make_archive(month, body, month=month)
        for month, body in enumerate(bodies, start=1)
    ]
    ingest(
        store, *responses(*archives, months=[(2024, month) for month in range(1, 5)])
    )
    assert (collect_stored_games(store), collect_logged_months(store)) == (
        [("2",)],
        [4],
    )


def test_oversized_body_raises_instead_of_failing_month_indefinitely(spark):
    body = F.concat(
        F.lit('{"games": ['),
        F.repeat(F.lit("1e0,"), F.col("archive_id").cast("int")),
        F.lit("0]}"),
    )
    archives = (
        create_input_df(spark, "monthly_archives", [make_archive(11_000_000, "")])
        .repartition(1)
        .withColumn("body", body)
    )
    with pytest.raises(SparkRuntimeException, match="too large"):
        fetches(archives).collect()


def test_identical_rerun_does_not_rewrite_game_files(store, responses):
    response_dfs = responses(
        make_archive(1, [make_raw_game(1), make_raw_game(2)], month=3)
    )
    ingest(store, *response_dfs, run_time=IN_MARCH)
    files_before = list_parquet_files(f"{store.folder}/games")
    assert get_summary_metrics(ingest(store, *response_dfs, run_time=IN_MARCH)) == (
        "partial",
        1,
        5,
        2,
        0,
        2,
    )
    assert list_parquet_files(f"{store.folder}/games") == files_before


def test_deduplicates_games_even_if_all_pending_months_fail(spark, store, responses):
    store.save_games(create_input_df(spark, "games", [make_game(1), make_game(1)]))
    assert get_summary_metrics(ingest(store, *responses())) == ("failed", 0, 6, 0, 0, 1)


def test_reloads_partial_months_for_selected_players_only(spark, store, responses):
    store.save_fetch_log(
        create_input_df(
            spark,
            "fetch_log",
            [
                make_fetch_log_entry(2024, 1, to_epoch_seconds("2024-01-15"), name)
                for name in ("Ada", "Bo")
            ],
        )
    )
    _, archives = responses(
        make_archive(1, [make_raw_game(1)]), make_archive(2, [make_raw_game(2)], "Bo")
    )
    reload_partial_months(store, archives, players=["Bo"])
    assert collect_stored_games(store, "username") == [("2", "Bo")]
