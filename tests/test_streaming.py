"""Test that streams match batch results regardless of arrival order, micro-batch boundaries, restarts and replays."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rookery import GameStore
from rookery.frames import create_literal_df
from rookery.plans import streams
from rookery.schemas import BIGINT, TEXT, build_schema
from rookery.sources.partitioned import Partitioning
from rookery.sources.tables import stream_table
from rookery.streaming.health import GameHeartRateJoin, ResultsSleepJoin
from rookery.streaming.ingest import ArchiveIngest
from rookery.streaming.ratings import LatestRatings
from rookery.streaming.results import DailyResults, HourlyResults
from rookery.streaming.sequences import LosingStreakAlerts, PlayerSessions
from rookery.streaming.sinks import RunningAggregates
from tests.metering import metered
from tests.support import (
    NEW_YEAR_EPOCH,
    make_archive,
    assert_matches_sql,
    make_game,
    write_input_tables,
    make_raw_game,
    create_input_df,
    collect_tuples,
)

# Maps each job name to its class and streaming source tables.
STREAMS = {
    "stream_ingest": (ArchiveIngest, ["monthly_archives"]),
    "stream_performance_by_hour": (HourlyResults, ["incoming_games"]),
    "stream_latest_ratings": (LatestRatings, ["incoming_games"]),
    "stream_daily_results": (DailyResults, ["game_payloads"]),
    "stream_play_sessions": (PlayerSessions, ["games"]),
    "stream_losing_streak_alerts": (LosingStreakAlerts, ["games"]),
    "stream_factor_join": (ResultsSleepJoin, ["games", "daily_factors"]),
    "stream_heart_rate_join": (GameHeartRateJoin, ["games", "heart_readings"]),
}


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_matches_batch_after_crash_and_replay(
    spark, awkward, tmp_path, tiny_blocks, name
):
    job_class, tables = STREAMS[name]
    shuffled_tables = {
        table: random.Random(7).sample(awkward[table], len(awkward[table]))
        for table in tables
    }
    data_dir = write_input_tables(
        tmp_path / "in", tracked_players=awkward["tracked_players"]
    )

    def process_chunk(chunk_index: int):
        write_input_tables(
            tmp_path / "in",
            **{table: rows[chunk_index::3] for table, rows in shuffled_tables.items()},
        )
        return getattr(streams, name)(spark, data_dir, str(tmp_path / "out"))

    original_write_batch = job_class.write_batch

    def write_and_crash(self, batch, batch_id):
        original_write_batch(self, batch, batch_id)
        raise ConnectionError("lost before the batch was marked done")

    assert_matches_sql(process_chunk(0), name, data_dir)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="marked done"
    ):
        patch.setattr(job_class, "write_batch", write_and_crash)
        process_chunk(1)
    assert_matches_sql(process_chunk(2), name, data_dir)


def test_backlog_is_processed_in_bounded_micro_batches(spark, awkward, tmp_path):
    for chunk_index in range(3):
        data_dir = write_input_tables(
            tmp_path, incoming_games=awkward["incoming_games"][chunk_index::3]
        )
    backlog_df = stream_table(spark, data_dir, "incoming_games", batch_bytes=1)
    result_df = HourlyResults(spark, tmp_path / "out").catch_up(backlog_df)
    assert_matches_sql(result_df, "stream_performance_by_hour", data_dir)
    assert len(list(tmp_path.glob("out/checkpoint/commits/[0-9]"))) == 3


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends input records, runs a job on all available data and returns its sorted rows."""

    def run(job, **tables):
        return sorted(
            collect_tuples(
                job(
                    spark,
                    write_input_tables(tmp_path / "in", **tables),
                    str(tmp_path / "out"),
                )
            )
        )

    return run


def test_late_game_merges_sessions_across_month_boundary(feed):
    first_time = NEW_YEAR_EPOCH - 3_600
    middle_time = NEW_YEAR_EPOCH
    last_time = NEW_YEAR_EPOCH + 3_600
    job = streams.stream_play_sessions
    assert (
        len(
            feed(
                job,
                games=[
                    make_game(1, end_time=first_time),
                    make_game(2, end_time=last_time),
                ],
            )
        )
        == 2
    )
    assert feed(
        job,
        games=[make_game(3, end_time=middle_time), make_game(2, end_time=last_time)],
    ) == [("Ada", first_time, last_time, 3, 3)]


def test_late_games_update_then_retract_alert(feed):
    job = streams.stream_losing_streak_alerts
    assert feed(job, games=[make_game(t, "Ada", t, "loss") for t in (20, 30, 40)]) == [
        ("Ada", "40", 40, 20)
    ]
    assert feed(job, games=[make_game(10, "Ada", 10, "loss")]) == [
        ("Ada", "30", 30, 10)
    ]
    assert feed(job, games=[make_game(50, "Ada", 50, "loss")]) == [
        ("Ada", "30", 30, 10)
    ]
    assert feed(job, games=[make_game(t, "Ada", t, "draw") for t in (25, 45)]) == []


def test_correction_retracts_game_from_previous_hourly_aggregate(feed):
    def make_version_batch(arrival_id, hour, result):
        return [
            {
                **make_game(1, "Ada", NEW_YEAR_EPOCH + hour * 3_600, result),
                "arrival_id": arrival_id,
            }
        ]

    job = streams.stream_performance_by_hour
    assert feed(job, incoming_games=make_version_batch(2, 5, "win")) == [
        ("rapid", 5, 1, 1, 0, 0, 1.0)
    ]
    assert feed(job, incoming_games=make_version_batch(3, 6, "loss")) == [
        ("rapid", 6, 1, 0, 1, 0, 0.0)
    ]
    assert feed(job, incoming_games=make_version_batch(1, 7, "draw")) == [
        ("rapid", 6, 1, 0, 1, 0, 0.0)
    ]


def test_running_stream_does_not_overwrite_newer_data_with_stale_response(
    spark, tmp_path
):
    data_dir = write_input_tables(
        tmp_path,
        monthly_archives=[
            make_archive(1, [make_raw_game(1, fen="new")], fetched_at=200)
        ],
    )
    job = ArchiveIngest(GameStore(spark, tmp_path / "store"))
    query = job.follow(
        stream_table(spark, data_dir, "monthly_archives"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_input_tables(
            tmp_path,
            monthly_archives=[
                make_archive(
                    2, [make_raw_game(i, fen="old") for i in (1, 2)], fetched_at=100
                )
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(collect_tuples(job.result(), "game_id", "fen")) == [
        ("1", "new"),
        ("2", "old"),
    ]


def test_replay_completes_partially_applied_batch_without_double_counting(
    spark, tmp_path
):
    schema = build_schema(name=TEXT, n=BIGINT)
    totals = RunningAggregates(
        spark, str(tmp_path), schema, ["name"], Partitioning("name", TEXT)
    )
    for batch_id, rows in [
        (0, [("a", 1), ("b", 1)]),
        (1, [("a", 10)]),
        (1, [("a", 10), ("b", 10)]),
    ]:
        totals.add(
            create_literal_df(spark, rows, schema), batch_id, F.sum("n").alias("n")
        )
    assert sorted(collect_tuples(totals.read())) == [("a", 11), ("b", 11)]


def test_losing_streak_spans_inactive_months(feed):
    job = streams.stream_losing_streak_alerts
    month_seconds = 31 * 86_400
    assert (
        feed(
            job, games=[make_game(i, "Ada", i * month_seconds, "loss") for i in (1, 5)]
        )
        == []
    )
    assert feed(
        job, games=[make_game(i, "Ada", i * month_seconds, "loss") for i in (9, 30)]
    ) == [("Ada", "9", 9 * month_seconds, month_seconds)]
    assert feed(job, games=[make_game(3, "Ada", 3 * month_seconds)]) == [
        ("Ada", "30", 30 * month_seconds, 5 * month_seconds)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_performance_by_hour",
        "stream_play_sessions",
        "stream_losing_streak_alerts",
    ],
)
def test_rows_read_per_batch_do_not_grow_with_unrelated_history(
    spark, tmp_path, set_conf, name
):
    set_conf({"spark.sql.shuffle.partitions": "1"})
    (table_name,), rows_read = STREAMS[name][1], []
    for batch_id in range(10):
        start_time = NEW_YEAR_EPOCH + batch_id * 10 * 86_400
        games = [
            make_game(f"{batch_id}-{i}", f"p{i % 10}", start_time + i * 4_000, "loss")
            for i in range(200)
        ]
        late_game = make_game(batch_id, f"late{batch_id}", NEW_YEAR_EPOCH)
        data_dir = write_input_tables(
            tmp_path / "in",
            **{
                table_name: [
                    {**row, "arrival_id": batch_id} for row in (*games, late_game)
                ]
            },
        )
        with metered(spark, tmp_path / f"events{batch_id}") as metrics:
            result_df = getattr(streams, name)(spark, data_dir, str(tmp_path / "out"))
        rows_read.append(metrics["rows_read"])
    assert max(rows_read[6:]) < 1.1 * max(rows_read[:6])
    assert_matches_sql(result_df, name, data_dir)


def test_stream_rejects_game_store_as_source(spark, tmp_path):
    GameStore(spark, tmp_path).save_games(
        create_input_df(spark, "games", [make_game(1)])
    )
    with pytest.raises(ValueError, match="cannot follow a game store"):
        streams.stream_play_sessions(spark, str(tmp_path))
