"""Jobs that ingest landed API responses into a store and generate post-load reports."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.files import publish, read_parquet
from rookery.frames import create_literal_df
from rookery.operators import audit, months
from rookery.operators.keys import drop_exact_duplicates, deduplicate_games
from rookery.plans.inputs import new_versioned_dir, open_store, resolve_output_dir
from rookery.plans.parsing import archive_months
from rookery.schemas import (
    BIGINT,
    DEFAULT_TIME_CLASSES,
    GAME_KEY,
    INT,
    TABLE_SCHEMAS,
    TEXT,
    build_schema,
)
from rookery.scratch import stage
from rookery.sources.store import GameStore
from rookery.sources.tables import read_table
from rookery.workflows import ingest, reports


def pending_months(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Return the months the next load will read: those missing from the fetch log, plus the current month."""
    fetch_log = read_table(spark, data_dir, "fetch_log")
    return months.pending_months(
        archive_months(spark, data_dir), fetch_log, run_time or datetime.now(UTC)
    )


def ingest_run_report(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Dry-run the next load, reporting each pending month's status and its game count or failure reason."""
    archives = read_table(spark, data_dir, "monthly_archives")
    return audit.preview_load(
        stage(pending_months(spark, data_dir, run_time)), archives
    )


def first_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    players: Iterable[str] | None = None,
    time_classes: Iterable[str] = DEFAULT_TIME_CLASSES,
) -> DataFrame:
    """Load the players' full histories into an empty store and return its games."""
    store = open_store(spark, output)
    ingest.ingest(
        store,
        *_read_responses(spark, data_dir),
        players=players,
        time_classes=time_classes
    )
    return store.games()


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    players: Iterable[str] | None = None,
    time_classes: Iterable[str] = DEFAULT_TIME_CLASSES,
    run_time: datetime | None = None,
) -> DataFrame:
    """Incrementally load pending months into the existing store and return its games."""
    store = _open_existing_store(spark, data_dir, output)
    summary = ingest.ingest(
        store,
        *_read_responses(spark, data_dir),
        players=players,
        time_classes=time_classes,
        run_time=run_time
    )
    # Nothing is written when no months are pending, so duplicates from earlier loads remain in the store.
    return (
        store.games()
        if summary.months_pending
        else drop_exact_duplicates(store.games(), GAME_KEY)
    )


def periodic_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime | None = None,
    n_runs: int = 1,
    landed_before: Sequence[datetime] = (),
) -> DataFrame:
    """Run ingestion `n_runs` times, retrying failed months each time, and return one summary row per run.

    To replay response arrival, the first runs only read responses fetched before their cutoff in `landed_before`.
    """
    store_dir = _open_existing_store(spark, data_dir, output).folder
    summary_rows = []
    for run_index in range(n_runs):
        store, responses = GameStore(spark, store_dir), _read_responses(spark, data_dir)
        if run_index < len(landed_before):
            cutoff = months.to_utc(landed_before[run_index]).timestamp()
            responses = [
                table.filter(F.col("fetched_at") < cutoff) for table in responses
            ]
        summary = ingest.ingest(store, *responses, run_time=run_time)
        total_games = (
            summary.games_stored
            if summary.months_pending
            else deduplicate_games(store.games()).count()
        )
        month_counts = (
            summary.months_pending,
            summary.months_loaded,
            summary.months_failed,
        )
        summary_rows.append(
            (
                run_index + 1,
                summary.status,
                *month_counts,
                summary.games_loaded,
                summary.games_added,
                total_games,
            )
        )
    count_fields = dict.fromkeys(
        ("n_pending", "n_loaded", "n_failed", "n_games", "n_added", "total_games"),
        BIGINT,
    )
    return create_literal_df(
        spark, summary_rows, build_schema(run_number=INT, status=TEXT, **count_fields)
    )


def ingest_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Simulate a failure between a load's two writes, rerun the load, and return the fetch log with game counts."""
    interrupted_store = _open_existing_store(spark, data_dir, output)
    ingest.plan_load(
        interrupted_store, *_read_responses(spark, data_dir), run_time=run_time
    ).store_games(interrupted_store)

    store = GameStore(spark, interrupted_store.folder)
    ingest.ingest(store, *_read_responses(spark, data_dir), run_time=run_time)
    return audit.add_game_counts_to_log(store.fetch_log(), store.games())


def backfill_time_classes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill all history with each player's configured time classes, and compare game counts before and after."""
    games_before = read_table(spark, data_dir, "games")
    store = open_store(spark, output)
    store.adopt(games=games_before)
    ingest.backfill(
        store,
        *_read_responses(spark, data_dir),
        read_table(spark, data_dir, "tracked_players")
    )
    return audit.compare_time_class_counts(games_before, store.games())


def reload_partial_months(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Reload months that were logged before they ended, and count the recovered games."""
    archives = read_table(spark, data_dir, "monthly_archives")
    return ingest.reload_partial_months(
        _open_existing_store(spark, data_dir, output), archives, run_time=run_time
    )


def history_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Update the store, publish its summary, rating, hourly, weekday and opening tables, and return an overview."""
    output_dir = resolve_output_dir(spark, output)
    games = incremental_ingest(spark, data_dir, output_dir, run_time=run_time)
    return reports.publish_history_report(
        games, new_versioned_dir(spark, output_dir, "history_report")
    )


def factor_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Update the store, publish its games with their health factors, and correlate each factor with winning."""
    output_dir = resolve_output_dir(spark, output)
    games = incremental_ingest(spark, data_dir, output_dir, run_time=run_time)
    players, daily_factors = (
        read_table(spark, data_dir, name)
        for name in ("tracked_players", "daily_factors")
    )
    return reports.factor_study(
        games,
        players,
        daily_factors,
        new_versioned_dir(spark, output_dir, "factor_study"),
    )


def store_health_join(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    output: str | None = None,
    run_time: datetime | None = None,
    tracked_players: str | None = None,
    daily_factors: str | None = None,
    sleep_logs: str | None = None,
    heart_readings: str | None = None,
) -> DataFrame:
    """Update the store and publish its games joined with daily factors, measured sleep and heart rate.

    The last four parameters are optional Parquet paths for tables outside `data_dir`. These are read in place
    and the result is written to `output`, so the `store` directory contains only the store itself.
    """

    def read_input_table(name: str, path: str | None) -> DataFrame:
        return (
            read_parquet(spark, str(path), TABLE_SCHEMAS[name])
            if path
            else read_table(spark, data_dir, name)
        )

    joined = reports.join_health_data(
        incremental_ingest(spark, data_dir, store, run_time=run_time),
        read_input_table("tracked_players", tracked_players),
        read_input_table("daily_factors", daily_factors),
        read_input_table("sleep_logs", sleep_logs),
        read_input_table("heart_readings", heart_readings),
    )
    return publish(joined, new_versioned_dir(spark, output, "games_with_health"))


def _read_responses(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "archive_lists"), read_table(
        spark, data_dir, "monthly_archives"
    )


def _open_existing_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> GameStore:
    store = open_store(spark, output)
    store.adopt(
        read_table(spark, data_dir, "games"), read_table(spark, data_dir, "fetch_log")
    )
    return store
