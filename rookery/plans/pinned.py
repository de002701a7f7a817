"""Deterministic runs of the jobs that depend on the current time or on a filter, with those parameters pinned.

The underlying jobs default to the current time and no filter. These wrappers return the same result on any day,
so they can be compared with the queries in `sql/` and used in the tests on held-out games.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rookery.plans import games, loading, modelling, openings, ratings

RUN_TIME = datetime(2025, 3, 20, tzinfo=UTC)
LEARN_BEFORE = int(datetime(2024, 12, 1, tzinfo=UTC).timestamp())


def games_by_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rapid games won as white."""
    return games.games_by_attributes(
        spark, data_dir, time_class="rapid", color="white", result="win"
    )


def games_by_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games played in 2024."""
    return games.games_by_date_range(spark, data_dir, "2024-01-01", "2024-12-31")


def pending_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months pending ingestion as of `RUN_TIME`."""
    return loading.pending_months(spark, data_dir, run_time=RUN_TIME)


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected ingestion outcome for each month pending as of `RUN_TIME`."""
    return loading.ingest_run_report(spark, data_dir, run_time=RUN_TIME)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load at `RUN_TIME` and return the store's contents."""
    return loading.incremental_ingest(spark, data_dir, run_time=RUN_TIME)


def periodic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three loads at `RUN_TIME`; the first excludes responses that landed in the last 30 minutes."""
    first_run_cutoff = RUN_TIME - timedelta(minutes=30)
    return loading.periodic_ingest(
        spark, data_dir, run_time=RUN_TIME, n_runs=3, landed_before=[first_run_cutoff]
    )


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the failure recovery scenario for a load at `RUN_TIME`."""
    return loading.ingest_restart(spark, data_dir, run_time=RUN_TIME)


def reload_partial_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload months that were logged while still in progress and have ended by `RUN_TIME`."""
    return loading.reload_partial_months(spark, data_dir, run_time=RUN_TIME)


def history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history report after a load at `RUN_TIME`."""
    return loading.history_report(spark, data_dir, run_time=RUN_TIME)


def factor_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the factor study after a load at `RUN_TIME`."""
    return loading.factor_study(spark, data_dir, run_time=RUN_TIME)


def store_health_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join games with health data after a load at `RUN_TIME`."""
    return loading.store_health_join(spark, data_dir, run_time=RUN_TIME)


def opening_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend openings based on games played before `LEARN_BEFORE`."""
    return openings.opening_recommendations(spark, data_dir, learn_before=LEARN_BEFORE)


def rating_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast ratings for the month starting at `LEARN_BEFORE`."""
    return ratings.rating_forecast(spark, data_dir, learn_before=LEARN_BEFORE)


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win probabilities for games played at or after `LEARN_BEFORE`."""
    return modelling.win_probability_model(spark, data_dir, learn_before=LEARN_BEFORE)


def estimate_missing_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing accuracy values with a model trained on games before `LEARN_BEFORE`."""
    return modelling.estimate_missing_accuracy(
        spark, data_dir, learn_before=LEARN_BEFORE
    )
