"""Input readers and defaults shared across jobs."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from rookery.operators import factors
from rookery.operators.keys import deduplicate_games
from rookery.operators.local_time import with_local_time
from rookery.scratch import new_scratch_dir
from rookery.sources.store import GameStore
from rookery.sources.tables import read_table


def resolve_training_cutoff(cutoff: int | None) -> int:
    """Return the training cutoff as a Unix timestamp, defaulting to the current time."""
    return int(datetime.now(UTC).timestamp()) if cutoff is None else cutoff


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return `output`, defaulting to a new directory under the shared scratch directory."""
    return str(output) if output else new_scratch_dir(spark, "output")


def new_versioned_dir(spark: SparkSession, output: str | None, name: str) -> str:
    """Return a timestamped directory path for a report or model, so that runs do not overwrite each other."""
    return f"{resolve_output_dir(spark, output)}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"


def open_store(spark: SparkSession, output: str | None) -> GameStore:
    """Open the store in the job's output directory. It is empty unless `output` points to an existing store."""
    return GameStore(spark, resolve_output_dir(spark, output))


def read_local_time_games(
    spark: SparkSession, data_dir: str, *columns: str | Column
) -> DataFrame:
    """Read deduplicated games with `end_time`, the given columns, and the player's local day and hour."""
    games = deduplicate_games(
        read_table(spark, data_dir, "games"), "end_time", *columns
    )
    return with_local_time(games, read_table(spark, data_dir, "tracked_players"))


def read_daily_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest health factor entry for each player and day."""
    return factors.get_latest_entries(read_table(spark, data_dir, "daily_factors"))


def read_games_with_factors(
    spark: SparkSession, data_dir: str, *columns: str | Column
) -> DataFrame:
    """Return the games from `read_local_time_games` joined with their daily health factors."""
    return factors.join_daily_factors(
        read_local_time_games(spark, data_dir, *columns),
        read_daily_factors(spark, data_dir),
    )
