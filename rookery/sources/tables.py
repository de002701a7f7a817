"""Readers for the input tables in a data directory. Each is `<name>.parquet`: a single file or a directory."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rookery import files
from rookery.operators.selection import within_dates
from rookery.schemas import TABLE_SCHEMAS
from rookery.sources.store import GameStore

logger = logging.getLogger(__name__)

# Approximate micro-batch size when a stream processes a backlog.
BATCH_BYTES = 64 * 2**30

# One directory, or several that are searched in order for each table.
DataDirs = str | Sequence[str]

_STORE_READERS = {"games": GameStore.games, "fetch_log": GameStore.fetch_log}


def read_table(spark: SparkSession, data_dir: DataDirs, name: str) -> DataFrame:
    """Read a table with its declared schema.

    A game store can be used as a data directory containing `games` and `fetch_log`. Jobs can therefore read
    a load's output directly, and see empty tables before the first load.
    """
    base_dir = _resolve_data_dir(spark, data_dir, name)
    if store := _try_open_store(spark, base_dir, name):
        return _STORE_READERS[name](store)
    return files.read_parquet(spark, f"{base_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def read_games(
    spark: SparkSession,
    data_dir: DataDirs,
    start_date: str | None,
    end_date: str | None,
) -> DataFrame:
    """Read the games between two dates (see `within_dates`), with partition pruning for a game store."""
    base_dir = _resolve_data_dir(spark, data_dir, "games")
    if store := _try_open_store(spark, base_dir, "games"):
        return store.games(start_date, end_date)
    return read_table(spark, base_dir, "games").filter(
        within_dates(start_date, end_date)
    )


def stream_table(
    spark: SparkSession, data_dir: DataDirs, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    base_dir = _resolve_data_dir(spark, data_dir, name)
    if _try_open_store(spark, base_dir, name):
        raise ValueError(
            f"{base_dir} has no {name}.parquet. A stream needs a table to which files are only added, so it cannot "
            "follow a game store, whose files are rewritten."
        )
    basename = f"{name}.parquet"
    if files.is_file(spark, f"{base_dir}/{basename}"):
        # A streaming source path must be a directory or a glob, so match a single file with a glob.
        basename = f"{{{basename}}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(files.escape_glob(f"{base_dir}/") + basename)


def _resolve_data_dir(spark: SparkSession, data_dir: DataDirs, name: str) -> str:
    """Return the first directory that contains the table, falling back to the last one."""
    *candidates, fallback = (
        data_dir if isinstance(data_dir, list | tuple) else [data_dir]
    )
    basenames = (
        [f"{name}.parquet", name] if name in _STORE_READERS else [f"{name}.parquet"]
    )
    return next(
        (
            base_dir
            for base_dir in candidates
            for basename in basenames
            if files.exists(spark, f"{base_dir}/{basename}")
        ),
        fallback,
    )


def _try_open_store(spark: SparkSession, base_dir: str, name: str) -> GameStore | None:
    if name not in _STORE_READERS or files.exists(spark, f"{base_dir}/{name}.parquet"):
        return None
    store = GameStore(spark, base_dir)
    if not store.exists():
        logger.warning("%s has no %s yet.", base_dir, name)
    return store
