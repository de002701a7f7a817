"""Materialize intermediate results to the cluster's shared storage so they survive executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rookery.files import get_fs_and_path, read_parquet
from rookery.session import settings_applied

_STAGING_SETTINGS = {
    # Shuffle files are no longer needed once the table is written, so they can be cleaned up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Small Arrow batches limit Python worker memory and allow buffer reuse.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Rows may hold megabytes of packed arrays, so the writer must check a row group's size often.
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        root_dir = tempfile.mkdtemp(prefix="rookery-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/rookery/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet and read it back.

    Unlike a checkpoint, a staged table supports column pruning and gives Spark accurate size statistics
    for choosing between a broadcast join and a shuffle join.
    """
    path = new_scratch_dir(df.sparkSession, "stage")
    _write(df, path)
    return read_parquet(df.sparkSession, path, df.schema)


class Workspace:
    """Context manager for temporary staged tables scoped to a single computation.

    Exiting the `with` block deletes only the tables that this workspace wrote. Use the module-level
    `stage` function for results that must outlive the block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard(*(table for table, _ in self._tables))

    def stage(self, df: DataFrame) -> DataFrame:
        """Write `df` to a new scratch directory and read it back."""
        path = new_scratch_dir(self._spark, "work")
        _write(df, path)
        table = read_parquet(self._spark, path, df.schema)
        self._tables.append((table, path))
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete the files backing `tables`, which must come from `Workspace.stage` and must not be read again."""
        paths_to_delete = {
            path
            for table, path in self._tables
            if any(table is other for other in tables)
        }
        self._tables = [
            entry for entry in self._tables if entry[1] not in paths_to_delete
        ]
        for path in paths_to_delete:
            fs, hadoop_path = get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)


def _write(df: DataFrame, path: str) -> None:
    with settings_applied(df.sparkSession, _STAGING_SETTINGS):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
