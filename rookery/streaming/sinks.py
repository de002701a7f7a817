"""Idempotent micro-batch sinks. A batch that Spark replays after a failure is applied only once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rookery.functions.times import epoch_to_month_label
from rookery.schemas import BIGINT, build_schema
from rookery.scratch import Workspace
from rookery.sources.partitioned import (
    INCOMING_DIR,
    WITHDRAWN_DIR,
    PartitionedTable,
    Partitioning,
    partition_by_epoch_month,
)

_MIN_MONTH_SECONDS = 28 * 86_400


class BatchLog:
    """An append-only table with one partition per batch. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._table = PartitionedTable(
            spark, path, schema, Partitioning("batch_id", BIGINT), rebalance=False
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return its rows, read back from storage."""
        self._table.overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id)))
        return self._table.read(F.col("batch_id") == batch_id)

    def read(self) -> DataFrame:
        """Read the rows from all batches."""
        return self._table.read()


class TimePartitionedLog:
    """An append-only log for range queries on `time_col` (epoch seconds). No column may contain nulls.

    It is partitioned by month and then by batch, and its files are sorted by time. Queries use partition
    pruning to select months, and Parquet statistics to skip out-of-range data within them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_col: str
    ):
        by_batch = Partitioning("batch_id", BIGINT)
        self._table = PartitionedTable(
            spark,
            path,
            schema,
            partition_by_epoch_month(time_col),
            time_col,
            subpartitioning=by_batch,
        )
        self._time = time_col

    def append_unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate rows within the batch and against earlier batches, then write and return the new rows."""
        df = df.select(*self._table.schema.names).distinct()
        if batch_id > 0:
            existing_df = self.during(df, self._time, self._time, batch_id - 1)
            # Semi join first so that a small batch is broadcast and the log is scanned without a shuffle.
            df = df.join(
                existing_df.join(df, df.columns, "left_semi"), df.columns, "left_anti"
            )
        self._table.overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id)))
        return self._table.read(F.col("batch_id") == batch_id)

    def during(
        self,
        intervals: DataFrame,
        start_col: str | Column,
        end_col: str | Column,
        batch_id: int,
    ) -> DataFrame:
        """Return a superset of the rows within `intervals`, from batches up to and including `batch_id`."""
        time_ranges = get_monthly_time_ranges(intervals, start_col, end_col)
        in_range = self._table.within(time_ranges) & overlaps(
            time_ranges, self._time, self._time
        )
        return self._table.read(in_range & (F.col("batch_id") <= batch_id))


class RunningAggregates:
    """Aggregates per `key`, updated incrementally from each batch's partial aggregates.

    The partition must be derivable from the key. Every rewritten partition is tagged with the batch ID, so a
    replay skips the partitions that it has already updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partitioning: Partitioning,
    ):
        self._table = PartitionedTable(
            spark, path, build_schema(schema, batch_id=BIGINT), partitioning, key[0]
        )
        self._key = key

    def add(self, partial_aggs: DataFrame, batch_id: int, *agg_exprs: Column) -> None:
        """Merge `partial_aggs` into the stored aggregates using `agg_exprs`. `partial_aggs` is evaluated twice."""
        table = self._table
        affected_partitions = table.partitions_of(partial_aggs)
        committed_partitions = table.partitions_of(
            table.read(
                table.within(affected_partitions) & (F.col("batch_id") == batch_id)
            )
        )
        if pending_partitions := affected_partitions - committed_partitions:
            updates = table.partitioning.add_to(partial_aggs).filter(
                table.within(pending_partitions)
            )
            combined_df = table.read(table.within(pending_partitions)).unionByName(
                updates, allowMissingColumns=True
            )
            batch_id_col = F.lit(batch_id).cast(BIGINT).alias("batch_id")
            table.overwrite_partitions(
                combined_df.groupBy(*self._key).agg(*agg_exprs, batch_id_col)
            )

    def read(self) -> DataFrame:
        """Read the current aggregates."""
        return self._table.read().drop("batch_id")


def get_monthly_time_ranges(
    intervals: DataFrame, start_col: str | Column, end_col: str | Column
) -> dict[str, tuple[int, int]]:
    """Map each month (YYYY-MM) that `intervals` overlap to an epoch-second range covering the overlapping intervals.

    A single late row adds a short range in its own month without widening the ranges of other months.
    """
    bounds = intervals.select(start_col, end_col).toDF("first", "last")
    sample_times = F.array_append(
        F.sequence("first", "last", F.lit(_MIN_MONTH_SECONDS).cast(BIGINT)),
        F.col("last"),
    )
    by_month = bounds.withColumn("moment", F.explode(sample_times)).groupBy(
        epoch_to_month_label(F.col("moment"))
    )
    return {
        month: (low, high)
        for month, low, high in by_month.agg(F.min("first"), F.max("last")).collect()
    }


def overlaps(
    time_ranges: Mapping[str, tuple[int, int]], start_col: str, end_col: str
) -> Column:
    """Build a filter for rows where [`start_col`, `end_col`] overlaps any time range. Supports predicate pushdown."""
    predicates = [
        (F.col(end_col) >= low) & (F.col(start_col) <= high)
        for low, high in time_ranges.values()
    ] or [F.lit(False)]
    # Combine into a balanced tree, because a chain of hundreds of ORs would overflow the optimiser's stack.
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]


def replace_rows(
    table: PartitionedTable, old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> None:
    """Replace the stored rows in `old_df` with `new_df`, touching only the partitions where they differ."""
    columns = table.schema.names
    signed_df = new_df.select(*columns, F.lit(1).alias("sign")).union(
        old_df.select(*columns, F.lit(-1))
    )
    diff_df = (
        signed_df.groupBy(*columns)
        .agg(F.sum("sign").alias("sign"))
        .filter(F.col("sign") != 0)
    )
    with Workspace(table.spark) as workspace:
        changes = workspace.stage(
            diff_df.select(*columns, (F.col("sign") < 0).alias(WITHDRAWN_DIR))
        )
        table.upsert(
            changes,
            key,
            [INCOMING_DIR, ~F.col(WITHDRAWN_DIR)],
            where=table.within(table.partitions_of(changes)),
        )
