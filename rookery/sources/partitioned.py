"""Partitioned Parquet tables that are updated by rewriting only the partitions that change.

With dynamic partition overwrite, Spark stages new partitions and commits them once every task has finished.
A rewrite can therefore read the partitions it replaces, and a lost executor or failed job leaves the table
unchanged. Partitions are swapped in one at a time, so a table supports only a single writer, and DataFrames
read before a write are stale after it.
A partition whose rows are all deleted keeps one empty Parquet file, so any Parquet reader sees the same table.
"""

import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rookery import files
from rookery.frames import empty_table
from rookery.functions.times import epoch_to_month_label, format_year_month
from rookery.operators.keys import get_latest_per_key, lookup_join
from rookery.schemas import TEXT, build_schema
from rookery.scratch import Workspace

# Flag column that ranks incoming rows above stored rows when used in an upsert's precedence.
INCOMING_DIR = "incoming"
# Optional tombstone column: an incoming row with this flag set deletes its key from the table.
WITHDRAWN_DIR = "withdrawn"

# Number of salt values: up to this many tasks write a partition even if it is too small for Spark to split by size.
_LANES = 4


class InterruptedSwapError(RuntimeError):
    """Raised when a writer was killed during a partition swap, so the table may be missing rows."""


@dataclass(frozen=True)
class Partitioning:
    """A partition column, with an optional expression to derive it when it is missing from the input."""

    column: str
    kind: DataType
    derive: Callable[[], Column] | None = None

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the partition column to `df` if it is missing."""
        return (
            df
            if self.column in df.columns
            else df.withColumn(self.column, self.derive())
        )


def partition_by_epoch_month(epoch_col: str) -> Partitioning:
    """Partition by `end_month=YYYY-MM`, derived from a column of epoch seconds."""
    return Partitioning(
        "end_month", TEXT, lambda: epoch_to_month_label(F.col(epoch_col))
    )


def partition_by_date_month(date_col: str) -> Partitioning:
    """Partition by `month=YYYY-MM`, derived from a date column."""
    return Partitioning("month", TEXT, lambda: format_year_month(F.col(date_col)))


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table at `path`, with each file sorted by the `sort_by` column.

    `subpartitioning` adds a second partition level, so only the subpartitions that change are rewritten.
    With `rebalance` disabled, tasks write their rows without a shuffle, which suits single-partition writes.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning
    sort_by: str = "username"
    rebalance: bool = True
    subpartitioning: Partitioning | None = None

    def exists(self) -> bool:
        """Return whether any rows have ever been written.

        Raises `InterruptedSwapError` after an incomplete partition swap. Every read and upsert calls this
        method, so they all fail fast in that case.
        """
        if uncommitted := next(
            files.find(self.spark, self.path, f".spark-staging-*/{self._leaf_pattern}"),
            None,
        ):
            raise InterruptedSwapError(
                f"A write to {self.path} stopped before it had moved {uncommitted} into place. Unless it is still "
                "running, move each partition in that staging folder over the table's own, and run the load again."
            )
        return any(files.find(self.spark, self.path, "*=*"))

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist. `where` may use partition columns."""
        return self._scan(where).select(*self.schema.names)

    def partitions(self) -> set:
        """Return the values of the non-empty partitions."""
        return self.partitions_of(self._scan())

    def partitions_of(self, df: DataFrame) -> set:
        """Return the distinct partition values for the rows in `df`."""
        values_df = (
            self.partitioning.add_to(df).select(self.partitioning.column).distinct()
        )
        return {value for (value,) in values_df.collect()}

    def within(self, partitions: Collection) -> Column:
        """Return a partition pruning predicate that restricts `read` to `partitions`."""
        return F.col(self.partitioning.column).isin(sorted(partitions))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._replace(
            (
                list(files.find(self.spark, self.path, self._leaf_pattern))
                if self.exists()
                else []
            ),
            df,
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions, or subpartitions, present in `df`."""
        self._write(df, "overwrite")

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        precedence: Sequence[str | Column] = (INCOMING_DIR,),
        collapse_repeats: bool = False,
        where: Column | None = None,
    ) -> int:
        """Upsert `df`, keeping the row with the highest `precedence` per key, and return the number of new keys.

        A precedence column that the table does not store is null for stored rows, and null ranks lowest.
        A row can belong to a different partition than the row it replaces, so the stored keys are scanned for
        matches; `where` narrows that scan. With `collapse_repeats`, stored rows are also deduplicated by key,
        even for keys absent from `df`, which shuffles all stored keys.

        Conflicts are resolved using only the key and precedence columns. A partition is rewritten only if one
        of its rows is replaced or deleted; otherwise new rows are appended. `df` is evaluated more than once,
        so stage it first if it is expensive to compute or depends on this table.
        """
        tombstone = (
            F.col(WITHDRAWN_DIR) if WITHDRAWN_DIR in df.columns else F.lit(False)
        )
        df = self._placed(df).withColumns(
            {INCOMING_DIR: F.lit(True), WITHDRAWN_DIR: tombstone, "leaf": self._leaf}
        )
        if not self.exists():
            self.overwrite_partitions(
                get_latest_per_key(df, key, precedence).filter(~F.col(WITHDRAWN_DIR))
            )
            return self.read().count()

        row_id = F.struct(F.xxhash64("_metadata.file_path"), "_metadata.row_index")
        meta_cols = {
            INCOMING_DIR: F.lit(False),
            WITHDRAWN_DIR: F.lit(False),
            "leaf": self._leaf,
            "address": row_id,
        }
        stored = self._scan(where).withColumns(meta_cols)
        candidates = (
            stored
            if collapse_repeats
            else lookup_join(stored, df.select(*key).distinct(), key, "left_semi")
        )
        with Workspace(self.spark) as workspace:
            changes = workspace.stage(
                _find_changed_keys(
                    df.unionByName(candidates, allowMissingColumns=True),
                    key,
                    precedence,
                )
            )
            is_upsert = F.col(INCOMING_DIR) & ~F.col(WITHDRAWN_DIR)
            leaf_changes = changes.select(
                F.explode_outer("losing").alias("old"),
                F.when(is_upsert, F.col("leaf")).alias("new"),
            )
            insert_count = F.count_if(F.col("old").isNull() & F.col("new").isNotNull())
            rewrite_dirs, target_dirs, n_inserted = leaf_changes.select(
                F.collect_set("old"), F.collect_set("new"), insert_count
            ).first()

            def get_upserted_rows(partition_filter: Column) -> DataFrame:
                upserts = df.filter(partition_filter).join(
                    changes.filter(is_upsert), [*key, "leaf"], "left_semi"
                )
                return get_latest_per_key(upserts, key, precedence).select(
                    *self._stored_schema.names
                )

            needs_rewrite = F.col("leaf").isin(rewrite_dirs)
            if rewrite_dirs:
                old = stored.filter(needs_rewrite).alias("old")
                change = changes.alias("change")
                key_conditions = [
                    F.col(f"old.{name}") == F.col(f"change.{name}") for name in key
                ]
                retained = old.join(
                    change,
                    [*key_conditions, F.expr("NOT old.address <=> change.address")],
                    "left_anti",
                )
                self._replace(
                    rewrite_dirs,
                    retained.select(*self._stored_schema.names).union(
                        get_upserted_rows(needs_rewrite)
                    ),
                )
            if set(target_dirs) - set(rewrite_dirs):
                self._write(get_upserted_rows(~needs_rewrite), "append")
        return n_inserted

    @property
    def _levels(self) -> list[Partitioning]:
        return [level for level in (self.partitioning, self.subpartitioning) if level]

    @property
    def _leaf(self) -> Column:
        """A row's leaf partition directory, relative to the table path."""
        return F.concat_ws(
            "/",
            *(
                F.concat_ws("=", F.lit(level.column), level.column)
                for level in self._levels
            ),
        )

    @property
    def _leaf_pattern(self) -> str:
        return "/".join(f"{level.column}=*" for level in self._levels)

    @property
    def _stored_schema(self) -> StructType:
        derived_cols = {
            level.column: level.kind
            for level in self._levels
            if level.column not in self.schema.names
        }
        return build_schema(self.schema, **derived_cols)

    def _placed(self, df: DataFrame) -> DataFrame:
        for level in self._levels:
            df = level.add_to(df)
        return df

    def _scan(self, where: Column | None = None) -> DataFrame:
        if not self.exists():
            return empty_table(self.spark, self._stored_schema)
        df = files.read_parquet(self.spark, self.path, self._stored_schema)
        return df if where is None else df.filter(where)

    def _replace(self, leaf_dirs: Collection[str], df: DataFrame) -> None:
        """Overwrite `leaf_dirs` with `df`. Spark skips partitions that receive no rows, so truncate those explicitly."""
        old_files = {
            leaf: next(files.find(self.spark, self.path, f"{leaf}/*.parquet"), None)
            for leaf in leaf_dirs
        }
        self.overwrite_partitions(df)
        for leaf, old_file in old_files.items():
            if old_file and files.exists(self.spark, f"{self.path}/{old_file}"):
                empty_df = empty_table(self.spark, self.schema).drop(
                    *(level.column for level in self._levels)
                )
                empty_df.write.parquet(f"{self.path}/{leaf}", mode="overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        df = self._placed(df)
        partition_cols = [level.column for level in self._levels]
        if self.rebalance:
            # A salted rebalance coalesces a small partition into a few files and splits a large one across many tasks.
            df = df.select(
                *self._stored_schema.names,
                (F.spark_partition_id() % _LANES).alias("lane"),
            )
            df = df.hint("rebalance", *partition_cols, "lane")
        (
            df.select(*self._stored_schema.names)
            .sortWithinPartitions(*partition_cols, self.sort_by)
            .write.option("partitionOverwriteMode", "dynamic")
            # With Hadoop's default attempt ID, an append would also commit files left behind by a killed append.
            .option("mapreduce.job.application.attempt.id", 1 + secrets.randbits(30))
            .parquet(self.path, mode=mode, partitionBy=partition_cols)
        )


def _find_changed_keys(
    versions: DataFrame, key: Sequence[str], precedence: Sequence[str | Column]
) -> DataFrame:
    """Return the keys to insert, update, delete or deduplicate.

    Each row gives the location of the key's highest-precedence version and, in `losing`, the partition
    directories that hold its stored rows and must be rewritten.
    """
    is_stored = ~F.col(INCOMING_DIR)
    resolved_keys = versions.groupBy(*key).agg(
        F.max(
            F.struct(
                F.struct(*precedence).alias("rank"),
                "address",
                "leaf",
                INCOMING_DIR,
                WITHDRAWN_DIR,
            )
        ).alias("winner"),
        F.count_if(is_stored).alias("n_stored"),
        F.collect_set(F.when(is_stored, F.col("leaf"))).alias("losing"),
    )
    changed_keys = resolved_keys.filter(
        F.col("winner")[INCOMING_DIR] | (F.col("n_stored") > 1)
    )
    return changed_keys.select(*key, "winner.*", "losing").drop("rank")
