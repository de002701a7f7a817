"""Exact window calculations over ordered series that can be too large for a single task.

A window partitioned by player would send a high-volume account's whole history to one task. `Series` instead
range-partitions and sorts all rows, which can split even one player's games from the same second, and groups
them into fixed-size blocks. Windows run per block, with any required state carried over from earlier blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rookery.frames import create_literal_df
from rookery.schemas import BIGINT, INT, build_schema
from rookery.scratch import checkpoint

BLOCK_ROWS = 20_000


@dataclass(frozen=True)
class Series:
    """One ordered series per `key`. The `position` column of `rows` is consecutive within each series."""

    rows: DataFrame
    key: Sequence[str]

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> Self:
        """Sort and number `rows`. The sort is eagerly checkpointed, so positions are stable across retries."""
        sorted_rows = checkpoint(
            rows.repartitionByRange(*key, *order)
            .sortWithinPartitions(*key, *order)
            .withColumns(
                {
                    "range": F.spark_partition_id(),
                    "row_id": F.monotonically_increasing_id(),
                }
            )
        )
        # Row IDs are consecutive within a partition. One offset per shuffle partition makes them globally consecutive.
        partition_stats = sorted(
            sorted_rows.groupBy("range").agg(F.min("row_id"), F.count("*")).collect()
        )
        start_positions = accumulate(
            (n_rows for _, _, n_rows in partition_stats), initial=0
        )
        offsets = [
            (partition_id, start - first_id)
            for (partition_id, first_id, _), start in zip(
                partition_stats, start_positions
            )
        ]
        offset_table = create_literal_df(
            rows.sparkSession, offsets, build_schema(range=INT, shift=BIGINT)
        )

        position = F.col("row_id") + F.col("shift")
        numbered = sorted_rows.join(F.broadcast(offset_table), "range").select(
            *rows.columns,
            position.alias("position"),
            _block_id(position).alias("block"),
        )
        return cls(numbered, key)

    @property
    def window(self) -> WindowSpec:
        """The per-block window spec for expressions passed to `look_back`."""
        return Window.partitionBy(*self.key, "block").orderBy("position")

    def look_back(self, n_rows: int, **columns: Column) -> Self:
        """Add window expressions that depend on at most `n_rows` preceding rows.

        The `n_rows` rows before each block are replicated into it as overlap, then dropped afterwards.
        """
        source_block = _block_id(F.col("position"))
        target_blocks = F.sequence(source_block, _block_id(F.col("position") + n_rows))
        rows = self.rows.withColumn("block", F.explode(target_blocks)).withColumns(
            columns
        )
        return replace(self, rows=rows.filter(F.col("block") == source_block))

    def running_max(self, **columns: Column) -> Self:
        """Add the maximum non-null value from the start of the series up to and including each row."""
        return self._max_through(Window.currentRow, columns)

    def earlier_max(self, **columns: Column) -> Self:
        """Add the maximum non-null value over all preceding rows of the series; null for the first row."""
        return self._max_through(-1, columns)

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number within each series."""
        rows = self.running_max(**{name: -F.col("position")}).rows
        return replace(
            self, rows=rows.withColumn(name, F.col("position") + F.col(name) + 1)
        )

    def checkpointed(self) -> Self:
        """Materialize the columns added so far. Needed between chained running maxima, as each reads its input twice."""
        return replace(self, rows=checkpoint(self.rows))

    def _max_through(self, frame_end: int, columns: dict[str, Column]) -> Self:
        block_key = [*self.key, "block"]
        block_maxima = self.rows.groupBy(*block_key).agg(
            *(F.max(expr).alias(name) for name, expr in columns.items())
        )

        # This window has one row per block. Only series that span multiple blocks have state to carry over.
        preceding_blocks = (
            Window.partitionBy(*self.key)
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_maxima = block_maxima.select(
            *block_key,
            F.count("*").over(preceding_blocks).alias("n_earlier"),
            F.struct(
                *(F.max(name).over(preceding_blocks).alias(name) for name in columns)
            ).alias("carried"),
        ).filter(F.col("n_earlier") > 0)

        running_window = self.window.rowsBetween(Window.unboundedPreceding, frame_end)
        rows = self.rows.join(preceding_maxima, block_key, "left").withColumns(
            {
                name: F.greatest(
                    F.max(expr).over(running_window), F.col("carried")[name]
                )
                for name, expr in columns.items()
            }
        )
        return replace(self, rows=rows.drop("n_earlier", "carried"))


def _block_id(position: Column) -> Column:
    return F.floor(position / BLOCK_ROWS)
