"""Test that block-wise windows match standard window functions and split long series into bounded blocks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rookery.operators import series as series_module
from rookery.operators.series import Series
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half the rows share one key and timestamp. Values are pseudorandom or null."""
    return spark.range(300).selectExpr(
        "if(id % 2 = 0, 'busy', string(id % 23)) AS key",
        "if(id % 2 = 0, 0, id % 5) AS time",
        "id",
        "nullif(pmod(hash(id), 1000), pmod(hash(id), 500)) AS value",
    )


@pytest.mark.parametrize("block_rows", [1, 3, 16, 1_000])
def test_window_results_are_independent_of_block_size(
    rows, block_rows, monkeypatch, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(series_module, "BLOCK_ROWS", block_rows)
    value = F.col("value")
    series = Series.of(rows, ["key"], ["time", "id"])
    actual_df = (
        series.look_back(5, recent=F.sum(value).over(series.window.rowsBetween(-5, 0)))
        .running_max(high=value)
        .earlier_max(earlier_high=value)
        .numbered("number")
        .rows.drop("position", "block")
    )

    key_window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = rows.select(
        "*",
        F.sum(value).over(key_window.rowsBetween(-5, 0)).alias("recent"),
        F.max(value).over(key_window).alias("high"),
        F.max(value)
        .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier_high"),
        F.row_number().over(key_window).alias("number"),
    )
    assert_same_rows(
        collect_tuples(actual_df, *expected_df.columns), collect_tuples(expected_df)
    )


def test_block_size_limit_holds_with_tied_timestamps(rows, tiny_blocks, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    block_counts_df = (
        Series.of(rows, ["key"], ["time", "id"]).rows.groupBy("block").count()
    )
    assert max(collect_tuples(block_counts_df, "count")) == (series_module.BLOCK_ROWS,)
