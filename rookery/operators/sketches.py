"""Approximate aggregations using mergeable sketches. Each scans once and shuffles only fixed-size summaries."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions import pgn, times
from rookery.functions.numbers import floor_to_multiple
from rookery.functions.results import count_aggs, sum_aggs
from rookery.operators.opponents import opponent_name

# The theta sketch retains the 2^14 smallest hashes. It is exact up to that cardinality, has a standard
# error of 0.8% above it, and gives the same estimate regardless of row order.
_DISTINCT_PRECISION = 14
# A quantile's rank error is at most 1 / 2,000 of the group size.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The frequent-items error is at most 3.5 / counters of the row count; this limits it to 7% of `min_share`.
_COUNTERS_PER_REPORTABLE_LINE = 50
# Pre-merge sketches into this many groups so that no task has to merge one from every input partition.
_MERGE_GROUPS = 256


def estimate_distinct_opponents(games: DataFrame) -> DataFrame:
    """Estimate the distinct opponent count per month and time class, with totals labelled `all`."""
    monthly_sketches = (
        games.filter(F.col("opponent") != "")
        .groupBy(
            times.epoch_to_month_number(F.col("end_time")).alias("month"), "time_class"
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg(opponent_name(), _DISTINCT_PRECISION).alias("met"),
        )
        .withColumn("end_month", times.month_label(F.col("month")))
    )
    n_opponents = F.theta_sketch_estimate(
        F.theta_union_agg("met", _DISTINCT_PRECISION)
    ).alias("n_opponents")
    return (
        monthly_sketches.cube("end_month", "time_class")
        .agg(*sum_aggs("n_rows"), n_opponents)
        .fillna("all")
    )


def estimate_accuracy_quantiles(games: DataFrame, band_width: int = 200) -> DataFrame:
    """Estimate p10, p50 and p90 accuracy per time class and rating band."""
    reviewed_games = games.filter(
        F.col("my_accuracy").isNotNull() & (F.col("my_rating") > 0)
    )
    quantiles = F.percentile_approx(
        "my_accuracy", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return reviewed_games.groupBy(
        "time_class",
        floor_to_multiple(F.col("my_rating"), band_width).alias("rating_band"),
    ).agg(
        *count_aggs("n_games"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def find_frequent_lines(
    games: DataFrame, depth: int = 8, min_share: float = 0.005
) -> DataFrame:
    """Find frequent opening lines of `depth` half-moves, among games that reach that depth.

    Every line with a share of at least `min_share` is returned, and none with a share below 80% of `min_share`.
    """
    share_threshold = 0.9 * min_share
    n_counters = math.ceil(_COUNTERS_PER_REPORTABLE_LINE / min_share)
    top_k = math.ceil(1 / (0.8 * min_share))

    moves = games.select(pgn.opening_moves(F.col("pgn"), depth).alias("moves"))
    lines = moves.select(
        F.when(F.size("moves") == depth, F.array_join("moves", " ")).alias("line")
    )
    sketch = F.expr(f"approx_top_k_accumulate(line, {n_counters})").alias("sketch")
    top_lines = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {top_k})"
    )
    return (
        lines.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .filter(F.col("line").isNotNull())
        .groupBy("merge_group")
        .agg(sketch, F.count("*").alias("n_total"))
        # Group by a constant so that empty input returns no rows; merging zero sketches would raise.
        .groupBy(F.lit("all"))
        .agg(top_lines.alias("top"), *sum_aggs("n_total"))
        .select(F.inline("top").alias("line", "n_games"), "n_total")
        .filter(F.col("n_games") >= share_threshold * F.col("n_total"))
    )
