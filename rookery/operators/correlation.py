"""Correlate external factors with winning and accuracy.

A factor has one value per player and day, so games are aggregated by day before the join and statistics are
weighted by the daily game count. This is equivalent to computing them over individual games. Values are
centred before squaring to avoid losing precision on large values with low variance.

Games must include `local_day`, and `factors` must have one row per player and day (see
`rookery.operators.factors`).
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.frames import create_literal_df
from rookery.functions.results import won
from rookery.operators.keys import lookback_join, lookup_join
from rookery.schemas import DAY_KEY, FACTORS
from rookery.scratch import checkpoint


def correlate_with_winning(
    games: DataFrame, factors: DataFrame, factor_cols: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute Pearson's r between each factor and winning across all players; null if either is constant."""
    correlations = _compute_pooled_correlation(
        _unpivot_factors(_days(games).join(factors, DAY_KEY), factor_cols, []),
        ["factor"],
    )
    return _fill_missing_groups(correlations, factor=factor_cols)


def correlate_by_lag(
    games: DataFrame,
    factors: DataFrame,
    factor_cols: Sequence[str] = FACTORS,
    max_lag: int = 7,
) -> DataFrame:
    """Correlate winning with each factor lagged by 0 to `max_lag` days. Missing days are not filled."""
    daily_stats = _days(games).withColumn("played_on", F.unix_date("local_day"))
    daily_factors = factors.withColumn("measured_on", F.unix_date("local_day"))
    joined = lookback_join(
        daily_stats, daily_factors, "played_on", "measured_on", max_lag + 1
    )
    long_df = _unpivot_factors(
        joined.withColumn("lag_days", F.col("played_on") - F.col("measured_on")),
        factor_cols,
        ["lag_days"],
    )
    return _fill_missing_groups(
        _compute_pooled_correlation(long_df, ["factor", "lag_days"]),
        factor=factor_cols,
        lag_days=range(max_lag + 1),
    )


def correlate_by_time_class(
    games: DataFrame, factors: DataFrame, factor_cols: Sequence[str] = FACTORS
) -> DataFrame:
    """Correlate each factor with winning per time class, including classes with games but no factor values."""
    long_df = _unpivot_factors(
        _days(games, "time_class").join(factors, DAY_KEY, "left"),
        factor_cols,
        ["time_class"],
    )
    return _compute_pooled_correlation(long_df, ["time_class", "factor"])


def correlate_by_player(
    games: DataFrame, factors: DataFrame, factor_cols: Sequence[str] = FACTORS
) -> DataFrame:
    """Correlate each factor with winning and accuracy per player. Accuracy uses reviewed games only."""
    outcomes = ["won", "accuracy"]
    long_df = _unpivot_factors(
        _days(games).join(factors, DAY_KEY), factor_cols, ["username"], outcomes
    )
    return (
        _compute_moments(long_df, ["username", "factor"], outcomes)
        .filter(F.col("won.n") > 0)
        .select(
            "username",
            "factor",
            F.col("won.n").alias("n_pairs"),
            _pearson(F.col("won")).alias("r_win"),
            F.col("accuracy.n").alias("n_reviewed"),
            _pearson(F.col("accuracy")).alias("r_accuracy"),
        )
    )


def estimate_within_player_effects(
    games: DataFrame, factors: DataFrame, factor_cols: Sequence[str] = FACTORS
) -> DataFrame:
    """Estimate the within-player change in win probability per unit of each factor.

    This is the slope of a fixed-effects regression with one intercept per player, which controls for
    between-player differences such as stronger players also sleeping better.
    """
    long_df = _unpivot_factors(
        _days(games).join(factors, DAY_KEY), factor_cols, ["username"]
    )
    win_moments = F.col("won")
    sxy, sxx = (
        F.sum(F.when(win_moments["x_varies"], win_moments[name]))
        for name in ("sxy", "sxx")
    )
    effects = (
        _compute_moments(long_df, ["username", "factor"])
        .filter(win_moments["n"] > 0)
        .groupBy("factor")
        .agg(
            F.count("*").alias("n_players"),
            F.sum(win_moments["n"]).alias("n_pairs"),
            F.try_divide(sxy, sxx).alias("slope"),
        )
    )
    return _fill_missing_groups(effects, factor=factor_cols)


def _days(games: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate each outcome per player and day to its count, mean, centred sum of squares, min and max."""
    outcomes = {
        "won": won().cast("double"),
        "accuracy": F.col("my_accuracy").cast("double"),
    }
    summaries = [
        F.struct(
            F.count(y).alias("n"),
            F.avg(y).alias("mean"),
            (F.var_pop(y) * F.count(y)).alias("squares"),
            F.min(y).alias("low"),
            F.max(y).alias("high"),
        ).alias(name)
        for name, y in outcomes.items()
    ]
    return games.groupBy(*DAY_KEY, *group_cols).agg(*summaries)


def _unpivot_factors(
    daily_stats: DataFrame,
    factor_cols: Sequence[str],
    group_cols: list[str],
    outcomes: Sequence[str] = ("won",),
) -> DataFrame:
    """Unpivot to one row per day and factor, with value `x`. Checkpointed as `_compute_moments` reads it twice."""
    factor_values = [F.col(name).cast("double") for name in factor_cols]
    projected = checkpoint(daily_stats.select(*group_cols, *outcomes, *factor_values))
    return projected.unpivot([*group_cols, *outcomes], list(factor_cols), "factor", "x")


def _compute_moments(
    long_df: DataFrame,
    group_cols: list[str],
    outcomes: Sequence[str] = ("won",),
    few_groups: bool = False,
) -> DataFrame:
    """Compute the pair count, centred sums of squares and products, and variation flags per group and outcome."""
    means = long_df.groupBy(*group_cols).agg(
        *(_weighted_means(F.col(y)).alias(f"{y}_centre") for y in outcomes)
    )
    joined = lookup_join(
        long_df, F.broadcast(means) if few_groups else means, group_cols, "inner"
    )
    return joined.groupBy(*group_cols).agg(
        *(_centred_sums(F.col(y), F.col(f"{y}_centre")).alias(y) for y in outcomes)
    )


def _pairs(summary: Column) -> Column:
    """Return the number of (value, outcome) pairs a row represents, or null if none so aggregates skip it."""
    return F.when(F.col("x").isNotNull() & (summary["n"] > 0), summary["n"])


def _weighted_means(summary: Column) -> Column:
    n = _pairs(summary)
    return F.struct(
        (F.sum(n * F.col("x")) / F.sum(n)).alias("x"),
        (F.sum(n * summary["mean"]) / F.sum(n)).alias("y"),
    )


def _centred_sums(summary: Column, means: Column) -> Column:
    n = _pairs(summary)
    dx = F.col("x") - means["x"]
    dy = summary["mean"] - means["y"]
    x, y_min, y_max = (
        F.when(n.isNotNull(), value)
        for value in (F.col("x"), summary["low"], summary["high"])
    )
    return F.struct(
        F.coalesce(F.sum(n), F.lit(0)).alias("n"),
        F.sum(n * dx * dx).alias("sxx"),
        F.sum(n * dx * dy).alias("sxy"),
        F.sum(n * dy * dy + summary["squares"]).alias("syy"),
        (F.min(x) < F.max(x)).alias("x_varies"),
        (F.min(y_min) < F.max(y_max)).alias("y_varies"),
    )


def _pearson(moments: Column) -> Column:
    r = F.try_divide(moments["sxy"], F.sqrt(moments["sxx"]) * F.sqrt(moments["syy"]))
    return F.when(moments["x_varies"] & moments["y_varies"], r)


def _compute_pooled_correlation(long_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute Pearson's r per group. `group_cols` must have bounded cardinality (factor, lag or time class)."""
    win_moments = F.col("won")
    moments = _compute_moments(long_df, group_cols, few_groups=True)
    return moments.select(
        *group_cols,
        win_moments["n"].alias("n_pairs"),
        _pearson(win_moments).alias("pearson_r"),
    )


def _fill_missing_groups(df: DataFrame, **group_values: Sequence) -> DataFrame:
    """Add a row with zero counts for each combination of `group_values` missing from `df`.

    `df` only contains rows for these combinations, which bounds the broadcast size.
    """
    all_groups = create_literal_df(
        df.sparkSession,
        list(product(*group_values.values())),
        df.select(*group_values).schema,
    )
    count_cols = [name for name in df.columns if name.startswith("n_")]
    return all_groups.join(F.broadcast(df), list(group_values), "left").fillna(
        0, count_cols
    )
