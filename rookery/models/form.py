"""Detect periods in which a player performed significantly above or below their baseline."""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.results import expected_points, rating_difference, sum_aggs, won
from rookery.schemas import DOUBLE, FACTORS, INT, build_schema

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OUTCOMES = ("won", "surprise", "accuracy")
_WEEK_KEY = ["username", "week"]
# Weekly partial aggregates for each metric. They are additive, so they roll up to period and player totals.
_PARTIAL_AGGS = {
    "n": "count({})",
    "sum": "sum(double({}))",
    "squares": "sum(pow(double({}), 2))",
}
# A variance below this is treated as floating-point error on a constant value.
_VARIANCE_EPSILON = 1e-9


def detect_anomalous_periods(
    games: DataFrame,
    factors: DataFrame,
    factor_cols: Sequence[str] = FACTORS,
    min_score: float = 3.5,
) -> DataFrame:
    """Return one row per anomalous period, with the change in health metrics relative to the player's other days.

    Every range of consecutive weeks (Monday to Sunday, local time) containing at most half of a player's games
    is compared with all their other weeks. Its `score` is the z-score of its accuracy or its rating-adjusted
    results, whichever is more extreme. The standard error accounts for sample size, so evidence accumulates
    across sparse weeks. If the highest absolute score reaches `min_score`, that period is labelled `hot` or
    `cold` and the search repeats on the remaining weeks.

    Games must be deduplicated and include `local_day`. Each player's search loads one row per calendar week.
    """
    metrics = [*_OUTCOMES, *factor_cols]
    agg_cols = [f"{metric}_{stat}" for metric in metrics for stat in _PARTIAL_AGGS]
    outcomes_df = games.withColumns(
        {"won": won(), "surprise": _points_residual(), "accuracy": F.col("my_accuracy")}
    )
    weekly_df = (
        _aggregate_weekly(outcomes_df, _OUTCOMES)
        .join(_aggregate_weekly(factors, factor_cols), _WEEK_KEY, "full")
        .fillna(0)
    )
    weekly_df = weekly_df.selectExpr(
        "*",
        *(
            f"sum({name}) OVER (PARTITION BY username) AS all_{name}"
            for name in agg_cols
        ),
    )

    labelled_df = weekly_df.groupBy("username").applyInPandas(
        lambda pdf: _label_anomalous_weeks(pdf.sort_values("week"), min_score),
        build_schema(weekly_df.schema, spell=INT, score=DOUBLE),
    )
    periods_df = (
        labelled_df.withColumn(
            "form", F.when(F.col("score") > 0, "hot").otherwise("cold")
        )
        .groupBy("username", "spell", "form", "score")
        .agg(
            F.min("week").alias("first_day"),
            F.date_add(F.max("week"), 6).alias("last_day"),
            *sum_aggs(*agg_cols),
            *(F.max(f"all_{name}").alias(f"all_{name}") for name in agg_cols),
        )
    )
    return periods_df.select(
        "username",
        "first_day",
        "last_day",
        "form",
        "score",
        F.col("won_n").alias("n_games"),
        _mean("won").alias("win_rate"),
        _baseline_mean("won").alias("usual_win_rate"),
        _mean("accuracy").alias("avg_my_accuracy"),
        _baseline_mean("accuracy").alias("usual_accuracy"),
        *(
            (_mean(name) - _baseline_mean(name)).alias(f"{name}_change")
            for name in factor_cols
        ),
    )


def _points_residual() -> Column:
    """Return actual points minus the points expected from ratings. Assume even odds if either rating is missing."""
    points = F.when(won(), 1.0).when(F.col("result") == "draw", 0.5).otherwise(0.0)
    return points - expected_points(F.coalesce(rating_difference(), F.lit(0)))


def _aggregate_weekly(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    aggs = [
        F.expr(f"{sql.format(name)} AS {name}_{stat}")
        for name in metrics
        for stat, sql in _PARTIAL_AGGS.items()
    ]
    return df.groupBy("username", F.trunc("local_day", "week").alias("week")).agg(*aggs)


def _mean(metric: str) -> Column:
    return F.expr(f"try_divide({metric}_sum, {metric}_n)")


def _baseline_mean(metric: str) -> Column:
    return F.expr(
        f"try_divide(all_{metric}_sum - {metric}_sum, all_{metric}_n - {metric}_n)"
    )


def _label_anomalous_weeks(weeks: pd.DataFrame, min_score: float) -> pd.DataFrame:
    """Return the weeks in anomalous periods, labelled with the period's ID and score."""
    active_weeks = np.flatnonzero(weeks["won_n"])
    baseline_mask = np.ones(len(active_weeks))
    candidate_mask = np.ones((len(active_weeks), len(active_weeks)))
    periods = []
    while baseline_mask.any():
        result_z, accuracy_z = (
            _interval_z_scores(weeks.iloc[active_weeks], baseline_mask, metric)
            for metric in ("surprise", "accuracy")
        )
        scores = candidate_mask * np.where(
            np.abs(result_z) >= np.abs(accuracy_z), result_z, accuracy_z
        )
        first, last = np.unravel_index(np.abs(scores).argmax(), scores.shape)
        if not abs(scores[first, last]) >= min_score > 0:
            break
        periods.append(
            weeks.iloc[active_weeks[first] : active_weeks[last] + 1].assign(
                spell=len(periods), score=scores[first, last]
            )
        )
        # Exclude the period from the baseline, or normal weeks next to a deep slump would be flagged as hot.
        baseline_mask[first : last + 1] = candidate_mask[: last + 1, first:] = 0
    return pd.concat(periods) if periods else pd.DataFrame()


def _interval_z_scores(
    weeks: pd.DataFrame, baseline_mask: np.ndarray, metric: str
) -> np.ndarray:
    """Return the z-score of each (first week, last week) interval's mean against the other baseline weeks."""
    counts, sums, squares = (
        baseline_mask * weeks[f"{metric}_{stat}"].to_numpy(float)
        for stat in _PARTIAL_AGGS
    )
    n_all = max(counts.sum(), 1)
    mean = sums.sum() / n_all
    variance = squares.sum() / n_all - mean**2
    n, total = (
        values.cumsum() - (values.cumsum() - values)[:, None]
        for values in (counts, sums)
    )
    is_valid = (n > 0) & (2 * n <= n_all) & (variance > _VARIANCE_EPSILON)
    return np.where(is_valid, total - n * mean, 0) / np.sqrt(
        np.where(is_valid, variance * n * (1 - n / n_all), 1)
    )
