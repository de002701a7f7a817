"""Change point detection for rating trends.

Spark aggregates each series to one closing rating per day, which limits it to 366 rows a year regardless of
game volume. Each series is then fitted independently with a piecewise linear regression.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.operators.ratings import aggregate_active_days
from rookery.schemas import DATE, DOUBLE, INT, SERIES_KEY, TEXT, build_schema

# Pickle the fitting functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREND_DAYS = 30

_TURNING_POINTS_SCHEMA = build_schema(
    username=TEXT,
    time_class=TEXT,
    utc_day=DATE,
    rating=INT,
    kind=TEXT,
    trend_before=DOUBLE,
    trend_after=DOUBLE,
)
# A breakpoint is penalised more than a slope because its location is searched over all days.
_PARAMETERS_PER_BREAKPOINT = 3
# Ratings are integers, so the variance of the rounding error is used as a lower bound.
_MIN_VARIANCE = 1 / 12


def detect_turning_points(games: DataFrame, min_days: int = 7) -> DataFrame:
    """Return the days on which each series' trend changes, with slopes before and after in points per 30 days.

    Every segment spans at least `min_days` active days. `kind` is `peak` or `trough` if the direction
    reverses, and `upturn` or `downturn` otherwise.
    """
    daily_ratings = aggregate_active_days(games).select(
        *SERIES_KEY, "utc_day", "rating"
    )
    with_day_counts = daily_ratings.withColumn(
        "n_days", F.count("*").over(Window.partitionBy(*SERIES_KEY))
    )
    series = with_day_counts.where(F.col("n_days") > 2 * min_days).groupBy(*SERIES_KEY)
    return series.applyInPandas(
        lambda pdf: _detect_series_turning_points(pdf.sort_values("utc_day"), min_days),
        _TURNING_POINTS_SCHEMA,
    )


def _detect_series_turning_points(series: pd.DataFrame, min_days: int) -> pd.DataFrame:
    days = series["utc_day"].to_numpy("datetime64[D]").astype(int)
    time = (days - days[0]) / TREND_DAYS
    rating = series["rating"].to_numpy(float)
    breakpoints = _select_breakpoints(time, rating, min_days)
    if not breakpoints:
        return pd.DataFrame()

    slopes = np.linalg.lstsq(_build_design_matrix(time, breakpoints), rating)[0][
        1:
    ].cumsum()
    before, after = slopes[:-1], slopes[1:]
    conditions = {
        "peak": (before > 0) & (after < 0),
        "trough": (before < 0) & (after > 0),
        "upturn": after > before,
    }
    kind = np.select(list(conditions.values()), list(conditions), "downturn")
    return series.iloc[breakpoints].assign(
        kind=kind, trend_before=before, trend_after=after
    )[_TURNING_POINTS_SCHEMA.names]


def _select_breakpoints(
    time: np.ndarray, rating: np.ndarray, min_days: int
) -> list[int]:
    """Greedily add breakpoints until no candidates remain, and return the set with the lowest cost.

    Returns no breakpoints unless a set improves on both baselines: a linear trend and a random walk.
    """
    breakpoints = []
    best = []
    best_cost = min(_piecewise_linear_cost(time, rating, []), _random_walk_cost(rating))
    while (
        new_point := _find_best_breakpoint(time, rating, breakpoints, min_days)
    ) is not None:
        breakpoints = _refine_breakpoints(
            time, rating, sorted([*breakpoints, new_point]), new_point, min_days
        )
        if (cost := _piecewise_linear_cost(time, rating, breakpoints)) < best_cost:
            best, best_cost = breakpoints, cost
    return best


def _refine_breakpoints(
    time: np.ndarray,
    rating: np.ndarray,
    breakpoints: list[int],
    new_point: int,
    min_days: int,
) -> list[int]:
    """Re-optimise the neighbours of `new_point`, then `new_point` itself, each with the other breakpoints fixed."""
    index = breakpoints.index(new_point)
    for current in (
        *breakpoints[max(0, index - 1) : index],
        *breakpoints[index + 1 : index + 2],
        new_point,
    ):
        fixed = [point for point in breakpoints if point != current]
        breakpoints = sorted(
            [*fixed, _find_best_breakpoint(time, rating, fixed, min_days)]
        )
    return breakpoints


def _find_best_breakpoint(
    time: np.ndarray, rating: np.ndarray, breakpoints: list[int], min_days: int
) -> int | None:
    """Return the index where a new breakpoint most reduces the squared error, or None if there is no candidate."""
    boundaries = np.array([0, *breakpoints, len(time) - 1])
    candidates = np.flatnonzero(
        np.abs(np.arange(len(time))[:, None] - boundaries).min(axis=1) >= min_days
    )
    if not candidates.size:
        return None

    def dot_hinges(values: np.ndarray) -> np.ndarray:
        """Compute the dot product of `values` with the hinge function at each day, using cumulative sums."""
        return _reverse_cumsum(values * time) - time * _reverse_cumsum(values)

    basis = np.linalg.qr(_build_design_matrix(time, breakpoints)).Q.T
    residual_products = dot_hinges(rating - basis.T @ (basis @ rating))
    orthogonal_norms_sq = (
        dot_hinges(time)
        - time * dot_hinges(np.ones_like(time))
        - (dot_hinges(basis) ** 2).sum(axis=0)
    )
    return int(
        candidates[
            np.argmax(
                residual_products[candidates] ** 2 / orthogonal_norms_sq[candidates]
            )
        ]
    )


def _piecewise_linear_cost(
    time: np.ndarray, rating: np.ndarray, breakpoints: list[int]
) -> float:
    """Return the information criterion of a piecewise linear fit with the given breakpoints.

    Rating noise is autocorrelated and could be mistaken for a trend, so an AR(1) model is fitted to the
    residuals and only its innovations are scored.
    """
    design = _build_design_matrix(time, breakpoints)
    residuals = rating - design @ np.linalg.lstsq(design, rating)[0]
    innovations = (
        residuals[1:]
        - residuals[:-1] * np.linalg.lstsq(residuals[:-1, None], residuals[1:])[0]
    )
    return _information_criterion(
        innovations, 3 + _PARAMETERS_PER_BREAKPOINT * len(breakpoints)
    )


def _random_walk_cost(rating: np.ndarray) -> float:
    steps = np.diff(rating)
    return min(
        _information_criterion(steps, 0),
        _information_criterion(steps - steps.mean(), 1),
    )


def _information_criterion(residuals: np.ndarray, n_parameters: int) -> float:
    """Return the Bayesian information criterion (BIC) per observation, with a small-sample correction."""
    n = len(residuals)
    if n <= n_parameters + 1:
        return np.inf
    return np.log(np.mean(residuals**2) + _MIN_VARIANCE) + n_parameters * np.log(
        n
    ) / (n - n_parameters - 1)


def _build_design_matrix(time: np.ndarray, breakpoints: list[int]) -> np.ndarray:
    return np.column_stack(
        [np.ones_like(time), time, np.maximum(time[:, None] - time[breakpoints], 0)]
    )


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return values[..., ::-1].cumsum(axis=-1)[..., ::-1]
