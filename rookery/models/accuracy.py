"""Linear models of a player's accuracy score from game reviews."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rookery.frames import create_literal_df
from rookery.functions.results import valid_rating_or_null
from rookery.operators.keys import salted_lookup_join, deduplicate_games
from rookery.schemas import (
    BIGINT,
    DOUBLE,
    FACTORS,
    GAME_KEY,
    TEXT,
    TIME_CLASSES,
    build_schema,
)
from rookery.scratch import checkpoint, stage

_PREDICTORS = ("my_rating", *FACTORS)
_TERMS = ("intercept", *_PREDICTORS)
_ESTIMATES_SCHEMA = build_schema(
    time_class=TEXT, term=TEXT, n_games=BIGINT, coefficient=DOUBLE, std_error=DOUBLE
)
# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12

# Features available for unreviewed games. A missing rating is imputed as 0 and gets its own indicator.
_GAME_FEATURES = (
    "coalesce(my_rating, 0)",
    "my_rating IS NULL",
    "coalesce(opponent_rating, 0)",
    "opponent_rating IS NULL",
    "if(my_rating IS NULL, coalesce(opponent_rating, 0), 0)",
    "result = 'win'",
    "result = 'loss'",
    "color = 'white'",
    "log1p(greatest(num_moves, 0))",
    *(f"time_class = '{name}'" for name in TIME_CLASSES[1:]),
)
# Shrink each player's offset as if they had this many additional games with a zero residual.
_OFFSET_PRIOR_GAMES = 20
_SCALE_MIDPOINT = 50.0


@dataclass(frozen=True)
class _OlsFit:
    """OLS coefficients for `_TERMS`, and their variances per unit of residual variance."""

    coefficients: np.ndarray
    variances: np.ndarray


def factor_model(games: DataFrame, min_games: int = 10) -> DataFrame:
    """Fit an OLS regression of accuracy on rating and health metrics for each time class.

    Games must be deduplicated and include their day's metrics. One pass aggregates each class's covariances and
    a second its residuals; only these aggregates are collected to the driver. Estimates are null for a class
    with fewer than `min_games` complete rows or with collinear terms.
    """
    columns = [*_PREDICTORS, "my_accuracy"]
    complete_df = games.filter(F.col("my_rating") > 0).dropna(subset=columns)
    training_df = checkpoint(
        complete_df.select(
            "time_class", *(F.col(name).cast("double") for name in columns)
        )
    )

    class_moments = (
        training_df.groupBy("time_class").agg(*_moment_aggs(columns)).collect()
    )
    fits = {
        row.time_class: fit
        for row in class_moments
        if row.n >= min_games and (fit := _solve_ols(row))
    }
    rss_by_class = _residual_sum_of_squares(training_df, fits)

    estimates = []
    for time_class, n in ((row.time_class, row.n) for row in class_moments):
        values = [(None, None)] * len(_TERMS)
        if fit := fits.get(time_class):
            residual_variance = rss_by_class[time_class] / (n - len(_TERMS))
            values = [
                (float(b), math.sqrt(residual_variance * v))
                for b, v in zip(fit.coefficients, fit.variances)
            ]
        estimates += [
            (time_class, term, n, *value) for term, value in zip(_TERMS, values)
        ]
    return create_literal_df(games.sparkSession, estimates, _ESTIMATES_SCHEMA)


def estimate_missing(games: DataFrame, train_cutoff: int) -> DataFrame:
    """Predict accuracy for unreviewed games, and for a holdout of reviewed games from `train_cutoff` onwards.

    A linear regression on ratings, result, colour, move count and time class is trained on the earlier reviewed
    games. Each player's shrunken mean residual is then added as an offset. Games are deduplicated first.
    """
    features = F.array(*(F.expr(sql).cast("double") for sql in _GAME_FEATURES))
    is_training = F.col("my_accuracy").isNotNull() & (F.col("end_time") < train_cutoff)
    ratings = (
        valid_rating_or_null(name).alias(name)
        for name in ("my_rating", "opponent_rating")
    )
    input_cols = (*ratings, "result", "color", "num_moves", "time_class")
    deduplicated_df = stage(
        deduplicate_games(games, "my_accuracy", is_training.alias("known"), *input_cols)
    )

    training_df = deduplicated_df.filter("known")
    baseline = F.lit(_SCALE_MIDPOINT)
    if not training_df.isEmpty():
        regression = LinearRegression(
            labelCol="my_accuracy", regParam=0.01, solver="normal"
        )
        model = regression.fit(
            training_df.withColumn("features", array_to_vector(features))
        )
        baseline = _linear_predictor(
            [model.intercept, *model.coefficients], _GAME_FEATURES
        )

    offset = F.sum(F.col("my_accuracy") - baseline) / (
        F.count("*") + _OFFSET_PRIOR_GAMES
    )
    offsets_df = training_df.groupBy("username").agg(offset.alias("offset"))
    estimate = F.least(
        F.greatest(baseline + F.coalesce("offset", F.lit(0.0)), F.lit(0.0)),
        F.lit(100.0),
    )
    return salted_lookup_join(
        deduplicated_df.filter(~F.col("known")), offsets_df, ["username"], ["game_id"]
    ).select(*GAME_KEY, "my_accuracy", F.round(estimate, 2).alias("estimated_accuracy"))


def _moment_aggs(columns: list[str]) -> list[Column]:
    covariances = [f"covar_pop({a}, {b})" for a in _PREDICTORS for b in columns]
    return [
        F.count("*").alias("n"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(*map(F.expr, covariances)).alias("covariances"),
        F.array(*(F.min(name) < F.max(name) for name in _PREDICTORS)).alias("varies"),
    ]


def _solve_ols(moments: Row) -> _OlsFit | None:
    """Solve the normal equations, standardizing the predictors to keep them well conditioned."""
    if not all(moments.varies):
        return None
    covariances = np.reshape(moments.covariances, (len(_PREDICTORS), -1))
    cov_xx = covariances[:, :-1]
    cov_xy = covariances[:, -1]
    scale = np.sqrt(np.outer(cov_xx.diagonal(), cov_xx.diagonal()))
    if np.linalg.eigvalsh(cov_xx / scale)[0] < _COLLINEARITY_TOLERANCE:
        return None

    inverse = np.linalg.inv(cov_xx / scale) / scale
    slopes = inverse @ cov_xy
    mean_x = np.array(moments.means[:-1])
    mean_y = moments.means[-1]
    variances = (
        np.array([1 + mean_x @ inverse @ mean_x, *inverse.diagonal()]) / moments.n
    )
    return _OlsFit(np.array([mean_y - mean_x @ slopes, *slopes]), variances)


def _residual_sum_of_squares(
    training_df: DataFrame, fits: dict[str, _OlsFit]
) -> dict[str, float]:
    """Sum the squared residuals for each time class.

    Deriving this from the covariances would cause catastrophic cancellation when the fit is close.
    """
    fitted = F.lit(None)
    for time_class, fit in fits.items():
        fitted = F.when(
            F.col("time_class") == time_class,
            _linear_predictor(fit.coefficients, _PREDICTORS),
        ).otherwise(fitted)
    return dict(
        training_df.groupBy("time_class")
        .agg(F.sum((F.col("my_accuracy") - fitted) ** 2))
        .collect()
    )


def _linear_predictor(coefficients: Iterable[float], terms: Iterable[str]) -> Column:
    """Build a weighted sum of the SQL expressions in `terms`, using the first coefficient as the intercept."""
    weighted_terms = zip(map(float, coefficients), ("1", *terms))
    return F.expr(
        " + ".join(f"{weight!r}D * double({term})" for weight, term in weighted_terms)
    )
