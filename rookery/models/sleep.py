"""Models of the effect of sleep on winning. Games must be deduplicated and include that day's `sleep_hours`."""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.results import rating_difference, count_aggs, sum_aggs, won
from rookery.operators.keys import salted_lookup_join
from rookery.operators.series import Series
from rookery.scratch import checkpoint, stage

RESTED_HOURS = 7

PLAYERS_PER_GROUP = 500

_COEFFICIENTS = ("intercept", "gap_effect", "sleep_effect")
_MAX_NEWTON_STEPS = 200
# A fit converges once a step changes all log odds by less than this. The remaining error is roughly its square.
_STEP_TOLERANCE = 1e-3


def bootstrap_effect_interval(
    games: DataFrame, n_resamples: int = 2_000, seed: int = 0
) -> DataFrame:
    """Return the win rate difference (rested minus short sleep) with a 95% bootstrap confidence interval.

    A player's games are not independent, so this uses a cluster bootstrap: each resample draws the original
    number of players uniformly with replacement. Players are bucketed into groups of a few hundred. A
    multinomial sample allocates each resample's draws to the groups, and sampling happens within each group
    to avoid shuffling individual draws. All sampling is seeded, so task retries select the same players.
    """
    rested = F.col("sleep_hours") >= RESTED_HOURS
    conditions = {
        "n_rested": rested,
        "rested_wins": rested & won(),
        "n_short": ~rested,
        "short_wins": ~rested & won(),
    }
    player_counts = checkpoint(
        games.where(F.col("sleep_hours").isNotNull())
        .groupBy("username")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    n_players = player_counts.count()
    indexed_players = Series.of(player_counts, [], ["username"]).rows
    groups = indexed_players.groupBy(
        F.floor(F.col("position") / PLAYERS_PER_GROUP).alias("group")
    ).agg(F.array_sort(F.collect_list(F.struct(*conditions))).alias("members"))

    sample_index = F.pmod(
        F.xxhash64(F.lit(seed), "group", "resample", "draw"), F.size("members")
    ).cast("int")
    win_rate_diff = F.try_divide("rested_wins", "n_rested") - F.try_divide(
        "short_wins", "n_short"
    )
    bounds = (
        groups.join(
            sample_group_counts(games.sparkSession, n_players, n_resamples, seed),
            "group",
        )
        # Groups are small but compute-heavy, so partition by group count rather than data size.
        .repartition(
            min(
                1 + n_players // PLAYERS_PER_GROUP,
                4 * games.sparkSession.sparkContext.defaultParallelism,
            )
        )
        .select("group", "members", F.inline("picks"))
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "n_picks")))
        .select("resample", F.get("members", sample_index).alias("drawn"))
        .select("resample", "drawn.*")
        .groupBy("resample")
        .agg(*sum_aggs(*conditions))
        .agg(F.percentile_approx(win_rate_diff, [0.025, 0.975], 100 * n_resamples))
    )
    totals = player_counts.agg(
        F.count("*").alias("n_players"), *sum_aggs(*conditions)
    ).fillna(0)
    return totals.withColumn("bounds", bounds.scalar()).select(
        "n_players",
        "n_rested",
        "n_short",
        win_rate_diff.alias("difference"),
        F.col("bounds")[0].alias("low"),
        F.col("bounds")[1].alias("high"),
    )


def sample_group_counts(
    spark: SparkSession, n_players: int, n_resamples: int, seed: int
) -> DataFrame:
    """Return each player `group` with `picks`, an array of (resample, n_picks) for resamples that draw from it."""
    group_size = PLAYERS_PER_GROUP

    def allocate_draws(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        probabilities = (
            np.diff([*range(0, n_players, group_size), n_players]) / n_players
        )
        for batch in batches:
            for resample in batch["id"]:
                n_picks = np.random.default_rng([seed, resample]).multinomial(
                    n_players, probabilities
                )
                groups = np.flatnonzero(n_picks)
                yield pd.DataFrame(
                    {"group": groups, "resample": resample, "n_picks": n_picks[groups]}
                )

    resamples = spark.range(n_resamples if n_players else 0)
    counts = resamples.mapInPandas(
        allocate_draws, "group long, resample int, n_picks int"
    )
    return counts.groupBy("group").agg(
        F.collect_list(F.struct("resample", "n_picks")).alias("picks")
    )


def fit_player_models(games: DataFrame, min_games: int = 10) -> DataFrame:
    """Fit one logistic regression per player to predict winning from rating difference and sleep.

    `gap_effect` is the change in log odds per 400 rating points, and `sleep_effect` per hour above seven.
    A unit ridge penalty keeps every solution unique and finite. Each Newton step updates all players in one
    aggregation over the games, so high-volume accounts are distributed across tasks. Converged players are
    excluded from later iterations.
    """
    features = {
        "gap": rating_difference() / 400,
        "sleep": F.col("sleep_hours") - RESTED_HOURS,
    }
    training_data = stage(
        games.withColumns(features)
        .where("gap IS NOT NULL AND sleep IS NOT NULL")
        .groupBy("username", *features)
        .agg(*count_aggs("n_games", "wins"))
    )
    zeros = F.lit([0.0] * len(_COEFFICIENTS))
    active_fits = (
        training_data.groupBy("username")
        .agg(
            *sum_aggs("n_games"),
            zeros.alias("b"),
            zeros.alias("step"),
            F.lit(math.inf).alias("best_loss"),
        )
        .where(F.col("n_games") >= min_games)
    )

    converged_fits = []
    for _ in range(_MAX_NEWTON_STEPS):
        updated_fits = stage(_newton_step(training_data, active_fits))
        converged_fits.append(updated_fits.where(F.col("reach") < _STEP_TOLERANCE))
        active_fits = updated_fits.where(F.col("reach") >= _STEP_TOLERANCE)
        if active_fits.isEmpty():
            coefficient_cols = (
                F.col("b")[index].alias(name)
                for index, name in enumerate(_COEFFICIENTS)
            )
            return reduce(DataFrame.union, converged_fits).select(
                "username", "n_games", *coefficient_cols
            )
    raise RuntimeError(
        f"Some sleep models did not converge in {_MAX_NEWTON_STEPS} steps."
    )


def _newton_step(training_data: DataFrame, fits: DataFrame) -> DataFrame:
    """Update each player's coefficients `b`, or backtrack by half the last step if it increased the loss.

    `reach` is an upper bound on the resulting change in any coefficient or any game's log odds.
    """
    scored = (
        salted_lookup_join(
            training_data, fits.drop("n_games"), ["username"], ["gap", "sleep"], "inner"
        )
        .withColumn("z", F.expr("b[0] + b[1] * gap + b[2] * sleep"))
        .withColumn("p", F.expr("1 / (1 + exp(-z))"))
        .withColumns(
            {
                "miss": F.expr("wins - n_games * p"),
                "weight": F.expr("n_games * p * (1 - p)"),
            }
        )
    )
    scale = F.expr("max(1 + abs(gap) + abs(sleep)) AS scale")
    per_player = scored.groupBy("username", "b", "step", "best_loss")
    sums = per_player.agg(*sum_aggs("n_games"), scale, *_loss_and_derivatives())
    # Solve h * d = g by Gaussian elimination. The penalty makes h positive definite, so no pivot is zero.
    solved = sums.selectExpr(
        "*",
        "h11 - h01 * h01 / h00 AS e11",
        "h12 - h01 * h02 / h00 AS e12",
        "g1 - h01 * g0 / h00 AS f1",
        "(g2 - h02 * g0 / h00 - e12 * f1 / e11) / (h22 - h02 * h02 / h00 - e12 * e12 / e11) AS d2",
        "(f1 - e12 * d2) / e11 AS d1",
        "(g0 - h01 * d1 - h02 * d2) / h00 AS d0",
        "loss <= best_loss * (1 + 1e-12) AS improved",
        "if(improved, array(d0, d1, d2), transform(step, change -> change / 2)) AS next_step",
    )
    return solved.selectExpr(
        "username",
        "n_games",
        "zip_with(b, next_step, (value, change) -> value + if(improved, change, -change)) AS b",
        "next_step AS step",
        "scale * greatest(array_max(next_step), -array_min(next_step)) AS reach",
        "least(loss, best_loss) AS best_loss",
    )


def _loss_and_derivatives() -> list[Column]:
    """Return aggregates for the penalised `loss`, negative gradient `g0` to `g2` and Hessian upper triangle `h`."""
    x = ("1", "gap", "sleep")
    softplus = "greatest(z, 0) + log1p(exp(-abs(z)))"
    exprs = [
        f"sum(n_games * ({softplus}) - wins * z) + (b[0] * b[0] + b[1] * b[1] + b[2] * b[2]) / 2 AS loss"
    ]
    exprs += [f"sum(miss * {x[i]}) - b[{i}] AS g{i}" for i in range(3)]
    exprs += [
        f"sum(weight * {x[i]} * {x[j]}) + {int(i == j)} AS h{i}{j}"
        for i in range(3)
        for j in range(i, 3)
    ]
    return [F.expr(sql) for sql in exprs]
