"""Hourly activity profiles and the effect of time of day on results. Games must include `local_hour`."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.frames import create_literal_df
from rookery.functions.results import count_aggs, sum_aggs
from rookery.schemas import BIGINT, DOUBLE, INT, build_schema
from rookery.scratch import checkpoint

HOURS_PER_DAY = 24

_HOUR_EFFECTS_SCHEMA = build_schema(
    local_hour=INT, n_games=BIGINT, win_rate=DOUBLE, adjusted_win_rate=DOUBLE
)
_PROFILES_PER_TASK = 250_000
_MIN_TASKS = 8
# K-means can converge to a poor local optimum, so keep the best of this many initialisations.
_KMEANS_STARTS = 3


def build_hourly_profiles(games: DataFrame) -> DataFrame:
    """Return each player's total `n_games` and `wins`, plus arrays of both by local hour (`played`, `won`)."""
    hourly = games.groupBy("username", "local_hour").agg(*count_aggs("n_games", "wins"))
    played, won = (
        F.array(
            *(
                F.expr(f"sum(if(local_hour = {hour}, {count_col}, 0))")
                for hour in range(HOURS_PER_DAY)
            )
        )
        for count_col in ("n_games", "wins")
    )
    return hourly.groupBy("username").agg(
        *sum_aggs("n_games", "wins"), played.alias("played"), won.alias("won")
    )


def estimate_hour_effects(games: DataFrame) -> DataFrame:
    """Return the win rate for each local hour, both raw and adjusted for player effects.

    Fits won = overall mean + player effect + hour effect by least squares, with a unit ridge penalty on
    every effect. Given the hour effects, each player effect has a closed form. Substituting it leaves
    24 equations whose coefficients are sums over players, so a single pass gives the exact solution.
    """
    hourly = (
        build_hourly_profiles(games)
        .select("*", F.posexplode("played").alias("hour", "n"))
        .filter(F.col("n") > 0)
    )
    overlap_sql = ", ".join(
        f"sum(pull * played[{hour}])" for hour in range(HOURS_PER_DAY)
    )
    sums = (
        hourly.withColumn("pull", F.col("n") / (F.col("n_games") + 1))
        .groupBy("hour")
        .agg(
            F.sum("n"),
            F.sum(F.col("won")[F.col("hour")]),
            F.expr("sum(pull * n_games)"),
            F.expr("sum(pull * wins)"),
            F.expr(f"array({overlap_sql})"),
        )
        .collect()
    )
    if not sums:
        return create_literal_df(games.sparkSession, [], _HOUR_EFFECTS_SCHEMA)

    hours, n, wins, weighted_games, weighted_wins, overlaps = map(
        np.array, zip(*sorted(sums))
    )
    mean = wins.sum() / n.sum()
    residuals = (wins - mean * n) - (weighted_wins - mean * weighted_games)
    effects = np.linalg.solve(np.diag(n + 1.0) - overlaps[:, hours], residuals)
    columns = (hours, n, wins / n, mean + effects)
    return create_literal_df(
        games.sparkSession,
        list(zip(*(c.tolist() for c in columns))),
        _HOUR_EFFECTS_SCHEMA,
    )


def cluster_by_playing_time(
    games: DataFrame, n_clusters: int = 4, min_games: int = 20
) -> DataFrame:
    """Cluster players with at least `min_games` games by their share of games per local hour, using k-means.

    `distance` is the Euclidean distance from the player's hourly shares to their cluster's centroid.
    """
    profiles = checkpoint(
        build_hourly_profiles(games)
        .filter(F.col("n_games") >= min_games)
        .select(
            "username",
            "n_games",
            (F.array_position("played", F.array_max("played")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("played", lambda n: n / F.col("n_games")).alias("shares"),
        )
    )
    clustered = _assign_clusters(profiles, n_clusters)
    mean_shares = F.array(
        *(F.expr(f"avg(shares[{hour}])") for hour in range(HOURS_PER_DAY))
    )
    # One row per cluster, so the centroids are safe to broadcast.
    centroids = clustered.groupBy("cluster").agg(mean_shares.alias("centre"))
    squared_diffs = F.zip_with(
        "shares", "centre", lambda share, mean_share: (share - mean_share) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(F.broadcast(centroids), "cluster").select(
        "username", "n_games", "peak_hour", "cluster", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    # Spark's k-means fails unless initialisation finds k distinct points, so cap k and set initSteps to k.
    n_players, n_distinct = profiles.agg(
        F.count("*"), F.count_distinct(F.xxhash64("shares"))
    ).first()
    k = min(n_clusters, n_distinct)
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))

    # Initialisation depends on partitioning and row order, so both must be determined by the data alone.
    n_partitions = max(_MIN_TASKS, math.ceil(n_players / _PROFILES_PER_TASK))
    partitioned = profiles.repartition(n_partitions, "username").sortWithinPartitions(
        "username"
    )
    points = checkpoint(
        partitioned.withColumn("features", array_to_vector(F.col("shares")))
    )
    kmeans = KMeans(k=k, initSteps=k, maxIter=100, predictionCol="cluster")
    return min(
        (kmeans.setSeed(seed).fit(points) for seed in range(_KMEANS_STARTS)),
        key=_model_selection_key,
    ).transform(points)


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    """Rank by empty cluster count, then training cost, rounded so that floating-point noise cannot break ties."""
    return model.summary.clusterSizes.count(0), float(
        f"{model.summary.trainingCost:.6g}"
    )
