"""Estimate the strength of tracked players and their opponents from results alone, across all time classes.

A win scores one point and a draw half a point. Games are pre-aggregated to one row per player pair. Each
iteration joins both players' current values and aggregates by player, so a high-volume account's rows never
have to fit in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.frames import empty_table
from rookery.functions import times
from rookery.functions.results import expected_points, sum_aggs
from rookery.operators.keys import HotKeySalter
from rookery.operators.opponents import distinct_games
from rookery.schemas import BIGINT, DOUBLE, INT, TEXT, build_schema
from rookery.scratch import Workspace, new_scratch_dir, stage
from rookery.sources.partitioned import PartitionedTable, Partitioning

INITIAL_RATING = 1500.0
# The monthly update is K * (actual - expected points). K is reduced for very active players to avoid overshooting.
MAX_K = 20
MONTHLY_K_BUDGET = 700

_PAIRINGS_SCHEMA = build_schema(
    first=TEXT,
    second=TEXT,
    n_games=BIGINT,
    points=DOUBLE,
    first_salt=INT,
    second_salt=INT,
)
_RATINGS_SCHEMA = build_schema(
    player_name=TEXT, end_month=TEXT, n_games=BIGINT, rating=DOUBLE, next_month=TEXT
)
_MONTH_PARTITIONING = Partitioning("end_month", TEXT)


def strengths(games: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate Bradley-Terry strengths by minorisation-maximisation (Hunter, 2004), initialised to 1.

    As a prior, each player gets one win and one loss against an opponent of strength 1. This keeps estimates
    finite for unbeaten and winless players and puts disconnected player pools on the same scale.
    """
    spark = games.sparkSession
    denominator = 2 / (F.max("own") + 1) + F.sum(
        F.col("n_games") / (F.col("own") + F.col("other"))
    )
    update_aggs = [
        *sum_aggs("n_games", "points"),
        ((F.sum("points") + 1) / denominator).alias("strength"),
    ]
    with Workspace(spark) as workspace:
        pairings, salters = _salt_pairings(workspace.stage(_aggregate_pairings(games)))
        # Partition and sort once so that each iteration's first join only has to shuffle the strengths.
        first_join_key = ["first", salters["first"].column]
        pairings = (
            pairings.repartition(*first_join_key)
            .sortWithinPartitions(*first_join_key)
            .persist()
        )
        current = empty_table(spark, build_schema(player_name=TEXT, strength=DOUBLE))
        for _ in range(iterations):
            player_rows = _join_player_values(
                pairings, salters, current, "strength", 1.0, iterations
            )
            previous, current = current, workspace.stage(
                player_rows.groupBy("player_name").agg(*update_aggs)
            )
            workspace.discard(previous)
        pairings.unpersist()
        return stage(current)


def monthly_ratings(games: DataFrame) -> DataFrame:
    """Compute each player's Elo rating at the end of every month in which they played.

    Games are scored against start-of-month ratings, so only the months are processed sequentially. Each
    rating is written once, sorted by the player's next active month, and read only for that month's update.
    """
    spark = games.sparkSession
    scratch_dir = new_scratch_dir(spark, "replay")
    pairings = PartitionedTable(
        spark, f"{scratch_dir}/pairings", _PAIRINGS_SCHEMA, _MONTH_PARTITIONING, "first"
    )
    ratings = PartitionedTable(
        spark,
        f"{scratch_dir}/ratings",
        _RATINGS_SCHEMA,
        _MONTH_PARTITIONING,
        "next_month",
        rebalance=False,
    )

    residual = F.col("points") - F.col("n_games") * expected_points(
        F.col("own") - F.col("other")
    )
    k_factor = F.least(F.lit(MAX_K), MONTHLY_K_BUDGET / F.sum("n_games"))
    rating = F.max("own") + k_factor * F.sum(residual)
    update_aggs = [
        *sum_aggs("n_games"),
        rating.alias("rating"),
        F.max("next_month").alias("next_month"),
    ]

    with Workspace(spark) as workspace:
        monthly = workspace.stage(
            _aggregate_pairings(
                games, end_month=times.epoch_to_month_label(F.col("end_time"))
            )
        )
        salted, salters = _salt_pairings(monthly)
        pairings.overwrite_partitions(salted)
        active_months = workspace.stage(
            _get_active_months(monthly).sortWithinPartitions("end_month")
        )
        months = sorted(pairings.partitions())
        for month in months:
            in_month, prior_ratings = F.col("end_month") == month, ratings.read(
                F.col("next_month") == month
            )
            player_rows = _join_player_values(
                pairings.read(in_month),
                salters,
                prior_ratings,
                "rating",
                INITIAL_RATING,
                len(months),
            )
            per_player = player_rows.unionByName(
                active_months.filter(in_month), allowMissingColumns=True
            ).groupBy("player_name")
            ratings.overwrite_partitions(
                per_player.agg(*update_aggs).withColumn("end_month", F.lit(month))
            )
    return ratings.read().drop("next_month")


def _get_active_months(pairings: DataFrame) -> DataFrame:
    """Return each player's active months with the `next_month` played. Windows hold at most one row per month."""
    player_months = pairings.select(
        F.explode(F.array("first", "second")).alias("player_name"), "end_month"
    ).distinct()
    player_window = Window.partitionBy("player_name").orderBy("end_month")
    return player_months.withColumn(
        "next_month", F.lead("end_month").over(player_window)
    )


def _aggregate_pairings(games: DataFrame, **periods: Column) -> DataFrame:
    """Count games and sum the `first` player's points per player pair and period."""
    white = F.col("white_name")
    black = F.col("black_name")
    first_color = F.when(white < black, "white").otherwise("black")
    points = (
        F.when(F.col("winner") == "draw", 0.5)
        .when(F.col("winner") == first_color, 1.0)
        .otherwise(0.0)
    )
    group_cols = {
        "first": F.least(white, black),
        "second": F.greatest(white, black),
        **periods,
    }
    return (
        distinct_games(games)
        .filter(white != black)
        .withColumns(group_cols)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_games"), F.sum(points).alias("points"))
    )


def _salt_pairings(pairings: DataFrame) -> tuple[DataFrame, dict[str, HotKeySalter]]:
    """Salt both player keys and return the salted pairings with the salter for each side."""
    salters = {
        side: HotKeySalter(pairings, [side], f"{side}_salt")
        for side in ("first", "second")
    }
    for salter in salters.values():
        pairings = salter.deal(pairings, list(salters))
    return pairings, salters


def _join_player_values(
    pairings: DataFrame,
    salters: dict,
    player_values: DataFrame,
    value_col: str,
    default: float,
    iterations: int,
) -> DataFrame:
    """Join `value_col` for both players and unpivot each pairing to one row per player, with `own` and `other`.

    The joins across all `iterations` share one broadcast threshold.
    """
    for side, salter in salters.items():
        lookup = player_values.selectExpr(
            f"player_name AS {side}", f"{value_col} AS of_{side}"
        )
        pairings = salter.join(pairings, lookup, n_joins=iterations * len(salters))
    return pairings.fillna(default, ["of_first", "of_second"]).selectExpr(
        "n_games",
        """stack(2, first, points, of_first, of_second, second, n_games - points, of_second, of_first)
           AS (player_name, points, own, other)""",
    )
