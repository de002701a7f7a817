"""Join daily external factors, such as sleep or steps, to games by player and local day.

A factor table is any table with `username`, `local_day` and one column per factor. Games must include the
`local_day` column added by `with_local_time`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.results import (
    COUNT_COLUMNS,
    accuracy_partial_aggs,
    mean_accuracy,
    count_aggs,
    sum_aggs,
    win_rate,
)
from rookery.operators.keys import salted_lookup_join
from rookery.schemas import DAY_KEY


def get_latest_entries(uploads: DataFrame, version_col: str = "entry_id") -> DataFrame:
    """Return a factor table with the latest upload for each player and day, preserving its null values."""
    factor_cols = [
        name for name in uploads.columns if name not in (*DAY_KEY, version_col)
    ]
    valid_uploads = uploads.filter(F.col("local_day").isNotNull())
    return valid_uploads.groupBy(*DAY_KEY).agg(
        *(F.max_by(name, version_col).alias(name) for name in factor_cols)
    )


def join_daily_factors(games: DataFrame, factors: DataFrame) -> DataFrame:
    """Left join daily factors to games. `factors` must have one row per player and day."""
    return salted_lookup_join(
        games, factors, DAY_KEY, ["game_id"] if "game_id" in games.columns else []
    )


def aggregate_daily_games(games: DataFrame) -> DataFrame:
    """Compute result counts and partial accuracy aggregates per player and local day."""
    return games.groupBy(*DAY_KEY).agg(*count_aggs(), *accuracy_partial_aggs())


def aggregate_by_sleep(games: DataFrame, factors: DataFrame) -> DataFrame:
    """Aggregate results and accuracy by whole hours slept. Band -1 holds missing and out-of-range values."""
    sleep = F.col("sleep_hours")
    sleep_band = F.when(sleep.between(0, 24), F.floor(sleep)).otherwise(-1).cast("int")
    return (
        aggregate_daily_games(games)
        .join(factors, DAY_KEY, "left")
        .groupBy(sleep_band.alias("sleep_band"))
        .agg(*sum_aggs(*COUNT_COLUMNS), mean_accuracy().alias("avg_my_accuracy"))
        .select("sleep_band", *COUNT_COLUMNS, win_rate(), "avg_my_accuracy")
    )


def player_days(games: DataFrame, factors: DataFrame) -> DataFrame:
    """Return games, wins, accuracy, sleep and 7-day rolling mean sleep for each player-day with games or factors."""
    # The window has at most one row per calendar day, regardless of the player's game count.
    rolling_window = (
        Window.partitionBy("username")
        .orderBy(F.unix_date("local_day"))
        .rangeBetween(-6, 0)
    )
    daily_stats = (
        aggregate_daily_games(games)
        .join(factors, DAY_KEY, "full")
        .fillna({"n_games": 0, "wins": 0})
    )
    return daily_stats.select(
        *DAY_KEY,
        "n_games",
        "wins",
        F.try_divide("accuracy_sum", "n_reviewed").alias("avg_my_accuracy"),
        "sleep_hours",
        F.avg("sleep_hours").over(rolling_window).alias("sleep_week"),
    )
