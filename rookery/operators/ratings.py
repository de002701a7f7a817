"""Rating time series per player and time class. Games without a rating are excluded; duplicates are counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions import times
from rookery.functions.results import count_aggs, won
from rookery.operators.keys import lookup_join, deduplicate_games
from rookery.operators.series import Series
from rookery.schemas import GAME_KEY, GAME_ORDER, SERIES_KEY
from rookery.scratch import checkpoint


def get_rated_games(games: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return deduplicated games that have a rating, with the rating series columns and `extra_cols`."""
    return deduplicate_games(
        games.filter(F.col("my_rating") > 0),
        "time_class",
        "end_time",
        "my_rating",
        *extra_cols,
    )


def closing_rating() -> Column:
    """Return an aggregate expression for the rating of a group's last game."""
    return F.max_by("my_rating", F.struct(*GAME_ORDER))


def compute_rating_changes(games: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute each game's sequence number, rating change, and rolling mean rating and win rate over `window_size` games."""
    series = Series.of(
        get_rated_games(games, won().cast("int").alias("won")), SERIES_KEY, GAME_ORDER
    )
    rolling_window = series.window.rowsBetween(1 - window_size, Window.currentRow)
    metrics = {
        "rating_change": F.col("my_rating") - F.lag("my_rating").over(series.window),
        f"avg_rating_{window_size}": F.avg("my_rating").over(rolling_window),
        f"win_rate_{window_size}": F.avg("won").over(rolling_window),
    }
    rows = series.look_back(window_size, **metrics).numbered("game_number").rows
    return rows.select(
        *GAME_KEY, "time_class", "end_time", "my_rating", "game_number", *metrics
    )


def aggregate_active_days(games: DataFrame) -> DataFrame:
    """Aggregate game count and closing, lowest and highest rating per active UTC day. Undated games are excluded."""
    return (
        get_rated_games(games.filter(F.col("end_time") > 0))
        .groupBy(*SERIES_KEY, times.epoch_to_date(F.col("end_time")).alias("utc_day"))
        .agg(
            *count_aggs("n_games"),
            closing_rating().alias("rating"),
            F.min("my_rating").alias("low_rating"),
            F.max("my_rating").alias("high_rating"),
        )
    )


def build_daily_series(games: DataFrame) -> DataFrame:
    """Fill date gaps in `aggregate_active_days`, forward-filling the rating and leaving low and high null."""
    # This window has at most one row per calendar day, however many games the series has.
    next_active_day = F.lead("utc_day").over(
        Window.partitionBy(*SERIES_KEY).orderBy("utc_day")
    )
    is_active_day = F.col("days_since") == 0
    return (
        aggregate_active_days(games)
        .withColumn(
            "idle_days",
            F.coalesce(F.datediff(next_active_day, "utc_day") - 1, F.lit(0)),
        )
        .withColumn("days_since", F.explode(F.sequence(F.lit(0), "idle_days")))
        .select(
            *SERIES_KEY,
            F.date_add("utc_day", "days_since").alias("utc_day"),
            F.when(is_active_day, F.col("n_games")).otherwise(0).alias("n_games"),
            "rating",
            *(
                F.when(is_active_day, F.col(name)).alias(name)
                for name in ("low_rating", "high_rating")
            ),
        )
    )


def compute_peaks(games: DataFrame) -> DataFrame:
    """Compute each series' peak rating, latest rating, maximum drawdown and rank within its time class."""
    rating = F.col("my_rating")
    series = Series.of(get_rated_games(games), SERIES_KEY, GAME_ORDER).running_max(
        high=rating
    )
    rating_stats = series.rows.groupBy(*SERIES_KEY).agg(
        F.max(rating).alias("peak_rating"),
        F.max_by("end_time", F.struct(rating, -F.col("position"))).alias("peak_time"),
        F.max_by(rating, "position").alias("latest_rating"),
        F.max(F.col("high") - rating).alias("deepest_slump"),
    )
    return _with_class_rank(checkpoint(rating_stats))


def _with_class_rank(rating_stats: DataFrame) -> DataFrame:
    """Add `class_rank` from a rating histogram, to avoid sorting all players of a time class in one task."""
    histogram_key = ["time_class", "latest_rating"]
    rank_window = Window.partitionBy("time_class").orderBy(F.desc("latest_rating"))
    n_higher = F.sum("count").over(rank_window) - F.col("count")
    ranks = (
        rating_stats.groupBy(*histogram_key)
        .count()
        .select(*histogram_key, (n_higher + 1).alias("class_rank"))
    )
    return lookup_join(rating_stats, ranks, histogram_key).select(
        *rating_stats.columns, "class_rank"
    )
