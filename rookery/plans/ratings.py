"""Jobs that analyze ratings and playing strength."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.models import forecast, pools, strength, turning_points
from rookery.operators import ratings, selection
from rookery.plans.inputs import resolve_training_cutoff
from rookery.sources.tables import read_table


def rating_history(
    spark: SparkSession, data_dir: str, time_class: str = "rapid"
) -> DataFrame:
    """Return the per-game rating history for one time class, oldest first."""
    return selection.rating_history(read_table(spark, data_dir, "games"), time_class)


def rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's rating change, plus the rolling mean rating and win rate over the last 20 games."""
    return ratings.compute_rating_changes(read_table(spark, data_dir, "games"))


def daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each rating series to one row per day, filling gaps, for charting or joining with health data."""
    return ratings.build_daily_series(read_table(spark, data_dir, "games"))


def rating_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak rating, latest rating, maximum drawdown and rank per player and time class."""
    return ratings.compute_peaks(read_table(spark, data_dir, "games"))


def rating_forecast(
    spark: SparkSession, data_dir: str, learn_before: int | None = None
) -> DataFrame:
    """Forecast each rating after another month of play, with an 80% prediction interval."""
    games = read_table(spark, data_dir, "games")
    return forecast.forecast_next_month(
        games.filter(F.col("end_time") < resolve_training_cutoff(learn_before))
    )


def rating_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the days on which a rating trend changes, for comparison with changes in sleep or health."""
    return turning_points.detect_turning_points(read_table(spark, data_dir, "games"))


def player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pools (connected components) of players linked by games; ratings are only comparable within a pool."""
    return pools.player_pools(read_table(spark, data_dir, "games"))


def player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate opponent-adjusted strength for tracked players and their opponents on a common scale."""
    return strength.strengths(read_table(spark, data_dir, "games"))


def monthly_rating_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every player's monthly Elo rating history using only game results."""
    return strength.monthly_ratings(read_table(spark, data_dir, "games"))
