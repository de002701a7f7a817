"""Streaming jobs that process all available input and stop. Rerunning with the same `output` resumes a job."""

from pyspark.sql import DataFrame, SparkSession

from rookery.plans.inputs import open_store, resolve_output_dir
from rookery.sources.tables import read_table, stream_table
from rookery.streaming.health import GameHeartRateJoin, ResultsSleepJoin
from rookery.streaming.ingest import ArchiveIngest
from rookery.streaming.ratings import LatestRatings
from rookery.streaming.results import DailyResults, HourlyResults
from rookery.streaming.sequences import LosingStreakAlerts, PlayerSessions


def stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each monthly archive into the game store as it lands."""
    job = ArchiveIngest(open_store(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "monthly_archives"))


def stream_performance_by_hour(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update hourly win rates per time class as games and corrections arrive."""
    job = HourlyResults(spark, resolve_output_dir(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "incoming_games"))


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each player's current and peak rating, handling out-of-order games."""
    job = LatestRatings(spark, resolve_output_dir(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "incoming_games"))


def stream_daily_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate raw games into daily results per player, handling duplicates and late arrivals."""
    job = DailyResults(spark, resolve_output_dir(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "game_payloads"))


def stream_play_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each player's games, merging two sessions when a late-arriving game closes the gap between them."""
    job = PlayerSessions(spark, resolve_output_dir(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "games"))


def stream_losing_streak_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of alerts for players who have lost three games in a row."""
    job = LosingStreakAlerts(spark, resolve_output_dir(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "games"))


def stream_factor_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join daily results with the same day's sleep data, regardless of arrival order."""
    job = ResultsSleepJoin(
        spark,
        resolve_output_dir(spark, output),
        read_table(spark, data_dir, "tracked_players"),
    )
    return job.catch_up(
        stream_table(spark, data_dir, "games"),
        stream_table(spark, data_dir, "daily_factors"),
    )


def stream_heart_rate_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the stream of games with the stream of heart rate readings taken near the end of each game."""
    job = GameHeartRateJoin(spark, resolve_output_dir(spark, output))
    return job.catch_up(
        stream_table(spark, data_dir, "games"),
        stream_table(spark, data_dir, "heart_readings"),
    )
