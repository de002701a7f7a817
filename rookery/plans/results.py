"""Jobs that report on player performance."""

from pyspark.sql import DataFrame, SparkSession

from rookery.operators import opponents, performance, sittings, sketches, streaks
from rookery.sources.tables import read_table


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the store in one row: results, time range, players, time classes and mean accuracy."""
    return performance.summary(read_table(spark, data_dir, "games"))


def games_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per time class, sorted by descending count."""
    return performance.games_by_type(read_table(spark, data_dir, "games"))


def player_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each player."""
    return performance.summarize_players(read_table(spark, data_dir, "games"))


def performance_by_hour(
    spark: SparkSession, data_dir: str, time_class: str | None = None
) -> DataFrame:
    """Compute the game count and win rate per UTC hour of day."""
    return performance.by_hour(read_table(spark, data_dir, "games"), time_class)


def performance_by_day(
    spark: SparkSession, data_dir: str, time_class: str | None = None
) -> DataFrame:
    """Compute the game count and win rate per UTC weekday name."""
    return performance.by_day(read_table(spark, data_dir, "games"), time_class)


def performance_by_local_hour(
    spark: SparkSession, data_dir: str, time_class: str | None = None
) -> DataFrame:
    """Compute the game count and win rate per hour of day in each player's local time zone."""
    players = read_table(spark, data_dir, "tracked_players")
    return performance.aggregate_by_local_hour(
        read_table(spark, data_dir, "games"), players, time_class
    )


def player_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's results by weekday, by hour, by both and overall."""
    return performance.build_time_profiles(read_table(spark, data_dir, "games"))


def performance_by_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results and accuracy by color and rating difference from the opponent."""
    return performance.aggregate_by_rating_gap(read_table(spark, data_dir, "games"))


def game_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how games end (resignation, checkmate, timeout, etc.) in each time class."""
    return performance.summarize_endings(read_table(spark, data_dir, "games"))


def clock_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of time pressure and its effect on win rate, per time control."""
    return performance.aggregate_by_clock_pressure(read_table(spark, data_dir, "games"))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's record against each opponent."""
    return opponents.head_to_head(read_table(spark, data_dir, "games"))


def result_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest winning streak, longest losing streak and current streak."""
    return streaks.summarize_streaks(read_table(spark, data_dir, "games"))


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's games on inactivity gaps of over an hour and return the results per session."""
    return sittings.sessionize(read_table(spark, data_dir, "games"))


def session_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether results decline late in a session or immediately after a loss."""
    return sittings.compute_session_fatigue(read_table(spark, data_dir, "games"))


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct opponent counts per month and time class, with totals."""
    return sketches.estimate_distinct_opponents(read_table(spark, data_dir, "games"))


def approx_accuracy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, middle and upper accuracy quantiles per rating band."""
    return sketches.estimate_accuracy_quantiles(read_table(spark, data_dir, "games"))
