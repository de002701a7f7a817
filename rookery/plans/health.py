"""Jobs that relate game performance to sleep and other health factors."""

from pyspark.sql import DataFrame, SparkSession

from rookery.files import publish
from rookery.operators import audit, correlation, factors, wearables
from rookery.operators.local_time import with_local_time
from rookery.plans.inputs import (
    read_daily_factors,
    new_versioned_dir,
    read_local_time_games,
)
from rookery.schemas import FACTORS, GAME_KEY
from rookery.sources.tables import read_table


def join_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join health factors to every stored row by player and local day, preserving the row count."""
    joined = factors.join_daily_factors(
        _read_rows_with_local_time(spark, data_dir), read_daily_factors(spark, data_dir)
    )
    return joined.select(
        *GAME_KEY, "end_time", "time_class", "result", "local_day", *FACTORS
    )


def factor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each health factor with winning, over all stored rows."""
    return correlation.correlate_with_winning(
        _read_rows_with_local_time(spark, data_dir), read_daily_factors(spark, data_dir)
    )


def player_factor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each health factor with results and accuracy, per player."""
    return correlation.correlate_by_player(
        _read_outcomes(spark, data_dir), read_daily_factors(spark, data_dir)
    )


def within_player_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each health factor's within-player effect on winning."""
    return correlation.estimate_within_player_effects(
        _read_outcomes(spark, data_dir), read_daily_factors(spark, data_dir)
    )


def lagged_factor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each health factor with results at daily lags of up to a week."""
    return correlation.correlate_by_lag(
        _read_outcomes(spark, data_dir), read_daily_factors(spark, data_dir)
    )


def performance_by_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rate and accuracy by hours slept the previous night."""
    return factors.aggregate_by_sleep(
        _read_outcomes(spark, data_dir), read_daily_factors(spark, data_dir)
    )


def player_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a daily summary of each player's games and sleep, including days with no games."""
    daily_summary = factors.player_days(
        _read_outcomes(spark, data_dir), read_daily_factors(spark, data_dir)
    )
    return publish(daily_summary, new_versioned_dir(spark, output, "player_days"))


def nightly_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping device sleep logs and compute hours slept per local day."""
    players = read_table(spark, data_dir, "tracked_players")
    return wearables.aggregate_nightly_sleep(
        read_table(spark, data_dir, "sleep_logs"), players
    )


def last_sleep_before_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game with the player's hours awake and the duration of their last sleep."""
    sleep_logs = read_table(spark, data_dir, "sleep_logs")
    return wearables.find_last_sleep_before_games(
        read_table(spark, data_dir, "games"), sleep_logs
    )


def heart_rate_in_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game with the player's heart rate during its last ten minutes."""
    readings = read_table(spark, data_dir, "heart_readings")
    return wearables.compute_game_heart_rates(
        read_table(spark, data_dir, "games"), readings
    )


def measured_sleep_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate winning with device-measured sleep: total duration, longest period and number of periods."""
    factor_columns = ["sleep_hours", "longest_hours", "n_periods"]
    return correlation.correlate_with_winning(
        _read_outcomes(spark, data_dir), nightly_sleep(spark, data_dir), factor_columns
    )


def performance_by_hours_awake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rate by hours awake, for which time of day is only a rough proxy."""
    return wearables.aggregate_by_hours_awake(
        read_table(spark, data_dir, "games"), read_table(spark, data_dir, "sleep_logs")
    )


def performance_by_pulse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rate by the player's heart rate during the last ten minutes of a game."""
    return wearables.aggregate_by_heart_rate(
        read_table(spark, data_dir, "games"),
        read_table(spark, data_dir, "heart_readings"),
    )


def unmatched_health_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usernames in the health tables that match no tracked player, and suggest the likely match."""
    health_tables = {
        name: read_table(spark, data_dir, name)
        for name in ("daily_factors", "sleep_logs", "heart_readings")
    }
    return audit.find_unmatched_usernames(
        read_table(spark, data_dir, "tracked_players"), **health_tables
    )


def _read_rows_with_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_local_time(
        read_table(spark, data_dir, "games"),
        read_table(spark, data_dir, "tracked_players"),
    )


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_local_time_games(spark, data_dir, "result", "my_accuracy")
