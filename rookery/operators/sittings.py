"""Sessionize each player's deduplicated games by inactivity gap, across all time classes."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rookery.functions.results import COUNT_COLUMNS, count_aggs, sum_aggs, win_rate
from rookery.operators.keys import deduplicate_games
from rookery.operators.series import Series
from rookery.schemas import GAME_ORDER

# A game that ends more than this many seconds after the previous game starts a new session.
MAX_SESSION_GAP_SECONDS = 3_600


def sessionize(
    games: DataFrame, max_gap_seconds: int = MAX_SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per session, numbered from 1 per player, with its time range, counts and last result.

    Games in the same time bucket of `max_gap_seconds` always share a session, so they are pre-aggregated by
    bucket. The window then sees at most one row per bucket (8,784 a year by default), however active the player.
    """
    buckets = (
        deduplicate_games(games, "end_time", "result")
        .groupBy("username", F.floor(F.col("end_time") / max_gap_seconds).alias("slot"))
        .agg(
            F.min("end_time").alias("first_end_time"),
            F.max("end_time").alias("last_end_time"),
            *count_aggs(),
            F.max_by("result", F.struct(*GAME_ORDER)).alias("last_result"),
        )
    )
    player_window = Window.partitionBy("username").orderBy("slot")
    is_new_session = _is_session_start(
        "first_end_time", "last_end_time", player_window, max_gap_seconds
    )
    return (
        buckets.withColumn(
            "session_number", F.count_if(is_new_session).over(player_window)
        )
        .groupBy("username", "session_number")
        .agg(
            F.min("first_end_time").alias("first_end_time"),
            F.max("last_end_time").alias("last_end_time"),
            *sum_aggs(*COUNT_COLUMNS),
            F.max_by("last_result", "slot").alias("last_result"),
        )
    )


def compute_session_fatigue(
    games: DataFrame,
    max_gap_seconds: int = MAX_SESSION_GAP_SECONDS,
    max_position: int = 10,
) -> DataFrame:
    """Aggregate results by position in the session (capped at `max_position`) and the previous game's result."""
    series = Series.of(
        deduplicate_games(games, "end_time", "result", "my_accuracy"),
        ["username"],
        GAME_ORDER,
    )
    is_new_session = _is_session_start(
        "end_time", "end_time", series.window, max_gap_seconds
    )
    start_position = F.max(F.when(is_new_session, F.col("position"))).over(
        series.window
    )
    group_columns = {
        "game_in_session": F.least(
            F.col("position") - start_position + 1, F.lit(max_position)
        ).cast("int"),
        "previous_result": F.when(is_new_session, "none").otherwise(
            F.lag("result").over(series.window)
        ),
    }
    return (
        series.look_back(max_position, **group_columns)
        .rows.groupBy(*group_columns)
        .agg(
            *count_aggs("n_games", "wins"),
            F.avg("my_accuracy").alias("avg_my_accuracy"),
        )
        .select(*group_columns, "n_games", "wins", win_rate(), "avg_my_accuracy")
    )


def _is_session_start(
    start_col: str, end_col: str, window: WindowSpec, max_gap_seconds: int
) -> Column:
    return F.coalesce(
        F.col(start_col) - F.lag(end_col).over(window) > max_gap_seconds, F.lit(True)
    )
