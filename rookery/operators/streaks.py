"""Streak detection: a player's consecutive games with the same result, regardless of time class or time gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.keys import deduplicate_games
from rookery.operators.series import Series
from rookery.schemas import GAME_KEY, GAME_ORDER

# Number of consecutive losses that triggers an alert.
LOSING_STREAK_THRESHOLD = 3


def summarize_streaks(games: DataFrame) -> DataFrame:
    """Return each player's longest winning and losing streaks and current streak, over deduplicated games."""
    position = F.col("position")
    result = F.col("result")
    series = Series.of(
        deduplicate_games(games, "end_time", "result"), ["username"], GAME_ORDER
    ).running_max(
        minus_first=-position,
        **{
            f"last_not_{outcome}": F.when(result != outcome, position)
            for outcome in ("win", "loss", "draw")
        },
    )
    # A streak starts after the last game with a different result, or at the player's first game if there is none.
    last_break_position = (
        F.when(result == "win", F.col("last_not_win"))
        .when(result == "loss", F.col("last_not_loss"))
        .otherwise(F.col("last_not_draw"))
    )
    streak_length = position - F.coalesce(
        last_break_position, -F.col("minus_first") - 1
    )
    return series.rows.groupBy("username").agg(
        F.max(F.when(result == "win", streak_length).otherwise(0)).alias(
            "longest_win_streak"
        ),
        F.max(F.when(result == "loss", streak_length).otherwise(0)).alias(
            "longest_loss_streak"
        ),
        F.max_by(result, position).alias("current_result"),
        F.max_by(streak_length, position).alias("current_length"),
    )


def detect_losing_streaks(
    games: DataFrame, n_losses: int = LOSING_STREAK_THRESHOLD
) -> DataFrame:
    """Return the game at which each losing streak reached `n_losses`, with the end time of its first loss."""
    series = Series.of(
        deduplicate_games(games, "end_time", "result"), ["username"], GAME_ORDER
    )
    loss_count = F.count_if(F.col("result") == "loss")
    all_lost = loss_count.over(series.window.rowsBetween(1 - n_losses, 0)) == n_losses
    started_earlier = F.lag("result", n_losses).over(series.window).eqNullSafe("loss")
    flagged = series.look_back(
        n_losses,
        alerts=all_lost & ~started_earlier,
        streak_start=F.lag("end_time", n_losses - 1).over(series.window),
    )
    return flagged.rows.filter("alerts").select(*GAME_KEY, "end_time", "streak_start")
