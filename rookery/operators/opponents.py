"""Matchups between players. The service returns names in inconsistent case, so opponents are lower-cased."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.results import count_aggs
from rookery.operators.keys import deduplicate_games
from rookery.schemas import GAME_ORDER


def opponent_name() -> Column:
    """Return the opponent's name in lower case, or null if it is missing."""
    return F.when(F.col("opponent") != "", F.lower("opponent"))


def head_to_head(games: DataFrame) -> DataFrame:
    """Compute each player's record against each named opponent from the player's own deduplicated rows."""
    games_with_opponent = games.filter(F.col("opponent") != "")
    return (
        deduplicate_games(
            games_with_opponent, opponent_name().alias("opponent"), "end_time", "result"
        )
        .groupBy("username", "opponent")
        .agg(
            *count_aggs(),
            F.max("end_time").alias("last_end_time"),
            F.max_by("result", F.struct(*GAME_ORDER)).alias("last_result"),
        )
    )


def distinct_games(games: DataFrame) -> DataFrame:
    """Merge the tracked players' records of each game into one row per `game_id`.

    White's record takes precedence over black's, with ties broken by lowest username. `views_agree` is true
    if all records have the same winner. Games without an ID cannot be distinguished and are excluded.
    """
    is_white = F.col("color") == "white"
    result = F.col("result")
    player = F.lower("username")
    winner = (
        F.when(result == "draw", "draw")
        .when((result == "win") == is_white, "white")
        .otherwise("black")
    )
    perspectives = deduplicate_games(
        games.filter(F.col("game_id") != ""),
        (~is_white).alias("from_black"),
        F.when(is_white, player).otherwise(opponent_name()).alias("white_name"),
        F.when(is_white, opponent_name()).otherwise(player).alias("black_name"),
        winner.alias("winner"),
        "end_time",
    )
    game_cols = ("white_name", "black_name", "winner", "end_time")
    merged = perspectives.groupBy("game_id").agg(
        F.min(F.struct("from_black", "username", *game_cols)).alias("view"),
        F.count("*").alias("n_views"),
        (F.min("winner") == F.max("winner")).alias("views_agree"),
    )
    return merged.select(
        "game_id", *(f"view.{name}" for name in game_cols), "n_views", "views_agree"
    )
