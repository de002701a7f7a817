"""Queries over stored games. Duplicates are preserved, and every filter is pushed down to the Parquet scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.schemas import GAME_ORDER


def filter_by_values(games: DataFrame, **filters: str | None) -> DataFrame:
    """Filter to rows whose columns exactly match the given values. None disables a filter; '' is matched literally."""
    for column, value in filters.items():
        if value is not None:
            games = games.filter(F.col(column) == value)
    return games


def within_dates(start_date: str | None = None, end_date: str | None = None) -> Column:
    """Return a predicate for games that ended in an inclusive UTC date range. Bounds can also be a year or month (2024-01)."""
    predicate = F.lit(True)
    if start_date is not None:
        predicate &= F.col("end_datetime") >= start_date
    if end_date is not None:
        # Z sorts after everything that can follow the bound in a timestamp, so the whole period is included.
        predicate &= F.col("end_datetime") <= f"{end_date}Z"
    return predicate


def select_games(
    games: DataFrame,
    *,
    username: str | None = None,
    time_class: str | None = None,
    color: str | None = None,
    result: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    include_pgn: bool = False,
) -> DataFrame:
    """Return games matching all given filters, oldest first. The large `pgn` column is read only on request."""
    filtered = filter_by_values(
        games, username=username, time_class=time_class, color=color, result=result
    )
    filtered = filtered.filter(within_dates(start_date, end_date))
    return (filtered if include_pgn else filtered.drop("pgn")).orderBy(
        *GAME_ORDER, "username"
    )


def rating_history(games: DataFrame, time_class: str = "rapid") -> DataFrame:
    """Return the rating reported with each game of a time class, oldest first. `username` identifies each series."""
    history = select_games(games, time_class=time_class)
    return history.select(
        "end_datetime", "end_time", "my_rating", "color", "result", "username"
    )


def get_most_active_player(games: DataFrame) -> str | None:
    """Return the username with the most rows, or None if there are no games. Ties are broken by lowest username."""
    top_player = (
        games.groupBy("username").count().orderBy(F.desc("count"), "username").first()
    )
    return top_player.username if top_player else None
