"""High-level API for common game history queries."""

from pyspark.sql import DataFrame, SparkSession

from rookery.operators import openings, performance, selection
from rookery.sources.tables import read_games


class GameHistory:
    """Read-only queries over the games in a store or data directory, optionally filtered to one player.

    Every call reads the current data, so no refresh is needed after a load. Results are regular
    DataFrames that can be joined with external data.
    """

    def __init__(self, spark: SparkSession, folder: str, username: str | None = None):
        self._spark = spark
        self._folder = folder
        self._username = username

    def games(
        self,
        start_date: str | None = None,
        end_date: str | None = None,
        **filters: str | bool
    ) -> DataFrame:
        """Return the games, oldest first. Accepts the filters of `rookery.operators.selection.select_games`."""
        return selection.select_games(self._games(start_date, end_date), **filters)

    def players(self) -> DataFrame:
        """Return the players with at least one game."""
        return performance.players(self._games())

    def rating_history(self, time_class: str = "rapid") -> DataFrame:
        """Return the rating reported for each game in a time class, oldest first."""
        return selection.rating_history(self._games(), time_class)

    def performance_by_hour(self, time_class: str | None = None) -> DataFrame:
        """Aggregate results by UTC hour of day."""
        return performance.by_hour(self._games(), time_class)

    def performance_by_day(self, time_class: str | None = None) -> DataFrame:
        """Aggregate results by UTC weekday."""
        return performance.by_day(self._games(), time_class)

    def opening_stats(
        self, min_games: int = openings.MIN_LISTED_GAMES, time_class: str | None = None
    ) -> DataFrame:
        """Aggregate results, accuracy and game length by opening, most played first."""
        return openings.opening_stats(self._games(), min_games, time_class)

    def summary(self) -> dict:
        """Return summary statistics as a dict; `games_by_type` maps each time class to its game count."""
        row = performance.summary(self._games()).first()
        return {**row.asDict(), "games_by_type": dict(row.games_by_type)}

    def _games(
        self, start_date: str | None = None, end_date: str | None = None
    ) -> DataFrame:
        return selection.filter_by_values(
            read_games(self._spark, self._folder, start_date, end_date),
            username=self._username,
        )
