"""Jobs that query stored games."""

from pyspark.sql import DataFrame, SparkSession

from rookery.files import publish
from rookery.operators import moves, opponents, performance, selection
from rookery.plans.inputs import new_versioned_dir
from rookery.schemas import GAME_KEY
from rookery.sources.tables import read_games, read_table


def games_by_attributes(
    spark: SparkSession,
    data_dir: str,
    username: str | None = None,
    time_class: str | None = None,
    color: str | None = None,
    result: str | None = None,
) -> DataFrame:
    """Return games filtered by player, time class, colour and result, oldest first."""
    games = read_table(spark, data_dir, "games")
    return selection.select_games(
        games, username=username, time_class=time_class, color=color, result=result
    )


def games_by_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Return games that ended within an inclusive UTC date range, oldest first."""
    return selection.select_games(read_games(spark, data_dir, start_date, end_date))


def games_projection(
    spark: SparkSession, data_dir: str, include_pgn: bool = False
) -> DataFrame:
    """Return all games, oldest first, omitting the PGN unless `include_pgn` is set."""
    return selection.select_games(
        read_table(spark, data_dir, "games"), include_pgn=include_pgn
    )


def player_games_with_text(
    spark: SparkSession, data_dir: str, username: str | None = None
) -> DataFrame:
    """Return one player's full game history, including PGN. Defaults to the most active player."""
    games = read_table(spark, data_dir, "games")
    player = selection.get_most_active_player(games) if username is None else username
    return selection.select_games(games, username=player, include_pgn=True)


def first_games(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the `n` oldest stored games."""
    return selection.select_games(read_table(spark, data_dir, "games")).limit(n)


def day_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored game with the name of the UTC weekday on which it ended."""
    return performance.with_day_name(
        read_table(spark, data_dir, "games").select(*GAME_KEY, "day_of_week")
    )


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked players that have stored games."""
    return performance.players(read_table(spark, data_dir, "games"))


def distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both players' rows into one row per game, flagging games where they disagree on the winner."""
    return opponents.distinct_games(read_table(spark, data_dir, "games"))


def game_moves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return a table of all half-moves, each with the moving player's clock and thinking time."""
    return publish(
        moves.parse_half_moves(read_table(spark, data_dir, "games")),
        new_versioned_dir(spark, output, "moves"),
    )


def verify_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each game's stored colour and result against its PGN tags."""
    return moves.verify_results(read_table(spark, data_dir, "games"))
