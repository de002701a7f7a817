"""Jobs that analyse chess openings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.models import repertoire
from rookery.operators import openings, sketches
from rookery.operators.keys import deduplicate_games
from rookery.plans.inputs import resolve_training_cutoff, open_store
from rookery.sources.tables import read_table


def opening_stats(
    spark: SparkSession,
    data_dir: str,
    min_games: int = openings.MIN_LISTED_GAMES,
    time_class: str | None = None,
) -> DataFrame:
    """Aggregate game count, wins, accuracy and game length per opening, most played first."""
    return openings.opening_stats(
        read_table(spark, data_dir, "games"), min_games, time_class
    )


def most_played_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played openings."""
    return openings.get_most_played(read_table(spark, data_dir, "games"))


def best_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five openings with the highest win rate, among those with at least ten games."""
    return openings.get_best(read_table(spark, data_dir, "games"))


def worst_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five openings with the lowest win rate, among those with at least ten games."""
    return openings.get_worst(read_table(spark, data_dir, "games"))


def player_best_worst_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's five best and five worst openings."""
    return openings.get_best_and_worst_per_player(read_table(spark, data_dir, "games"))


def opening_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each opening's monthly popularity and win rate."""
    return openings.compute_monthly_trends(read_table(spark, data_dir, "games"))


def opening_move_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate game counts and results by colour for each opening line of up to six half-moves."""
    return openings.build_move_tree(read_table(spark, data_dir, "games"))


def approx_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which lines of eight half-moves occur in at least 0.5% of the games that reach that depth."""
    return sketches.find_frequent_lines(read_table(spark, data_dir, "games"))


def recover_opening_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill missing opening codes from the PGN, save the games, and return each game's code and its source."""
    backfilled_games = openings.fill_missing_opening_codes(
        read_table(spark, data_dir, "games")
    )
    open_store(spark, output).save_games(backfilled_games)
    return deduplicate_games(backfilled_games, "eco_code", "origin")


def opening_recommendations(
    spark: SparkSession, data_dir: str, learn_before: int | None = None
) -> DataFrame:
    """Recommend five openings each player has not played, based on what similar players play."""
    games = read_table(spark, data_dir, "games")
    return repertoire.recommend_openings(
        games.filter(F.col("end_time") < resolve_training_cutoff(learn_before))
    )
