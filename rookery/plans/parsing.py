"""Jobs that parse landed JSON into rows, either end to end or one step at a time for inspection."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.evaluation import evaluate_once
from rookery.operators import normalize
from rookery.operators.keys import drop_exact_duplicates
from rookery.schemas import DEFAULT_TIME_CLASSES, MONTH_KEY
from rookery.sources import responses
from rookery.sources.tables import read_table


def archive_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's available archive months, taken from all valid archive lists."""
    return responses.parse_listed_months(read_table(spark, data_dir, "archive_lists"))


def raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid monthly archives into unfiltered game rows, each with its source response and array index."""
    exploded = responses.unnest_archives(
        read_table(spark, data_dir, "monthly_archives")
    )
    side_exprs = [
        f"{side}.{field} AS {side}_{field}"
        for side in ("white", "black")
        for field in ("username", "result")
    ]
    return exploded.filter(F.col("game_index").isNotNull()).selectExpr(
        "archive_id",
        "game_index",
        *MONTH_KEY,
        "fetched_at",
        "url",
        "time_class",
        "end_time",
        "eco",
        "pgn",
        *side_exprs,
    )


def normalize_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid payloads of all time classes into the 20-column games schema."""
    deduplicated = drop_exact_duplicates(
        read_table(spark, data_dir, "game_payloads"), ["payload_id"]
    )
    payloads = deduplicated.select(evaluate_once("payload_id", "username", "payload"))
    return normalize.flatten(
        normalize.filter_valid(responses.parse_payloads(payloads)), carry=["payload_id"]
    )


def screen_raw_games(
    spark: SparkSession,
    data_dir: str,
    time_classes: Iterable[str] = DEFAULT_TIME_CLASSES,
) -> DataFrame:
    """Return each payload's validation status: accepted for loading, or the first check it fails."""
    return _deduplicate_payloads(
        normalize.with_validation_status(_read_payloads(spark, data_dir), time_classes),
        "verdict",
    )


def filter_time_classes(
    spark: SparkSession,
    data_dir: str,
    time_classes: Iterable[str] = DEFAULT_TIME_CLASSES,
) -> DataFrame:
    """Return payloads in the given time classes, including invalid ones."""
    return _deduplicate_payloads(
        normalize.keep_time_classes(_read_payloads(spark, data_dir), time_classes),
        "time_class",
    )


def filter_valid_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payloads that have both sides and an end time."""
    return _deduplicate_payloads(
        _read_valid_payloads(spark, data_dir), "url", "end_time"
    )


def player_perspective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid payload's white and black fields to the tracked player and their opponent."""
    games = normalize.with_perspective(_read_valid_payloads(spark, data_dir))
    return _deduplicate_payloads(
        games,
        "color",
        "opponent",
        "my_rating",
        "opponent_rating",
        "my_accuracy",
        "opponent_accuracy",
    )


def game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked player's win, loss or draw for each valid payload, with the raw API result code."""
    games = normalize.with_outcome(
        normalize.with_perspective(_read_valid_payloads(spark, data_dir))
    )
    return _deduplicate_payloads(games, "result", "result_detail")


def game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game ID under which each valid payload is stored."""
    return _deduplicate_payloads(
        normalize.with_game_id(_read_valid_payloads(spark, data_dir)), "game_id"
    )


def game_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC end time, hour and weekday for each valid payload."""
    games = normalize.with_calendar(_read_valid_payloads(spark, data_dir))
    return _deduplicate_payloads(
        games, "end_time", "end_datetime", "hour_of_day", "day_of_week"
    )


def opening_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the opening code from each valid payload's opening URL, or null if there is none."""
    return _deduplicate_payloads(
        normalize.with_opening_code(_read_valid_payloads(spark, data_dir)), "eco_code"
    )


def move_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the move numbers in each valid payload's PGN."""
    return _deduplicate_payloads(
        normalize.with_move_count(_read_valid_payloads(spark, data_dir)), "num_moves"
    )


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_payloads(read_table(spark, data_dir, "game_payloads"))


def _read_valid_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.filter_valid(_read_payloads(spark, data_dir))


def _deduplicate_payloads(games: DataFrame, *columns: str) -> DataFrame:
    """Project and then deduplicate payloads. Projecting first is safe because redeliveries are exact duplicates."""
    return games.select("payload_id", "username", *columns).distinct()
