"""Jobs that read, write, upsert and audit the stored games and the fetch log."""

from pyspark.sql import DataFrame, SparkSession

from rookery.operators import audit, months
from rookery.plans.inputs import open_store
from rookery.plans.parsing import archive_months
from rookery.scratch import stage
from rookery.sources import responses
from rookery.sources.tables import read_table


def scan_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored games, or return an empty DataFrame with the same schema if there are none."""
    return read_table(spark, data_dir, "games")


def scan_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetch log, or return an empty DataFrame with the same schema if it does not exist."""
    return read_table(spark, data_dir, "fetch_log")


def fetched_months(
    spark: SparkSession, data_dir: str, username: str | None = None
) -> DataFrame:
    """Return the fetched months for each player, optionally filtered by `username`."""
    return months.fetched_months(scan_fetch_log(spark, data_dir), username)


def write_games(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the incoming batch to a store, overwrite it with the full games table, and return the stored games."""
    store = open_store(spark, output)
    store.save_games(read_table(spark, data_dir, "incoming_games"))
    store.save_games(scan_games(spark, data_dir))
    return store.games()


def write_fetch_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the store's fetch log with the input log and return the stored log."""
    store = open_store(spark, output)
    store.save_fetch_log(scan_fetch_log(spark, data_dir))
    return store.fetch_log()


def upsert_games(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the incoming batch with `game_id` as the only merge key and return the stored games."""
    store = open_store(spark, output)
    store.adopt(games=scan_games(spark, data_dir))
    store.upsert_games(
        read_table(spark, data_dir, "incoming_games"),
        version=["arrival_id"],
        key=["game_id"],
    )
    return store.games()


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts and updates that the incoming batch would make to each player's history."""
    return audit.preview_merge(
        scan_games(spark, data_dir), read_table(spark, data_dir, "incoming_games")
    )


def record_fetch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record every month with a valid response in the fetch log and return the updated log."""
    store = open_store(spark, output)
    store.adopt(log=scan_fetch_log(spark, data_dir))
    store.record_fetches(
        stage(responses.fetches(read_table(spark, data_dir, "monthly_archives")))
    )
    return store.fetch_log()


def merge_player_spellings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge games and fetch log rows loaded under case variants of a username and return the stored games."""
    store = open_store(spark, output)
    store.adopt(scan_games(spark, data_dir), scan_fetch_log(spark, data_dir))
    players = read_table(spark, data_dir, "tracked_players")
    store.rename_players(
        audit.find_username_case_variants(players, store.games(), store.fetch_log())
    )
    return store.games()


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the months in the archive lists, the fetch log and the stored games to find mismatches."""
    fetch_log = scan_fetch_log(spark, data_dir)
    games = scan_games(spark, data_dir)
    return audit.check_month_coverage(archive_months(spark, data_dir), fetch_log, games)


def store_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored games that are duplicated or missing values required for analysis, per month and time class."""
    return audit.check_completeness(scan_games(spark, data_dir))
