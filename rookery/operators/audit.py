"""Read-only data quality checks for the store, and dry runs of loads and merges."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions import times
from rookery.functions.results import count_aggs
from rookery.operators.keys import lookup_join, salted_lookup_join, deduplicate_games
from rookery.operators.normalize import TimeClasses, is_loadable
from rookery.schemas import (
    DEFAULT_TIME_CLASSES,
    GAME_KEY,
    GAMES_SCHEMA,
    MONTH_KEY,
    SERIES_KEY,
)
from rookery.sources.responses import unnest_archives


def count_games_per_month(games: DataFrame) -> DataFrame:
    """Count each player's distinct games by the UTC month in which they ended."""
    end_date = times.epoch_to_date(F.col("end_time"))
    distinct_games = deduplicate_games(
        games, F.year(end_date).alias("year"), F.month(end_date).alias("month")
    )
    return distinct_games.groupBy(*MONTH_KEY).agg(*count_aggs("n_games"))


def add_game_counts_to_log(fetch_log: DataFrame, games: DataFrame) -> DataFrame:
    """Add each month's stored game count to the fetch log."""
    return fetch_log.join(count_games_per_month(games), MONTH_KEY, "left").fillna(
        {"n_games": 0}
    )


def check_month_coverage(
    listed_months: DataFrame, fetch_log: DataFrame, games: DataFrame
) -> DataFrame:
    """Reconcile listed, logged and stored months, returning `listed`, `logged` and `n_games` for each."""
    return (
        listed_months.select(*MONTH_KEY, F.lit(True).alias("listed"))
        .join(
            fetch_log.select(*MONTH_KEY, F.lit(True).alias("logged")), MONTH_KEY, "full"
        )
        .join(count_games_per_month(games), MONTH_KEY, "full")
        .fillna({"listed": False, "logged": False, "n_games": 0})
    )


def check_completeness(games: DataFrame) -> DataFrame:
    """Count rows, distinct games and games missing each field needed for analysis, per month and time class."""
    checks = {
        "no_id": F.col("game_id") == "",
        "no_rating": (F.col("my_rating") == 0) | (F.col("opponent_rating") == 0),
        "no_opening": F.col("eco_code").isNull(),
        "no_accuracy": F.col("my_accuracy").isNull(),
        "no_result_code": F.coalesce("result_detail", F.lit("")) == "",
        "no_text": F.coalesce("pgn", F.lit("")) == "",
    }
    flagged = games.withColumns(
        {**checks, "month": times.epoch_to_month_number(F.col("end_time"))}
    )
    row_counts = flagged.groupBy(*GAME_KEY, "month", "time_class", *checks).count()
    return (
        row_counts.groupBy("month", "time_class")
        .agg(
            F.sum("count").alias("n_rows"),
            *count_aggs("n_games"),
            *(F.count_if(name).alias(name) for name in checks)
        )
        .select(
            times.month_label(F.col("month")).alias("end_month"),
            "time_class",
            "n_rows",
            "n_games",
            *checks
        )
    )


def compare_time_class_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare distinct game counts per player and time class between two snapshots of the store."""
    counts_before, counts_after = (
        deduplicate_games(games, "time_class")
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias(name))
        for name, games in (("n_before", before), ("n_after", after))
    )
    return counts_before.join(counts_after, SERIES_KEY, "full").fillna(0)


def preview_merge(games: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify the latest version of each incoming game as `insert`, `update` or `unchanged`."""
    value_cols = [name for name in GAMES_SCHEMA.names if name not in GAME_KEY]
    latest = incoming.groupBy(*GAME_KEY).agg(
        F.max("arrival_id").alias("arrival_id"),
        F.count("*").alias("n_versions"),
        F.max_by(F.struct(*value_cols), "arrival_id").alias("new"),
    )
    # Filter to the incoming keys first so that a small batch doesn't shuffle the entire store.
    existing = salted_lookup_join(
        games, deduplicate_games(incoming), GAME_KEY, [], "left_semi"
    ).dropDuplicates(GAME_KEY)
    joined = latest.join(
        existing.select(*GAME_KEY, F.struct(*value_cols).alias("old")), GAME_KEY, "left"
    )

    new, old = F.col("new"), F.col("old")
    changed_cols = F.concat_ws(
        ",", *(F.when(~new[name].eqNullSafe(old[name]), name) for name in value_cols)
    )
    change_type = (
        F.when(old.isNull(), "insert")
        .when(F.col("changed_columns") == "", "unchanged")
        .otherwise("update")
    )
    return joined.withColumn(
        "changed_columns", F.when(old.isNull(), "").otherwise(changed_cols)
    ).select(
        *GAME_KEY,
        "arrival_id",
        "n_versions",
        change_type.alias("change"),
        "changed_columns"
    )


def preview_load(
    months: DataFrame,
    archives: DataFrame,
    time_classes: TimeClasses = DEFAULT_TIME_CLASSES,
) -> DataFrame:
    """Return each month's load status and the number of loadable games in its latest valid response.

    The status is `loaded` if any response is valid and `missing` if there are no responses. Otherwise the
    latest response determines whether it is `unreadable` (HTTP 200 with a malformed body) or `http_error`.
    """
    recency = F.struct("fetched_at", "archive_id")
    responses = (
        unnest_archives(lookup_join(archives, months, MONTH_KEY, "left_semi"))
        .groupBy(*MONTH_KEY, "fetched_at", "archive_id", "http_status", "good")
        .agg(F.count_if(is_loadable(time_classes)).alias("n_games"))
    )
    month_statuses = responses.groupBy(*MONTH_KEY).agg(
        F.when(F.max("good"), "loaded")
        .when(F.max_by("http_status", recency) == 200, "unreadable")
        .otherwise("http_error")
        .alias("status"),
        F.count("*").alias("n_responses"),
        F.max_by("n_games", F.when(F.col("good"), recency)).alias("n_games"),
    )
    report = months.select(*MONTH_KEY).join(month_statuses, MONTH_KEY, "left")
    return report.fillna({"status": "missing", "n_responses": 0})


def find_unmatched_usernames(players: DataFrame, **tables: DataFrame) -> DataFrame:
    """Find usernames in each of `tables` that match no tracked player and would be silently missed by joins.

    `likely_player` is the tracked player that matches ignoring case and surrounding spaces, if exactly one does.
    """
    normalized_name = F.lower(F.trim("username"))
    candidates = players.groupBy(normalized_name.alias("loose_name")).agg(
        F.when(F.count("*") == 1, F.min("username")).alias("likely_player")
    )
    username_dfs = (
        df.select(F.lit(name).alias("source"), "username")
        for name, df in tables.items()
    )
    usernames = (
        reduce(DataFrame.union, username_dfs)
        .groupBy("source", "username")
        .agg(F.count("*").alias("n_rows"))
    )
    unmatched = usernames.join(players, "username", "left_anti").withColumn(
        "loose_name", normalized_name
    )
    return lookup_join(unmatched, candidates, ["loose_name"]).select(
        "source", "username", "n_rows", "likely_player"
    )


def find_username_case_variants(players: DataFrame, *tables: DataFrame) -> DataFrame:
    """Map each `username` that is a case variant to its canonical spelling, `new_name`.

    A tracked player's spelling takes precedence, with ties broken by ascending code point order.
    """
    username_dfs = (
        df.select("username", F.lit(df is not players).alias("untracked"))
        for df in (players, *tables)
    )
    usernames = (
        reduce(DataFrame.union, username_dfs)
        .groupBy("username")
        .agg(F.min("untracked").alias("untracked"))
    )
    canonical = F.min(F.struct("untracked", "username")).over(
        Window.partitionBy(F.lower("username"))
    )
    return usernames.select("username", canonical["username"].alias("new_name")).filter(
        "username != new_name"
    )
