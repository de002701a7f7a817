"""Player performance aggregations: overall, by time, by opponent and by how games end.

Reports on the store count every row, including duplicates, unless their docstring says otherwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions import pgn, times
from rookery.functions.evaluation import evaluate_once
from rookery.functions.numbers import floor_to_multiple, round_half_even
from rookery.functions.results import (
    COUNT_COLUMNS,
    accuracy_partial_aggs,
    mean_accuracy,
    rating_difference,
    count_aggs,
    sum_aggs,
    win_rate,
)
from rookery.operators.keys import deduplicate_games
from rookery.operators.local_time import with_local_time
from rookery.operators.selection import filter_by_values

# Base seconds per side, with or without an increment: 600 or 180+2.
_BASE_TIME_PATTERN = r"\A([0-9]{1,9})(?:\+[0-9]{1,9})?\z"


def aggregate_results(games: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Aggregate games, wins, losses, draws and win rate for each group present in the data."""
    return games.groupBy(*group_cols).agg(*count_aggs()).select("*", win_rate())


def by_hour(games: DataFrame, time_class: str | None = None) -> DataFrame:
    """Aggregate results by UTC hour of day."""
    return aggregate_results(
        filter_by_values(games, time_class=time_class), "hour_of_day"
    ).orderBy("hour_of_day")


def by_day(games: DataFrame, time_class: str | None = None) -> DataFrame:
    """Aggregate results by UTC weekday, with day names, starting from Monday."""
    per_weekday = aggregate_results(
        filter_by_values(games, time_class=time_class), "day_of_week"
    )
    return with_day_name(per_weekday).orderBy("day_of_week")


def aggregate_by_local_hour(
    games: DataFrame, players: DataFrame, time_class: str | None = None
) -> DataFrame:
    """Aggregate results by hour of day in each player's time zone."""
    localized_games = with_local_time(games, players).withColumn(
        "hour_of_day", F.col("local_hour")
    )
    return by_hour(localized_games, time_class)


def with_day_name(rows: DataFrame) -> DataFrame:
    """Add `day_name` (Mon to Sun) from `day_of_week`."""
    return rows.withColumn("day_name", times.day_name(F.col("day_of_week")))


def games_by_type(games: DataFrame) -> DataFrame:
    """Count games per time class, most played first."""
    return (
        games.groupBy("time_class")
        .agg(*count_aggs("n_games"))
        .orderBy(F.desc("n_games"), "time_class")
    )


def players(games: DataFrame) -> DataFrame:
    """Return the distinct usernames of tracked players with games. Usernames are case-sensitive."""
    return games.select("username").distinct()


def summary(games: DataFrame) -> DataFrame:
    """Summarize the store in one row, even if it is empty. Players are only counted; use `players` to list them."""
    return merge_partial_summaries(
        games.groupBy("time_class").agg(*partial_summary_aggregates()), players(games)
    )


def partial_summary_aggregates() -> list[Column]:
    """Return partial aggregates that can be computed per group of games and merged into a summary later."""
    return [
        *count_aggs(),
        *accuracy_partial_aggs(),
        F.min("end_time").alias("first_time"),
        F.max("end_time").alias("last_time"),
    ]


def merge_partial_summaries(partials: DataFrame, usernames: DataFrame) -> DataFrame:
    """Build `summary` from `usernames` and the `partial_summary_aggregates` of groups that each have one `time_class`."""
    time_range_aggs = F.min("first_time").alias("first_time"), F.max("last_time").alias(
        "last_time"
    )
    per_class = partials.groupBy("time_class").agg(
        *sum_aggs(*COUNT_COLUMNS, "n_reviewed", "accuracy_sum"), *time_range_aggs
    )
    sorted_classes = F.array_sort(
        F.collect_list(F.struct(-F.col("n_games"), "time_class", "n_games"))
    )
    return per_class.agg(
        *_final_summary_aggregates(), sorted_classes.alias("classes")
    ).select(
        "total_games",
        round_half_even(win_rate("total_games"), 3).alias("win_rate"),
        "wins",
        "losses",
        "draws",
        "first_game",
        "last_game",
        usernames.agg(F.count("*")).scalar().alias("n_players"),
        F.arrays_zip("classes.time_class", "classes.n_games").alias("games_by_type"),
        round_half_even(F.col("avg_my_accuracy"), 1).alias("avg_my_accuracy"),
    )


def summarize_players(games: DataFrame) -> DataFrame:
    """Return an unrounded summary for each player, including their most played time class."""
    main_class = F.min_by(
        "time_class", F.struct(-F.col("n_games"), "time_class")
    ).alias("main_class")
    summaries = (
        games.groupBy("username", "time_class")
        .agg(*partial_summary_aggregates())
        .groupBy("username")
    )
    return summaries.agg(*_final_summary_aggregates(), main_class).select(
        "username",
        "total_games",
        "wins",
        "losses",
        "draws",
        win_rate("total_games"),
        "first_game",
        "last_game",
        "main_class",
        "avg_my_accuracy",
    )


def build_time_profiles(games: DataFrame) -> DataFrame:
    """Aggregate each player's results by weekday and hour, with subtotals and a total; -1 means all days or hours."""
    player_col = "username"
    day_col = "day_of_week"
    hour_col = "hour_of_day"
    hourly_counts = games.groupBy(player_col, day_col, hour_col).agg(*count_aggs())
    grouping_sets = [
        [player_col, day_col, hour_col],
        [player_col, day_col],
        [player_col, hour_col],
        [player_col],
    ]
    profile = hourly_counts.groupingSets(
        grouping_sets, player_col, day_col, hour_col
    ).agg(*sum_aggs(*COUNT_COLUMNS))
    dimension_cols = [
        F.coalesce(F.col(name).cast("int"), F.lit(-1)).alias(name)
        for name in (day_col, hour_col)
    ]
    return profile.select(player_col, *dimension_cols, *COUNT_COLUMNS, win_rate())


def summarize_endings(games: DataFrame) -> DataFrame:
    """Summarize how games end, with each ending's share of its time class. Duplicate games are counted once."""
    result_detail = F.coalesce("result_detail", F.lit("")).alias("result_detail")
    n_games = F.count("*")
    return (
        deduplicate_games(
            games, "time_class", "result", result_detail, "num_moves", "my_accuracy"
        )
        .groupBy("time_class", "result", "result_detail")
        .agg(
            n_games.alias("n_games"),
            (n_games / F.sum(n_games).over(Window.partitionBy("time_class"))).alias(
                "share"
            ),
            F.avg("num_moves").alias("avg_moves"),
            F.avg("my_accuracy").alias("avg_my_accuracy"),
        )
    )


def aggregate_by_rating_gap(games: DataFrame, band_width: int = 100) -> DataFrame:
    """Aggregate deduplicated games by time class, colour and rating gap, where both ratings are known.

    The two accuracies are averaged only over games that have both, so they are comparable.
    """
    rated_games = games.filter(rating_difference().isNotNull())
    gap_band = floor_to_multiple(rating_difference(), band_width).alias("gap_band")
    accuracy_cols = ("my_accuracy", "opponent_accuracy")
    has_both_accuracies = (
        F.col("my_accuracy").isNotNull() & F.col("opponent_accuracy").isNotNull()
    )
    group_cols = ["time_class", "color", "gap_band"]
    return (
        deduplicate_games(
            rated_games, "time_class", "color", gap_band, "result", *accuracy_cols
        )
        .groupBy(*group_cols)
        .agg(
            *count_aggs(),
            *(
                F.avg(F.when(has_both_accuracies, F.col(name))).alias(f"avg_{name}")
                for name in accuracy_cols
            ),
        )
        .select(
            *group_cols,
            *COUNT_COLUMNS,
            win_rate(),
            "avg_my_accuracy",
            "avg_opponent_accuracy",
        )
    )


def aggregate_by_clock_pressure(games: DataFrame) -> DataFrame:
    """Aggregate results by time control and whether the player's clock fell below 10% of the base time.

    Games without a base time or a clock annotation for the player are excluded. Duplicate games are counted once.
    """
    base_seconds = F.regexp_extract("time_control", _BASE_TIME_PATTERN, 1).try_cast(
        "int"
    )
    clock_marks = pgn.player_clock_marks(F.col("pgn"), F.col("color"))
    # Comparing tenths of a second with base seconds applies the 10% threshold without rounding.
    short_of_time = (
        F.array_min(F.transform(clock_marks, pgn.clock_tenths)) < base_seconds
    )
    timed_out = F.col("result_detail") == "timeout"
    flagged_games = games.filter(base_seconds.isNotNull()).select(
        "*", evaluate_once(short_of_time.alias("short_of_time"))
    )
    games_with_clocks = flagged_games.filter(F.col("short_of_time").isNotNull())
    return (
        deduplicate_games(
            games_with_clocks,
            "time_control",
            "short_of_time",
            "result",
            timed_out.alias("timed_out"),
        )
        .groupBy("time_control", "short_of_time")
        .agg(*count_aggs("n_games", "wins"), F.count_if("timed_out").alias("timeouts"))
        .select("*", win_rate())
    )


def _final_summary_aggregates() -> list[Column]:
    aliases = {"n_games": "total_games"}
    return [
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(aliases.get(name, name))
            for name in COUNT_COLUMNS
        ),
        times.format_iso_utc(F.min("first_time")).alias("first_game"),
        times.format_iso_utc(F.max("last_time")).alias("last_game"),
        F.coalesce(mean_accuracy(), F.lit(0.0)).alias("avg_my_accuracy"),
    ]
