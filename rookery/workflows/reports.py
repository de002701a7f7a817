"""Reports that publish several Parquet tables from a single snapshot of the store."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.files import publish
from rookery.functions import times
from rookery.functions.results import COUNT_COLUMNS, mean_accuracy, sum_aggs, win_rate
from rookery.operators import (
    correlation,
    factors,
    openings,
    performance,
    selection,
    wearables,
)
from rookery.operators.local_time import with_local_time
from rookery.schemas import DAY_KEY, DEFAULT_TIME_CLASSES, FACTORS, GAME_KEY
from rookery.scratch import Workspace, stage

# Opening list name -> (minimum games per opening, maximum list length).
_OPENING_LISTS = {
    "most_played": (openings.MIN_LISTED_GAMES, openings.N_MOST_PLAYED),
    "best": (openings.MIN_RANKED_GAMES, openings.N_RANKED),
    "worst": (openings.MIN_RANKED_GAMES, openings.N_RANKED),
}


def publish_history_report(games: DataFrame, output_dir: str) -> DataFrame:
    """Publish the summary, the rating series and the hourly, weekday and opening tables under `output_dir`.

    Returns the `overview` table, which is also published. All totals are computed in a single scan of `games`;
    only the rating series and the player count require additional scans.
    """
    with Workspace(games.sparkSession) as workspace:
        grouped = games.groupBy("time_class", "hour_of_day", "day_of_week", "eco_code")
        partials = workspace.stage(
            grouped.agg(
                *performance.partial_summary_aggregates(), *sum_aggs("num_moves")
            )
        )

        def aggregate_by(column: str) -> DataFrame:
            return (
                partials.groupBy(column)
                .agg(*sum_aggs(*COUNT_COLUMNS))
                .select("*", win_rate())
                .orderBy(column)
            )

        means = mean_accuracy().alias("avg_my_accuracy"), (
            F.sum("num_moves") / F.sum("n_games")
        ).alias("avg_moves")
        by_opening = partials.filter(F.col("eco_code").isNotNull()).groupBy("eco_code")
        opening_stats = by_opening.agg(*sum_aggs("n_games", "wins"), *means).select(
            "*", win_rate()
        )
        tables = {
            "overview": _build_overview(partials),
            "summary": performance.merge_partial_summaries(
                partials, performance.players(games)
            ),
            **{
                f"{name}_ratings": selection.rating_history(games, name)
                for name in DEFAULT_TIME_CLASSES
            },
            "by_hour": aggregate_by("hour_of_day"),
            "by_day": performance.with_day_name(aggregate_by("day_of_week")),
        }
        for name, (min_games, top_n) in _OPENING_LISTS.items():
            ranked = opening_stats.filter(F.col("n_games") >= min_games).orderBy(
                *openings.ranking_order(name)
            )
            tables[f"{name}_openings"] = ranked.limit(top_n)
        return _publish_all(tables, output_dir)["overview"]


def _build_overview(partials: DataFrame) -> DataFrame:
    """Roll up partial aggregates into results by `section` and `label`.

    The sections are `total`, `class`, `hour`, `day` and the opening lists `most_played`, `best` and `worst`.
    """
    dimensions = {
        "class": "time_class",
        "hour": "hour_of_day",
        "day": "day_of_week",
        "opening": "eco_code",
    }
    section = F.coalesce(
        *(F.when(F.grouping(c) == 0, name) for name, c in dimensions.items()),
        F.lit("total"),
    )
    aggregated = (
        partials.groupingSets(
            [[], *([name] for name in dimensions.values())], *dimensions.values()
        )
        .agg(section.alias("section"), *sum_aggs(*COUNT_COLUMNS))
        .select("*", win_rate())
    )

    is_opening = F.col("section") == "opening"
    sections = [F.when(~is_opening, F.col("section"))]
    for name, (min_games, top_n) in _OPENING_LISTS.items():
        is_eligible = F.col("eco_code").isNotNull() & (F.col("n_games") >= min_games)
        rank_window = Window.partitionBy("section").orderBy(
            is_eligible.desc(), *openings.ranking_order(name)
        )
        sections.append(
            F.when(is_eligible & (F.row_number().over(rank_window) <= top_n), name)
        )

    hour = F.col("hour_of_day").cast("string")
    day = times.day_name(F.col("day_of_week"))
    return aggregated.withColumn(
        "sections", F.array_compact(F.array(*sections))
    ).select(
        F.explode("sections").alias("section"),
        F.coalesce("time_class", hour, day, "eco_code", F.lit("all")).alias("label"),
        *COUNT_COLUMNS,
        "win_rate",
    )


def factor_study(
    games: DataFrame, players: DataFrame, uploads: DataFrame, output_dir: str
) -> DataFrame:
    """Publish games (without PGN) joined to daily health factors, then the factor-win correlations per time class.

    Returns the correlation table.
    """
    localized_games = with_local_time(games.drop("pgn"), players)
    entries = factors.get_latest_entries(uploads)
    joined = publish(
        factors.join_daily_factors(localized_games, entries),
        f"{output_dir}/games_with_factors",
    )
    return publish(
        correlation.correlate_by_time_class(joined, entries),
        f"{output_dir}/correlations",
    )


def join_health_data(
    games: DataFrame,
    players: DataFrame,
    uploads: DataFrame,
    sleep_logs: DataFrame,
    heart_readings: DataFrame,
) -> DataFrame:
    """Enrich already deduplicated `games` with daily factors, measured sleep, hours awake and average heart rate."""
    game_columns = [*GAME_KEY, "end_time", "time_class", "result", "local_day"]
    localized = stage(with_local_time(games, players).select(*game_columns))
    measured_sleep = F.col("sleep_hours").alias("measured_sleep_hours")
    nightly_sleep = wearables.aggregate_nightly_sleep(sleep_logs, players).select(
        *DAY_KEY, measured_sleep
    )
    return (
        factors.join_daily_factors(
            localized,
            factors.get_latest_entries(uploads).join(nightly_sleep, DAY_KEY, "full"),
        )
        .join(
            wearables.find_last_sleep_before_games(localized, sleep_logs).select(
                *GAME_KEY, "hours_awake"
            ),
            GAME_KEY,
        )
        .join(
            wearables.compute_game_heart_rates(localized, heart_readings).select(
                *GAME_KEY, "avg_bpm"
            ),
            GAME_KEY,
        )
        .select(
            *game_columns, *FACTORS, "measured_sleep_hours", "hours_awake", "avg_bpm"
        )
    )


def _publish_all(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Publish the tables concurrently, since they don't depend on each other."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(table.sparkSession)(publish),
                table,
                f"{output_dir}/{name}",
            )
            for name, table in tables.items()
        }
        return {name: future.result() for name, future in futures.items()}
