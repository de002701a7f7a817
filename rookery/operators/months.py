"""Selection of the player-months to fetch in an incremental load."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions import times
from rookery.operators.keys import lookup_join
from rookery.operators.normalize import to_time_class_array
from rookery.operators.selection import filter_by_values
from rookery.schemas import DEFAULT_TIME_CLASSES, MONTH_KEY, TIME_CLASSES


def pending_months(
    available_months: DataFrame, fetch_log: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the available months that are `unlogged`, or logged but `current` and so still receiving games."""
    now = to_utc(run_time)
    is_current = (F.col("year") == now.year) & (F.col("month") == now.month)
    reason = F.when(F.col("fetched_at").isNull(), "unlogged").when(
        is_current, "current"
    )
    months = available_months.join(fetch_log, MONTH_KEY, "left").select(
        *MONTH_KEY, reason.alias("reason")
    )
    return months.filter(F.col("reason").isNotNull())


def find_partial_months(fetch_log: DataFrame, run_time: datetime) -> DataFrame:
    """Return log rows for past months that were last fetched before they ended, and so may be incomplete."""
    now = to_utc(run_time)
    month = times.month_number(F.col("year"), F.col("month"))
    is_past = month < times.month_number(F.lit(now.year), F.lit(now.month))
    return fetch_log.filter(
        is_past & (times.epoch_to_month_number(F.col("fetched_at")) <= month)
    )


def fetched_months(fetch_log: DataFrame, username: str | None = None) -> DataFrame:
    """Return each player's logged months as an ascending YYYYMM array, which grows by only twelve items a year."""
    months = F.array_sort(F.collect_set(F.col("year") * 100 + F.col("month")))
    per_player = (
        filter_by_values(fetch_log, username=username)
        .groupBy("username")
        .agg(months.alias("months"))
    )
    return per_player.select(
        "username", F.size("months").cast("bigint").alias("n_months"), "months"
    )


def with_player_time_classes(months: DataFrame, players: DataFrame) -> DataFrame:
    """Add `time_classes`: the valid classes the player requested, or the defaults if there are none."""
    preferences = players.select(
        "username", _valid_time_classes(F.col("time_classes")).alias("time_classes")
    )
    joined = lookup_join(
        months, preferences.filter(F.size("time_classes") > 0), ["username"]
    )
    return joined.withColumn(
        "time_classes",
        F.coalesce("time_classes", to_time_class_array(DEFAULT_TIME_CLASSES)),
    )


def _valid_time_classes(time_classes: Column) -> Column:
    return F.array_intersect(to_time_class_array(TIME_CLASSES), time_classes)


def to_utc(timestamp: datetime) -> datetime:
    """Convert to UTC. Naive datetimes are treated as UTC, so runs don't depend on the system time zone."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
