"""Conversion to each player's local time. Players without a valid IANA time zone default to UTC."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions import times
from rookery.operators.keys import salted_lookup_join

# IANA names missing from Java's zone list, mapped to their canonical zones.
_TIME_ZONE_ALIASES = {
    "EST": "America/Panama",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def get_player_time_zones(players: DataFrame) -> DataFrame:
    """Return `username` and `time_zone` for players with a valid IANA time zone.

    Spark fails on a misspelt zone and would accept offsets and ambiguous abbreviations such as IST, so
    names are validated against the time zone database first.
    """
    valid_zones_sql = ", ".join(
        f"'{name}'" for name in _get_jvm_time_zones(players.sparkSession)
    )
    player_zones = players.select("username", "time_zone").replace(
        _TIME_ZONE_ALIASES, subset="time_zone"
    )
    return player_zones.filter(f"time_zone IN ({valid_zones_sql})")


def convert_to_local_time(
    rows: DataFrame, time_zone: str | Column, epoch_col: str = "end_time"
) -> DataFrame:
    """Add `local_day` and `local_hour` from a column of Unix seconds, accounting for daylight saving time."""
    local_seconds = times.to_local_seconds(F.col(epoch_col), F.lit(time_zone))
    return rows.withColumns(
        {
            "local_day": times.epoch_to_date(local_seconds),
            "local_hour": times.epoch_to_hour(local_seconds),
        }
    )


def with_local_time(
    rows: DataFrame, players: DataFrame, epoch_col: str = "end_time"
) -> DataFrame:
    """Apply `convert_to_local_time` using each player's time zone."""
    rows_with_zone = salted_lookup_join(
        rows, get_player_time_zones(players), ["username"], [epoch_col]
    )
    return convert_to_local_time(
        rows_with_zone, F.coalesce("time_zone", F.lit("UTC")), epoch_col
    ).drop("time_zone")


@lru_cache(maxsize=1)
def _get_jvm_time_zones(spark: SparkSession) -> list[str]:
    """List zone IDs from the JVM, which does the conversions and whose zone database can differ from Python's."""
    zone_ids = spark.sql(
        "SELECT java_method('java.time.ZoneId', 'getAvailableZoneIds')"
    ).first()[0]
    return sorted(
        name
        for name in zone_ids.strip("[]").split(", ")
        if not name.startswith("SystemV/")
    )
