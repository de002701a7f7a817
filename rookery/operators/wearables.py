"""Align wearable sleep and heart rate data with local days and games.

These joins avoid pairing every game with every nearby record, which would scale quadratically with an
account's activity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.numbers import floor_to_multiple
from rookery.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND
from rookery.operators.keys import lookback_join, lookup_join, deduplicate_games
from rookery.operators.local_time import with_local_time
from rookery.operators.performance import aggregate_results
from rookery.operators.series import Series
from rookery.schemas import DAY_KEY, GAME_KEY

# Heart rate is aggregated over this many seconds before each game ends.
HEART_RATE_WINDOW_SECONDS = 600


def get_sleep_intervals(sleep_logs: DataFrame) -> DataFrame:
    """Return distinct sleep intervals of positive duration, with `start` and `end` in Unix microseconds."""
    start = F.unix_micros("fell_asleep").alias("start")
    end = F.unix_micros("woke_up").alias("end")
    valid_logs = sleep_logs.filter(F.col("woke_up") > F.col("fell_asleep"))
    return valid_logs.select("username", "sleep_id", start, end).distinct()


def merge_sleep_intervals(sleep_logs: DataFrame) -> DataFrame:
    """Merge each player's overlapping or adjacent sleep intervals across all devices."""
    series = Series.of(
        get_sleep_intervals(sleep_logs), ["username"], ["start", "sleep_id"]
    )
    is_new_period = F.col("asleep_until").isNull() | (
        F.col("start") > F.col("asleep_until")
    )
    return (
        series.earlier_max(asleep_until=F.col("end"))
        .checkpointed()
        .running_max(period_start=F.when(is_new_period, F.col("start")))
        .rows.groupBy("username", F.col("period_start").alias("start"))
        .agg(F.max("end").alias("end"))
    )


def aggregate_nightly_sleep(sleep_logs: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate sleep logs into a daily factor table, assigning each period to the local day of the wake-up."""
    periods = merge_sleep_intervals(sleep_logs).withColumn(
        "woke_at", F.unix_seconds(F.timestamp_micros("end"))
    )
    duration = F.col("end") - F.col("start")
    return (
        with_local_time(periods, players, "woke_at")
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("n_periods"),
            (F.sum(duration) / MICROS_PER_HOUR).alias("sleep_hours"),
            (F.max(duration) / MICROS_PER_HOUR).alias("longest_hours"),
        )
    )


def find_last_sleep_before_games(
    games: DataFrame, sleep_logs: DataFrame, max_hours: int = 24
) -> DataFrame:
    """As-of join each game to the player's latest sleep interval that ended within the preceding `max_hours`.

    Games and wake-ups are unioned into one timeline per player, and the latest wake-up is forward-filled.
    """
    wake_events = get_sleep_intervals(sleep_logs).withColumn("moment", F.col("end"))
    game_events = deduplicate_games(
        games, "result", (F.col("end_time") * MICROS_PER_SECOND).alias("moment")
    )
    timeline = game_events.unionByName(wake_events, allowMissingColumns=True)
    # Wake-ups have a null game_id and nulls sort first, so a wake-up precedes a game with the same timestamp.
    series = Series.of(
        timeline, ["username"], ["moment", "game_id", "sleep_id"]
    ).running_max(
        latest=F.when(
            F.col("sleep_id").isNotNull(), F.struct("end", "sleep_id", "start")
        )
    )
    last_sleep = F.when(
        F.col("moment") - F.col("latest.end") <= max_hours * MICROS_PER_HOUR,
        F.col("latest"),
    )
    return series.rows.filter(F.col("game_id").isNotNull()).select(
        *GAME_KEY,
        "result",
        last_sleep["sleep_id"].alias("sleep_id"),
        ((last_sleep["end"] - last_sleep["start"]) / MICROS_PER_HOUR).alias(
            "hours_slept"
        ),
        ((F.col("moment") - last_sleep["end"]) / MICROS_PER_HOUR).alias("hours_awake"),
    )


def aggregate_by_hours_awake(games: DataFrame, sleep_logs: DataFrame) -> DataFrame:
    """Aggregate results by whole hours since waking, excluding games with no matching sleep interval."""
    matched_games = find_last_sleep_before_games(games, sleep_logs).filter(
        F.col("hours_awake").isNotNull()
    )
    return aggregate_results(
        matched_games, floor_to_multiple(F.col("hours_awake"), 1).alias("hours_awake")
    ).orderBy("hours_awake")


def clean_heart_rate_readings(heart_readings: DataFrame) -> DataFrame:
    """Keep readings with a positive `bpm` and round their timestamps up to a whole `second`.

    Games end on whole seconds, so rounding up does not change which game windows a reading falls into.
    """
    epoch_second = F.unix_seconds(
        F.timestamp_micros(F.unix_micros("measured_at") + (MICROS_PER_SECOND - 1))
    )
    valid_readings = heart_readings.filter(F.col("bpm") > 0)
    return valid_readings.select(
        "username", "reading_id", epoch_second.alias("second"), "bpm"
    )


def compute_game_heart_rates(
    games: DataFrame,
    heart_readings: DataFrame,
    window_seconds: int = HEART_RATE_WINDOW_SECONDS,
) -> DataFrame:
    """Compute the count, mean and maximum of heart rate readings in the `window_seconds` before each game ends.

    Both sides of the join are first reduced to one row per player and second, so each window is compared with
    at most `2 * window_seconds` rows, however dense the games and readings are.
    """
    join_keys = ["username", "end_time"]
    readings_per_second = (
        clean_heart_rate_readings(heart_readings)
        .distinct()
        .groupBy("username", "second")
        .agg(
            F.count("*").alias("n"),
            F.sum("bpm").alias("total"),
            F.max("bpm").alias("highest"),
        )
    )
    heart_rate_stats = (
        lookback_join(
            games.select(*join_keys).distinct(),
            readings_per_second,
            "end_time",
            "second",
            window_seconds,
        )
        .groupBy(*join_keys)
        .agg(
            F.sum("n").alias("n_readings"),
            (F.sum("total") / F.sum("n")).alias("avg_bpm"),
            F.max("highest").alias("max_bpm"),
        )
    )
    joined = lookup_join(
        deduplicate_games(games, "end_time", "result"), heart_rate_stats, join_keys
    ).fillna({"n_readings": 0})
    return joined.select(*GAME_KEY, "result", "n_readings", "avg_bpm", "max_bpm")


def aggregate_by_heart_rate(
    games: DataFrame, heart_readings: DataFrame, band_width: int = 10
) -> DataFrame:
    """Aggregate results by band of mean end-of-game heart rate, excluding games with no readings."""
    matched_games = compute_game_heart_rates(games, heart_readings).filter(
        F.col("avg_bpm").isNotNull()
    )
    return aggregate_results(
        matched_games,
        floor_to_multiple(F.col("avg_bpm"), band_width).alias("pulse_band"),
    ).orderBy("pulse_band")
