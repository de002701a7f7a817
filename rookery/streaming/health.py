"""Streaming joins of games with health data, where either side may arrive first.

Each job unions its two streams, so that a single checkpoint covers both and a micro-batch can contain
rows from either. Game rows are identified by a non-null `game_id`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rookery.functions.results import count_aggs, sum_aggs
from rookery.operators.keys import lookback_join
from rookery.operators.local_time import with_local_time
from rookery.operators.wearables import (
    HEART_RATE_WINDOW_SECONDS,
    clean_heart_rate_readings,
)
from rookery.schemas import (
    BIGINT,
    DATE,
    DAY_KEY,
    DOUBLE,
    GAME_RESULTS_SCHEMA,
    INT,
    TEXT,
    build_schema,
)
from rookery.scratch import checkpoint
from rookery.sources.partitioned import partition_by_date_month
from rookery.streaming.job import StreamJob
from rookery.streaming.sinks import BatchLog, RunningAggregates, TimePartitionedLog

_PLAYER_DAYS_SCHEMA = build_schema(
    username=TEXT,
    local_day=DATE,
    n_games=BIGINT,
    wins=BIGINT,
    sleep_hours=DOUBLE,
    entry_id=BIGINT,
)
_READINGS_SCHEMA = build_schema(
    username=TEXT, reading_id=BIGINT, second=BIGINT, bpm=INT
)
_GAME_READINGS_SCHEMA = build_schema(
    username=TEXT,
    game_id=TEXT,
    reading_id=BIGINT,
    end_time=BIGINT,
    result=TEXT,
    bpm=INT,
)


class ResultsSleepJoin(StreamJob):
    """Joins game and win counts per player and local day with the sleep hours from that day's latest upload.

    Both streams update the same daily row. An early upload is stored, but excluded from the result until games arrive.
    """

    def __init__(self, spark: SparkSession, output_dir: str, players: DataFrame):
        super().__init__(spark, output_dir)
        self._players = players
        self._games = TimePartitionedLog(
            spark, f"{output_dir}/results", GAME_RESULTS_SCHEMA, "end_time"
        )
        self._days = RunningAggregates(
            spark,
            f"{output_dir}/days",
            _PLAYER_DAYS_SCHEMA,
            DAY_KEY,
            partition_by_date_month("local_day"),
        )

    def writer(self, games: DataFrame, uploads: DataFrame) -> DataStreamWriter:
        sleep_entries = uploads.filter(F.col("local_day").isNotNull()).select(
            *DAY_KEY, "entry_id", "sleep_hours"
        )
        return _union_events(games, sleep_entries).writeStream

    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        games, sleep_entries = _split_events(events)
        new_games = with_local_time(
            self._games.append_unseen(games, batch_id), self._players
        )
        daily_counts = checkpoint(
            new_games.groupBy(*DAY_KEY).agg(*count_aggs("n_games", "wins"))
        )
        self._days.add(
            daily_counts.unionByName(sleep_entries, allowMissingColumns=True),
            batch_id,
            *sum_aggs("n_games", "wins"),
            F.max_by("sleep_hours", "entry_id").alias("sleep_hours"),
            F.max("entry_id").alias("entry_id"),
        )

    def result(self) -> DataFrame:
        return self._days.read().filter(F.col("n_games") > 0).drop("entry_id")


class GameHeartRateJoin(StreamJob):
    """Joins each game with the heart rate readings from its last ten minutes.

    A matching row may arrive arbitrarily late, so both sides are retained indefinitely in time-partitioned Parquet
    logs, which are much cheaper to query than join state. A joined row is written by the first batch with both sides.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._games = TimePartitionedLog(
            spark, f"{output_dir}/results", GAME_RESULTS_SCHEMA, "end_time"
        )
        self._readings = TimePartitionedLog(
            spark, f"{output_dir}/readings", _READINGS_SCHEMA, "second"
        )
        self._pairs = BatchLog(spark, f"{output_dir}/pairs", _GAME_READINGS_SCHEMA)

    def writer(
        self, games: DataFrame, heart_rate_readings: DataFrame
    ) -> DataStreamWriter:
        return _union_events(
            games, clean_heart_rate_readings(heart_rate_readings)
        ).writeStream

    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        games, readings = _split_events(events)
        new_games = self._games.append_unseen(games, batch_id)
        new_readings = self._readings.append_unseen(readings, batch_id)

        end_time = F.col("end_time")
        reading_time = F.col("second")
        candidate_readings = self._readings.during(
            new_games, end_time - HEART_RATE_WINDOW_SECONDS, end_time, batch_id
        )
        candidate_games = self._games.during(
            new_readings,
            reading_time,
            reading_time + HEART_RATE_WINDOW_SECONDS,
            batch_id - 1,
        )
        self._pairs.append(
            _pairs(new_games, candidate_readings).union(
                _pairs(candidate_games, new_readings)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._pairs.read()


def _union_events(games: DataFrame, health_events: DataFrame) -> DataFrame:
    return games.select(*GAME_RESULTS_SCHEMA.names).unionByName(
        health_events, allowMissingColumns=True
    )


def _split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    return events.filter(F.col("game_id").isNotNull()), events.filter(
        F.col("game_id").isNull()
    )


def _pairs(games: DataFrame, readings: DataFrame) -> DataFrame:
    return lookback_join(
        games, readings, "end_time", "second", HEART_RATE_WINDOW_SECONDS
    ).select(*_GAME_READINGS_SCHEMA.names)
