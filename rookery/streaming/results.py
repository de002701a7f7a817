"""Running counts of game results, with support for late corrections."""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from rookery.functions import times
from rookery.functions.results import COUNT_COLUMNS, count_aggs, sum_aggs, win_rate
from rookery.operators.normalize import flatten, is_loadable
from rookery.schemas import BIGINT, DATE, GAME_KEY, INT, TEXT, TINYINT, build_schema
from rookery.scratch import Workspace
from rookery.sources.partitioned import Partitioning, partition_by_date_month
from rookery.sources.responses import parse_payloads
from rookery.streaming.job import StreamJob
from rookery.streaming.sinks import RunningAggregates


class VersionedResultCounts(StreamJob):
    """Counts games, wins, losses and draws per group, using only the highest `version` of each game.

    Keyed state holds each game's current version. A higher version emits a changelog row with sign 1 and retracts
    the previous one with sign -1. Totals are updated from these deltas, so a batch reads only its own games.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        group_schema: StructType,
        partitioning: Partitioning,
    ):
        super().__init__(spark, output_dir)
        self._groups = group_schema.names
        non_key_fields = {
            field.name: field.dataType
            for field in group_schema
            if field.name not in GAME_KEY
        }
        self._details = build_schema(version=BIGINT, result=TEXT, **non_key_fields)
        totals_schema = build_schema(
            group_schema, **dict.fromkeys(COUNT_COLUMNS, BIGINT)
        )
        self._totals = RunningAggregates(
            spark,
            f"{output_dir}/totals",
            totals_schema,
            group_schema.names,
            partitioning,
        )

    def write_batch(self, changelog: DataFrame, batch_id: int) -> None:
        counts = changelog.groupBy(*self._groups, "sign").agg(*count_aggs())
        with Workspace(self.spark) as workspace:
            deltas = workspace.stage(
                counts.withColumns(
                    {name: F.col(name) * F.col("sign") for name in COUNT_COLUMNS}
                )
            )
            self._totals.add(deltas, batch_id, *sum_aggs(*COUNT_COLUMNS))

    def result(self) -> DataFrame:
        return self._totals.read().where(F.col("n_games") > 0)

    def _bookings(self, versions: DataFrame) -> DataStreamWriter:
        state_cols = self._details.names
        output_schema = build_schema(
            build_schema(username=TEXT, sign=INT), self._details
        )

        def keep_latest_versions(
            pdfs: Iterable[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            """Keep each game's latest version per Arrow batch, to reduce the shuffle for games with many versions."""
            for pdf in pdfs:
                yield pdf.sort_values("version").drop_duplicates(GAME_KEY, keep="last")

        def update_state(
            key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            latest = max(
                row
                for pdf in pdfs
                for row in zip(
                    *(pdf[name].tolist() for name in state_cols), strict=True
                )
            )
            if not state.exists or latest[0] > state.get[0]:
                retraction = [(key[0], -1, *state.get)] if state.exists else []
                state.update(latest)
                yield pd.DataFrame(
                    [(key[0], 1, *latest), *retraction], columns=output_schema.names
                )

        by_game = versions.mapInPandas(keep_latest_versions, versions.schema).groupBy(
            *GAME_KEY
        )
        changelog = by_game.applyInPandasWithState(
            update_state,
            output_schema,
            self._details,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        return changelog.writeStream


class HourlyResults(VersionedResultCounts):
    """Counts results per time class and UTC hour from flattened games. The latest `arrival_id` per game wins."""

    def __init__(self, spark: SparkSession, output_dir: str):
        group_schema = build_schema(time_class=TEXT, hour_of_day=TINYINT)
        super().__init__(
            spark, output_dir, group_schema, Partitioning("time_class", TEXT)
        )

    def writer(self, games: DataFrame) -> DataStreamWriter:
        versions = games.select(
            *GAME_KEY, F.col("arrival_id").alias("version"), "result", *self._groups
        )
        return self._bookings(versions)

    def result(self) -> DataFrame:
        return super().result().select("*", win_rate())


class DailyResults(VersionedResultCounts):
    """Counts rapid and blitz results per player and UTC day from raw payloads. The latest payload per game wins."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(
            spark,
            output_dir,
            build_schema(username=TEXT, utc_day=DATE),
            partition_by_date_month("utc_day"),
        )

    def writer(self, payloads: DataFrame) -> DataStreamWriter:
        games = flatten(
            parse_payloads(payloads).where(is_loadable()), carry=["payload_id"]
        )
        utc_day = times.epoch_to_date(F.col("end_time")).alias("utc_day")
        versions = games.select(
            *GAME_KEY, F.col("payload_id").alias("version"), "result", utc_day
        )
        return self._bookings(versions)
