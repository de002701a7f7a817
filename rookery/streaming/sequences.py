"""Sessions and losing streaks, which depend on game order and so can be invalidated by late-arriving games.

New games are appended to a time-partitioned log. Each micro-batch uses it to recompute only the rows it could
affect: those for its own players, around the event times of their new games.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rookery.operators import sittings, streaks
from rookery.operators.keys import salted_lookup_join
from rookery.schemas import BIGINT, GAME_KEY, GAME_RESULTS_SCHEMA, TEXT, build_schema
from rookery.scratch import Workspace
from rookery.sources.partitioned import PartitionedTable, partition_by_epoch_month
from rookery.streaming.job import StreamJob
from rookery.streaming.sinks import (
    TimePartitionedLog,
    get_monthly_time_ranges,
    overlaps,
    replace_rows,
)

_SESSIONS_SCHEMA = build_schema(
    username=TEXT,
    first_end_time=BIGINT,
    last_end_time=BIGINT,
    n_games=BIGINT,
    wins=BIGINT,
)
_ALERTS_SCHEMA = build_schema(
    username=TEXT, game_id=TEXT, end_time=BIGINT, streak_start=BIGINT
)
_BUCKET_KEY = ["username", "slot"]
_SECONDS_PER_DAY = 86_400


class PlayerSessions(StreamJob):
    """Maintains each player's sessions, including open ones. A late game can extend a session or merge two.

    Time is split into buckets as wide as the maximum session gap. A player's games in one bucket share a session,
    and a new game can affect only the sessions in its own bucket and the two adjacent ones.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._games = TimePartitionedLog(
            spark, f"{output_dir}/results", GAME_RESULTS_SCHEMA, "end_time"
        )
        by_month = partition_by_epoch_month("first_end_time")
        self._table = PartitionedTable(
            spark,
            f"{output_dir}/sittings",
            _SESSIONS_SCHEMA,
            by_month,
            "first_end_time",
        )

    def writer(self, games: DataFrame) -> DataStreamWriter:
        return games.select(*GAME_RESULTS_SCHEMA.names).writeStream

    def write_batch(self, games: DataFrame, batch_id: int) -> None:
        max_gap = sittings.MAX_SESSION_GAP_SECONDS
        start_col = "first_end_time"
        end_col = "last_end_time"
        new_games = self._games.append_unseen(games, batch_id)
        with Workspace(self.spark) as workspace:
            updated_buckets = workspace.stage(
                new_games.select(
                    "username", _time_bucket("end_time", max_gap)
                ).distinct()
            )
            candidate_sessions = self._table.read(
                overlaps(
                    get_monthly_time_ranges(
                        updated_buckets, *_bucket_bounds(max_gap, margin=1)
                    ),
                    start_col,
                    end_col,
                )
            )

            def explode_buckets(margin: int) -> Column:
                return F.explode(
                    F.sequence(
                        _time_bucket(start_col, max_gap) - margin,
                        _time_bucket(end_col, max_gap) + margin,
                    )
                ).alias("slot")

            affected_sessions = (
                candidate_sessions.select("*", explode_buckets(1))
                .join(updated_buckets, _BUCKET_KEY, "left_semi")
                .drop("slot")
                .distinct()
            )
            buckets = workspace.stage(
                updated_buckets.union(
                    affected_sessions.select("username", explode_buckets(0))
                ).distinct()
            )
            history = _filter_to_buckets(
                self._games.during(buckets, *_bucket_bounds(max_gap), batch_id),
                buckets,
                max_gap,
            )
            replace_rows(
                self._table,
                affected_sessions,
                sittings.sessionize(history),
                ["username", start_col],
            )

    def result(self) -> DataFrame:
        return self._table.read()


class LosingStreakAlerts(StreamJob):
    """Maintains one alert per streak of three or more losses. A late game can add, move or retract an alert.

    An alert depends on the three preceding games, however old. To locate them without a full scan, the state
    store tracks each player's active days, which adds at most 366 entries per player per year.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._games = TimePartitionedLog(
            spark, f"{output_dir}/results", GAME_RESULTS_SCHEMA, "end_time"
        )
        self._table = PartitionedTable(
            spark,
            f"{output_dir}/alerts",
            _ALERTS_SCHEMA,
            partition_by_epoch_month("end_time"),
            "end_time",
        )

    def writer(self, games: DataFrame) -> DataStreamWriter:
        active_days = games.groupBy("username").agg(
            F.collect_set(_time_bucket("end_time", _SECONDS_PER_DAY)).alias("days")
        )
        events = games.select(*GAME_RESULTS_SCHEMA.names).unionByName(
            active_days, allowMissingColumns=True
        )
        return events.writeStream.outputMode("update")

    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        with Workspace(self.spark) as workspace:
            events = workspace.stage(events)
            new_games = self._games.append_unseen(
                events.filter(F.col("days").isNull()), batch_id
            )
            updated_days = new_games.select(
                "username",
                _time_bucket("end_time", _SECONDS_PER_DAY),
                F.lit(True).alias("touched"),
            ).distinct()
            days = events.select("username", F.explode("days").alias("slot")).join(
                updated_days, _BUCKET_KEY, "left"
            )

            # Every active day has at least one game, so N active days cover the N games an alert depends on.
            window = Window.partitionBy("username").orderBy("slot")
            lookback = streaks.LOSING_STREAK_THRESHOLD
            is_affected, is_needed = (
                F.max("touched").over(window.rowsBetween(-lookback, lookahead))
                for lookahead in (0, lookback)
            )
            days = workspace.stage(
                days.withColumns({"changing": is_affected, "needed": is_needed}).filter(
                    "needed"
                )
            )

            history = _filter_to_buckets(
                self._games.during(days, *_bucket_bounds(_SECONDS_PER_DAY), batch_id),
                days,
                _SECONDS_PER_DAY,
            )
            alerts = streaks.detect_losing_streaks(history)
            stored_alerts = self._table.read(
                overlaps(
                    get_monthly_time_ranges(days, *_bucket_bounds(_SECONDS_PER_DAY)),
                    "end_time",
                    "end_time",
                )
            )
            old_alerts, new_alerts = (
                _filter_to_buckets(df, days.filter("changing"), _SECONDS_PER_DAY)
                for df in (stored_alerts, alerts)
            )
            replace_rows(self._table, old_alerts, new_alerts, GAME_KEY)

    def result(self) -> DataFrame:
        return self._table.read()


def _time_bucket(time_col: str, bucket_seconds: int) -> Column:
    return F.floor(F.col(time_col) / bucket_seconds).alias("slot")


def _bucket_bounds(bucket_seconds: int, margin: int = 0) -> tuple[Column, Column]:
    """Return the first and last epoch second of the `slot` bucket, widened by `margin` buckets on each side."""
    return (F.col("slot") - margin) * bucket_seconds, (
        F.col("slot") + margin + 1
    ) * bucket_seconds - 1


def _filter_to_buckets(
    df: DataFrame, buckets: DataFrame, bucket_seconds: int
) -> DataFrame:
    """Keep the rows whose `end_time` falls in one of their player's `buckets`."""
    bucketed_df = df.select("*", _time_bucket("end_time", bucket_seconds))
    return salted_lookup_join(
        bucketed_df, buckets.select(*_BUCKET_KEY), _BUCKET_KEY, ["game_id"], "left_semi"
    )
