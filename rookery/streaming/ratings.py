"""Streaming job that maintains each player's current rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rookery.schemas import BIGINT, INT, SERIES_KEY, TEXT, build_schema
from rookery.scratch import Workspace
from rookery.sources.partitioned import PartitionedTable, partition_by_epoch_month
from rookery.streaming.job import StreamJob

_RATINGS_SCHEMA = build_schema(
    username=TEXT,
    time_class=TEXT,
    game_id=TEXT,
    end_time=BIGINT,
    my_rating=INT,
    peak_rating=INT,
)


class LatestRatings(StreamJob):
    """Tracks the latest rating by game end time and the highest rating ever reported, per player and time class.

    The state store holds one row per key, and each micro-batch emits only the updated rows. The table
    is partitioned by the month of the latest game, so rows for long-inactive players are not rewritten.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._table = PartitionedTable(
            spark,
            f"{output_dir}/ratings",
            _RATINGS_SCHEMA,
            partition_by_epoch_month("end_time"),
        )

    def writer(self, games: DataFrame) -> DataStreamWriter:
        latest_game = F.max_by(
            F.struct("game_id", "end_time", "my_rating"),
            F.struct("end_time", "arrival_id"),
        )
        ratings = (
            games.filter(F.col("my_rating") > 0)
            .groupBy(*SERIES_KEY)
            .agg(latest_game.alias("latest"), F.max("my_rating").alias("peak_rating"))
            .select(*SERIES_KEY, "latest.*", "peak_rating")
        )
        return ratings.writeStream.outputMode("update")

    def write_batch(self, updated_ratings: DataFrame, batch_id: int) -> None:
        with Workspace(self.spark) as workspace:
            self._table.upsert(workspace.stage(updated_ratings), SERIES_KEY)

    def result(self) -> DataFrame:
        return self._table.read()
