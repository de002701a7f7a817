"""Base class for streaming jobs: output directory, checkpoint location and two trigger modes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `output_dir`, and resumes from there on restart."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = str(output_dir)

    @abstractmethod
    def writer(self, *inputs: DataFrame) -> DataStreamWriter:
        """Build the stream writer whose micro-batches are passed to `write_batch`."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables. After a failure, this is called again with the same batch and ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def catch_up(self, *inputs: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self._start(inputs, availableNow=True).awaitTermination()
        return self.result()

    def follow(self, *inputs: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Run in the background on a processing-time trigger until the returned query is stopped."""
        return self._start(inputs, processingTime=every)

    def _start(
        self, inputs: tuple[DataFrame, ...], **trigger: bool | str
    ) -> StreamingQuery:
        writer = self.writer(*inputs).foreachBatch(self.write_batch)
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
