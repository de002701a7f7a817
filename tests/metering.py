"""Measure Spark input, shuffle and result sizes for a block of code using the session's event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def metered(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of `rows_read`, `rows_shuffled`, `bytes_shuffled` and `bytes_collected`, populated on exit."""
    spark_context = spark.sparkContext._jsc.sc()
    totals = Counter()
    folder.mkdir(parents=True)
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        spark._jvm.scala.Option.empty(),
        spark._jvm.java.net.URI(folder.as_uri()),
        conf,
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield totals
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if event["Event"] == "SparkListenerTaskEnd" and (
            metrics := event.get("Task Metrics")
        ):
            totals["rows_read"] += metrics["Input Metrics"]["Records Read"]
            totals["rows_shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["bytes_shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            totals["bytes_collected"] += metrics["Result Size"]
