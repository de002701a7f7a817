"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`. Avoids the stack trace a failed read would log."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, path: str, pattern: str) -> Iterator[str]:
    """Yield the paths under `path` that match a glob pattern, relative to `path`."""
    fs, hadoop_path = get_fs_and_path(spark, f"{escape_glob(path)}/{pattern}")
    n_parts = pattern.count("/") + 1
    for status in fs.globStatus(hadoop_path) or ():
        yield "/".join(status.getPath().toString().split("/")[-n_parts:])


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob characters in `path`. Spark treats write paths as literals but read paths as glob patterns."""
    return re.sub(r"[\[\]{}*?]", r"\\\g<0>", path)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet data from `path` without glob expansion."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def publish(table: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet and return a DataFrame over the written files. `path` must not already exist."""
    table.write.parquet(path)
    return read_parquet(table.sparkSession, path, table.schema)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
