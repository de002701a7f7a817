"""Read raw JSON response files from the landing directory as `archive_lists` and `monthly_archives` rows.

Each file contains the unmodified body of one successful response and is named after its fetch time in
epoch seconds:

    index/username=<name>/<fetched_at>.json
    archives/username=<name>/year=<year>/month=<month>/<fetched_at>.json

Refetching a month creates a new file, because the streaming file source never reprocesses a path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.files import escape_glob
from rookery.schemas import INT, TABLE_SCHEMAS, TEXT, build_schema
from rookery.sources.tables import BATCH_BYTES

_READ_OPTIONS = {"wholetext": "true", "pathGlobFilter": "*.json"}
_LIST_FILE_SCHEMA = build_schema(value=TEXT, username=TEXT)
_ARCHIVE_FILE_SCHEMA = build_schema(_LIST_FILE_SCHEMA, year=INT, month=INT)


def read_landed_lists(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the archive lists under `landing_dir`."""
    files_df = spark.read.load(
        escape_glob(f"{landing_dir}/index"), "text", _LIST_FILE_SCHEMA, **_READ_OPTIONS
    )
    return _files_to_responses(files_df, "archive_lists")


def read_landed_archives(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the monthly archives under `landing_dir`."""
    files_df = spark.read.load(
        escape_glob(f"{landing_dir}/archives"),
        "text",
        _ARCHIVE_FILE_SCHEMA,
        **_READ_OPTIONS,
    )
    return _files_to_responses(files_df, "monthly_archives")


def stream_landed_archives(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the monthly archives under `landing_dir` as a stream."""
    reader = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    files_df = reader.load(
        escape_glob(f"{landing_dir}/archives"),
        "text",
        _ARCHIVE_FILE_SCHEMA,
        **_READ_OPTIONS,
    )
    return _files_to_responses(files_df, "monthly_archives")


def _files_to_responses(files_df: DataFrame, table_name: str) -> DataFrame:
    columns = TABLE_SCHEMAS[table_name].names
    fetched_at = F.substring_index("_metadata.file_name", ".", 1).try_cast("bigint")
    responses = files_df.withColumns(
        {
            columns[0]: F.xxhash64("_metadata.file_path"),
            "fetched_at": F.coalesce(
                fetched_at, F.unix_seconds("_metadata.file_modification_time")
            ),
            "http_status": F.lit(200),
            "body": F.col("value"),
        }
    )
    return responses.select(*columns)
