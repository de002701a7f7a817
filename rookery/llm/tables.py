"""Input tables of a corpus directory. Each is stored as `<name>.parquet`, either a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from rookery.files import escape_glob

COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "quality"],
    "benchmark": ["item_id", "text"],
    "embeddings": ["vec_id", "embedding"],
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, selecting only the columns the operators use."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet")).select(
        COLUMNS[name]
    )
