"""Helpers for applying Arrow UDFs to documents and adding the results while preserving other columns."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rookery.frames import unique_column_name
from rookery.llm.arrays import slices_by_weight

# Tasks process text in slices of about this size, which bounds the memory used by temporary arrays.
SLICE_BYTES = 2**20
_ROW_BYTES = 64


def make_text_udf(func: Callable[..., Iterable], schema: str) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays in a UDF that returns a struct with the given DDL `schema`.

    `func` takes a slice of each argument, text column first, and returns one array or list per field.
    """
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_slice(columns: list[pa.Array]) -> pa.Array:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(func(*columns), arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, type=arrow_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            process_slice([column[rows] for column in columns])
            for rows in _slices(columns[0], SLICE_BYTES)
        ]
        return pa.concat_arrays(chunks or [pa.array([], arrow_type)])

    # Mark the UDF nondeterministic so the optimizer does not evaluate it twice, for a filter and for the projection.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()


def bind_group_function(
    func: Callable[..., pa.Table], *bound_args
) -> Callable[[pa.Table], pa.Table]:
    """Bind the leading arguments of `func` in a wrapper with the type hints that `applyInArrow` requires."""

    def process_group(group: pa.Table) -> pa.Table:
        return func(*bound_args, group)

    return process_group


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split the batches into slices with about `n_bytes` in the `text` column."""
    for batch in batches:
        for rows in _slices(batch["text"], n_bytes):
            yield batch[rows]


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `docs` as a top-level column."""
    temp_name = unique_column_name(docs, "new_fields")
    docs = docs.withColumn(temp_name, struct)
    return docs.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in docs.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def join_row_results(
    docs: DataFrame, results_df: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join `docs` to `results_df`, which must be unique by `row_key`, and add the derived columns.

    `build_fields` takes each row's result as a struct (null if unmatched) and returns a struct of columns to add.
    """
    temp_name = unique_column_name(docs, "finding")
    result = F.col(temp_name)
    join_condition = F.col("doc_id").eqNullSafe(result["doc_id"]) & (
        F.xxhash64("text") == result["text_hash"]
    )
    joined_df = docs.join(
        results_df.select(F.struct("*").alias(temp_name)), join_condition, "left"
    )
    return with_struct_fields(joined_df, build_fields(result)).drop(temp_name)


def row_key() -> list[Column]:
    """Return the composite key (`doc_id`, `text_hash`), which distinguishes different texts that share an id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _slices(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, n_bytes
    )
