"""Strict JSON parsing: values of the wrong type become null instead of being coerced.

`from_json` coerces numbers in string fields, and nulls out an entire array if one element has the wrong
type. Response body schemas therefore use VARIANT leaf fields, each of which is type-checked on read.
"""

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_NUMERIC_STRING_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Random, so that input text cannot spoof the end of the wrapper array it is parsed in.
_SENTINEL = secrets.token_hex(16)

# Well-formed JSON below this size always fits in a variant.
_MAX_SAFE_BYTES = 16 * 2**20


def parse_object(spark: SparkSession, text: Column, schema: str) -> Column:
    """Parse `text` into a struct of the DDL type `schema`; null unless it is exactly one well-formed JSON object.

    Duplicate keys keep their last value. Spark only supports this through a session-level config, which is
    enabled on `spark` as a side effect. Well-formed JSON that exceeds the variant size limit (128 MiB) raises
    an error, so that it is never mistaken for malformed input.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content. The sentinel is the second element only if the text is a single value.
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]'))

    def extract_if_valid(parsed: Column) -> Column:
        too_large = (
            parsed.isNull()
            & (F.octet_length(text) >= _MAX_SAFE_BYTES)
            & (F.json_array_length(wrapped) == 2)
        )
        error_msg = F.format_string(
            "A JSON text of %d bytes is too large to be read.", F.octet_length(text)
        )
        is_valid = F.try_variant_get(parsed, "$[1]", "string") == _SENTINEL
        return F.when(is_valid, F.try_variant_get(parsed, "$[0]", schema)).when(
            too_large, F.raise_error(error_msg)
        )

    return F.transform(F.array(F.try_parse_json(wrapped)), extract_if_valid)[0]


def as_text(value: Column) -> Column:
    """Return the variant as a string if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Return the variant as a bigint if it is a JSON integer that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Return the variant as a double if it is a JSON number, otherwise null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def coerce_to_number(value: Column) -> Column:
    """Like `as_number`, but also accept numeric strings."""
    text = value.cast("string")
    return F.coalesce(
        as_integer(value),
        F.when(text.rlike(_NUMERIC_STRING_PATTERN), text.try_cast("double")),
    )
