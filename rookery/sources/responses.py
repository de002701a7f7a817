"""Parse the API's JSON responses into typed rows. A malformed body never fails a job.

A response is *valid* if its status is 200 and its body is a well-formed JSON object.

A *raw game* has the columns `url`, `pgn`, `fen`, `eco`, `time_class`, `time_control`, `end_time`, `white`
and `black`. Each side is a struct of `username`, `rating`, `result` and `accuracy`, or null if it is not a
non-empty JSON object. Any field that is missing or has the wrong JSON type is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.evaluation import evaluate_once
from rookery.functions.json_fields import (
    as_integer,
    as_number,
    coerce_to_number,
    as_text,
    parse_object,
)
from rookery.schemas import MONTH_KEY

# Sides are parsed as maps because a side with only unknown keys is valid and an empty one is not.
RAW_GAME_SCHEMA = """struct<
    url: variant, pgn: variant, fen: variant, eco: variant,
    time_class: variant, time_control: variant, end_time: variant,
    white: map<string, variant>, black: map<string, variant>,
    accuracies: struct<white: variant, black: variant>
>"""
ARCHIVE_BODY_SCHEMA = f"struct<games: array<{RAW_GAME_SCHEMA}>>"
LIST_BODY_SCHEMA = "struct<archives: array<variant>>"

_TEXT_FIELDS = ("url", "pgn", "fen", "eco", "time_class", "time_control")
_URL_MONTH_PATTERN = r"(?:\A|/)([0-9]{1,9})/([0-9]{1,9})/*\z"


def parse_listed_months(archive_lists: DataFrame) -> DataFrame:
    """Extract distinct (username, year, month) rows from URLs ending in year/month in valid archive lists."""
    urls = archive_lists.select(
        "username",
        F.explode(
            _parse_successful_body(archive_lists, LIST_BODY_SCHEMA)["archives"]
        ).alias("url"),
    )
    year, month = (
        F.regexp_extract(as_text(F.col("url")), _URL_MONTH_PATTERN, group).try_cast(
            "int"
        )
        for group in (1, 2)
    )
    months = urls.select(
        "username", evaluate_once(year.alias("year"), month.alias("month"))
    )
    return months.filter(F.col("year").isNotNull()).distinct()


def fetches(archives: DataFrame) -> DataFrame:
    """Build fetch log rows with the fetch time of the latest valid response per player and month."""
    valid_archives = archives.filter(
        _parse_successful_body(archives, "struct<unread: boolean>").isNotNull()
    )
    return valid_archives.groupBy(*MONTH_KEY).agg(
        F.max("fetched_at").alias("fetched_at")
    )


def unnest_archives(archives: DataFrame) -> DataFrame:
    """Explode each response's `games` array into one raw game per row, with its position in `game_index`.

    All response columns except `body` are preserved, and `good` flags valid responses. A response without
    games produces one row with a null `game_index`, so a single pass over the bodies both extracts the
    games and distinguishes an empty month from a failed fetch.
    """
    passthrough_cols = [name for name in archives.columns if name != "body"]
    exploded = (
        archives.select(
            *passthrough_cols,
            _parse_successful_body(archives, ARCHIVE_BODY_SCHEMA).alias("body"),
        )
        .select(
            *passthrough_cols, F.col("body").isNotNull().alias("parsed"), "body.games"
        )
        .select(
            *passthrough_cols,
            "parsed",
            F.posexplode_outer("games").alias("game_index", "game"),
        )
    )
    return _extract_raw_games(
        exploded, [*passthrough_cols, "game_index"], F.col("parsed").alias("good")
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload into a raw game; `readable` flags payloads that are well-formed JSON objects."""
    parsed = payloads.withColumn(
        "game", parse_object(payloads.sparkSession, F.col("payload"), RAW_GAME_SCHEMA)
    )
    return _extract_raw_games(
        parsed, ["payload_id", "username"], F.col("game").isNotNull().alias("readable")
    )


def _parse_successful_body(responses: DataFrame, schema: str) -> Column:
    return parse_object(
        responses.sparkSession,
        F.when(F.col("http_status") == 200, F.col("body")),
        schema,
    )


def _extract_raw_games(
    df: DataFrame, passthrough_cols: list[str], valid_flag: Column
) -> DataFrame:
    """Select `passthrough_cols`, `valid_flag` and the raw game fields extracted from the `game` column."""
    game = F.col("game")
    # Parse each side in its own projection; a single one generates code that is too large for the JVM to compile.
    for color in ("white", "black"):
        df = df.select(
            "*",
            evaluate_once(
                _parse_side(game[color], game["accuracies"][color]).alias(color)
            ),
        )
    text_cols = (as_text(game[name]).alias(name) for name in _TEXT_FIELDS)
    end_time = as_integer(game["end_time"]).alias("end_time")
    return df.select(
        *passthrough_cols,
        "white",
        "black",
        evaluate_once(valid_flag, *text_cols, end_time),
    )


def _parse_side(side: Column, accuracy: Column) -> Column:
    fields = F.struct(
        as_text(side["username"]).alias("username"),
        coerce_to_number(side["rating"]).try_cast("int").alias("rating"),
        as_text(side["result"]).alias("result"),
        as_number(accuracy).cast("float").alias("accuracy"),
    )
    return F.when(F.size(side) > 0, fields)
