"""Validation of raw games and flattening to the stored schema, from the tracked player's perspective.

The input is raw games as read by `rookery.sources.responses`, with the tracked player in `username`.
None of these transformations shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions import pgn, times
from rookery.functions.results import result_from_code
from rookery.schemas import DEFAULT_TIME_CLASSES, GAMES_SCHEMA, TIME_CLASSES

# Time class names, or an array column of names when they vary by row.
TimeClasses = Iterable[str] | Column


def to_time_class_array(time_classes: TimeClasses) -> Column:
    """Convert time classes to an array column. Unknown names raise, as they would load nothing yet log months as fetched."""
    if isinstance(time_classes, Column):
        return time_classes
    requested = sorted(set(time_classes))
    if not requested or not set(requested) <= set(TIME_CLASSES):
        raise ValueError(
            f"Choose time classes among {', '.join(TIME_CLASSES)}; got {requested}."
        )
    return F.lit(requested)


def is_loadable(time_classes: TimeClasses = DEFAULT_TIME_CLASSES) -> Column:
    """Return a predicate for raw games that are valid and in one of `time_classes`."""
    return _in_time_classes(time_classes) & _has_both_sides() & _has_end_time()


def keep_time_classes(
    raw: DataFrame, time_classes: TimeClasses = DEFAULT_TIME_CLASSES
) -> DataFrame:
    """Filter to raw games whose time class exactly matches one of `time_classes`."""
    return raw.filter(_in_time_classes(time_classes))


def filter_valid(raw: DataFrame) -> DataFrame:
    """Filter to raw games that have both sides and an end time. An end time of 0 is valid."""
    return raw.filter(_has_both_sides() & _has_end_time())


def with_validation_status(
    raw: DataFrame, time_classes: TimeClasses = DEFAULT_TIME_CLASSES
) -> DataFrame:
    """Add `verdict` to parsed payloads: the first failed validation check, or `kept` if all pass."""
    status = (
        F.when(~F.col("readable"), "unreadable")
        .when(~_in_time_classes(time_classes), "other_class")
        .when(~_has_both_sides(), "missing_side")
        .when(~_has_end_time(), "no_end_time")
        .otherwise("kept")
    )
    return raw.withColumn("verdict", status)


def with_perspective(raw: DataFrame) -> DataFrame:
    """Add colour, opponent, ratings and accuracies. The player is black unless their name matches white's, ignoring case."""
    is_white = F.lower(_null_to_empty(F.col("white.username"))) == F.lower("username")
    player = _select_by_color("white", "black")
    opponent = _select_by_color("black", "white")
    return raw.withColumn(
        "color", F.when(is_white, "white").otherwise("black")
    ).withColumns(
        {
            "opponent": _null_to_empty(opponent["username"]),
            "my_rating": F.coalesce(player["rating"], F.lit(0)),
            "opponent_rating": F.coalesce(opponent["rating"], F.lit(0)),
            "my_accuracy": player["accuracy"],
            "opponent_accuracy": opponent["accuracy"],
        }
    )


def with_outcome(raw: DataFrame) -> DataFrame:
    """Add the player's `result` and its raw code, `result_detail`. Requires the `color` column."""
    result_code = _null_to_empty(_select_by_color("white", "black")["result"])
    return raw.withColumns(
        {"result": result_from_code(result_code), "result_detail": result_code}
    )


def with_game_id(raw: DataFrame) -> DataFrame:
    """Add `game_id`, parsed from the game's URL."""
    return raw.withColumn("game_id", pgn.game_id_from_url(F.col("url")))


def with_calendar(raw: DataFrame) -> DataFrame:
    """Add the UTC `end_datetime`, `hour_of_day` and `day_of_week`."""
    end_time = F.when(_has_end_time(), F.col("end_time"))
    return raw.withColumns(
        {
            "end_datetime": times.format_iso_utc(end_time),
            "hour_of_day": times.epoch_to_hour(end_time),
            "day_of_week": times.epoch_to_weekday(end_time),
        }
    )


def with_opening_code(raw: DataFrame) -> DataFrame:
    """Add `eco_code`, parsed from the opening URL."""
    return raw.withColumn("eco_code", pgn.opening_from_url(F.col("eco")))


def with_move_count(raw: DataFrame) -> DataFrame:
    """Add `num_moves`, parsed from the PGN."""
    return raw.withColumn("num_moves", pgn.move_count(F.col("pgn")))


def flatten(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the `carry` passthrough columns, then the 20 stored columns. Missing text defaults to '' and ratings to 0."""
    text_cols = ("time_class", "time_control", "pgn", "fen")
    return (
        raw.transform(with_perspective)
        .transform(with_outcome)
        .transform(with_game_id)
        .transform(with_calendar)
        .transform(with_opening_code)
        .transform(with_move_count)
        .withColumns({name: _null_to_empty(F.col(name)) for name in text_cols})
        .select(*carry, *GAMES_SCHEMA.names)
    )


def _in_time_classes(time_classes: TimeClasses) -> Column:
    return F.array_contains(
        to_time_class_array(time_classes), F.col("time_class")
    ).eqNullSafe(True)


def _has_both_sides() -> Column:
    return F.col("white").isNotNull() & F.col("black").isNotNull()


def _has_end_time() -> Column:
    return F.col("end_time").between(*times.EPOCH_SECONDS_RANGE).eqNullSafe(True)


def _select_by_color(if_white: str, if_black: str) -> Column:
    return F.when(F.col("color") == "white", F.col(if_white)).otherwise(F.col(if_black))


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))
