"""Numeric binning and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to_multiple(value: Column, width: int) -> Column:
    """Round `value` down to a multiple of `width`, so -1 falls in the bin -width."""
    return (F.floor(value / width) * width).try_cast("int")


def round_half_even(value: Column, places: int) -> Column:
    """Round a double by its exact binary value, with ties to even, matching Python's `round`.

    Spark rounds the shortest decimal representation, so it treats 1/80 as a tie even though the double is
    slightly above 0.0125. This splits the value into high and low parts that can be scaled without rounding
    error, to determine which side of the midpoint it is on. Exact for up to 7 decimal places.
    """
    scale = 10**places
    high_part = value.cast("float").cast("double")
    scaled_floor = F.floor(value * scale)
    midpoint_diff = (high_part * scale - (scaled_floor + 0.5)) + (
        value - high_part
    ) * scale
    should_round_up = (midpoint_diff > 0) | (
        (midpoint_diff == 0) & (scaled_floor % 2 != 0)
    )
    return (scaled_floor + should_round_up.cast("int")) / scale
