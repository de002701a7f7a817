"""Date and time expressions over Unix epoch seconds, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND

# From the first second of year 1 to the last second of year 9999.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

# Weekday names, indexed 0 to 6.
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def epoch_to_hour(seconds: Column) -> Column:
    """Convert epoch seconds to the hour of day, 0 to 23."""
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast(
        "tinyint"
    )


def epoch_to_weekday(seconds: Column) -> Column:
    """Convert epoch seconds to the weekday, 0 for Monday to 6 for Sunday."""
    return F.weekday(epoch_to_date(seconds)).cast("tinyint")


def day_name(weekday: Column) -> Column:
    """Return the abbreviated name for a weekday number from `epoch_to_weekday`."""
    return F.get(F.lit(list(DAY_NAMES)), weekday.cast("int"))


def month_number(year: Column, month: Column) -> Column:
    """Return the number of months since January 1970, so that consecutive months differ by one."""
    return (year.cast("bigint") - 1970) * 12 + month - 1


def epoch_to_month_number(seconds: Column) -> Column:
    """Convert epoch seconds to a `month_number`."""
    date = epoch_to_date(seconds)
    return month_number(F.year(date), F.month(date))


def month_label(months_since_epoch: Column) -> Column:
    """Format a `month_number` as YYYY-MM."""
    return format_year_month(
        F.add_months(F.date_from_unix_date(F.lit(0)), months_since_epoch.cast("int"))
    )


def epoch_to_month_label(seconds: Column) -> Column:
    """Format epoch seconds as YYYY-MM."""
    return format_year_month(epoch_to_date(seconds))


def format_iso_utc(seconds: Column) -> Column:
    """Format epoch seconds as YYYY-MM-DDTHH:MM:SS+00:00."""
    timestamp = F.timestamp_add(
        "SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.concat(
        F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("+00:00")
    )


def to_local_seconds(seconds: Column, time_zone: Column) -> Column:
    """Shift `seconds` by the UTC offset in effect in `time_zone`, so that the other functions return local fields."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), time_zone))


def format_year_month(date: Column) -> Column:
    """Format a date as YYYY-MM."""
    return F.substring(date.cast("string"), 1, 7)
