"""Time-of-day helpers. Times are stored as HH:mm strings and computed as minutes since midnight."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    substring,
    unix_date,
    when,
)

from rollcall.functions.columns import ColumnOrName, as_column

MINUTES_PER_DAY = 24 * 60
_HALF_DAY = MINUTES_PER_DAY // 2
_CLOCK_TIME = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]\z"


def is_clock_time(text: ColumnOrName) -> Column:
    """Check whether `text` is exactly HH:mm, from 00:00 to 23:59. Null input returns null."""
    return as_column(text).rlike(_CLOCK_TIME)


def parse_clock_minutes(text: ColumnOrName) -> Column:
    """Parse HH:mm into minutes since midnight, returning null for invalid input."""
    hours = substring(text, 1, 2)
    minutes = substring(text, 4, 2)
    return when(
        is_clock_time(text), hours.try_cast("int") * 60 + minutes.try_cast("int")
    )


def format_clock_time(minutes: ColumnOrName) -> Column:
    """Format a signed minute offset from midnight as HH:mm, wrapping at 24 hours."""
    minute_of_day = pmod(minutes, lit(MINUTES_PER_DAY))
    parts = floor(minute_of_day / 60), minute_of_day % 60
    hour_str, minute_str = (lpad(part.cast("string"), 2, "0") for part in parts)
    return concat(hour_str, lit(":"), minute_str)


def minutes_until(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the minutes from `start` to the next occurrence of `end` (0 to 1439)."""
    return pmod(as_column(end) - as_column(start), lit(MINUTES_PER_DAY))


def signed_offset_minutes(actual: ColumnOrName, scheduled: ColumnOrName) -> Column:
    """Return signed minutes from `scheduled` to the nearest occurrence of `actual` (-720 to 719).

    Clock times have no date, so 00:30 against a scheduled 21:00 is treated as the next morning.
    """
    shifted = as_column(actual) - as_column(scheduled) + _HALF_DAY
    return pmod(shifted, lit(MINUTES_PER_DAY)) - _HALF_DAY


def minutes_past(actual: ColumnOrName, scheduled: ColumnOrName) -> Column:
    """Return how many minutes `actual` is after `scheduled`: 0 if early, null if either is null."""
    forward_offset = minutes_until(scheduled, actual)
    return forward_offset * (forward_offset < _HALF_DAY).cast("int")


def epoch_minutes(day: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Convert a date and minute offset to minutes since the Unix epoch, assuming 24-hour days."""
    return unix_date(day).cast("bigint") * MINUTES_PER_DAY + as_column(minutes)


def epoch_minutes_to_timestamp(minutes_since_epoch: ColumnOrName) -> Column:
    """Convert an `epoch_minutes` value to a timestamp without time zone."""
    epoch = expr("timestamp_ntz '1970-01-01 00:00:00'")
    minute = expr("interval 1 minute")
    return epoch + minute * as_column(minutes_since_epoch)
