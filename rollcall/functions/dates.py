"""Strict date parsing and calendar arithmetic. Workdays are Monday to Friday, with no holidays."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    date_from_unix_date,
    datediff,
    element_at,
    floor,
    get,
    greatest,
    least,
    lit,
    month,
    nullifzero,
    pmod,
    quarter,
    sequence,
    split,
    transform,
    trunc,
    try_to_date,
    unix_date,
    weekday,
    when,
)

from rollcall.functions.columns import ColumnOrName, as_column

# The date dimension stores English day and month names regardless of locale.
WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTHS = "January February March April May June July August September October November December".split()

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse `text` as strict yyyy-MM-dd, or with `pattern` if given. Invalid dates become null."""
    text = as_column(text).cast("string")
    if pattern:
        return try_to_date(text, pattern)
    # A cast alone would also accept "2025", "2025-3-1" and padded text.
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def date_literal(day: date | None) -> Column:
    """Build a date literal, bypassing the zone-dependent hybrid Julian calendar `lit` would use."""
    return lit(day and day.isoformat()).cast("date")


def iso_text(day: ColumnOrName) -> Column:
    return as_column(day).cast("string")


def _string_array(names: list[str]) -> Column:
    return split(lit(" ".join(names)), " ")


def weekday_name(day: ColumnOrName) -> Column:
    return get(_string_array(WEEKDAYS), weekday(day))


def weekday_number(name: ColumnOrName) -> Column:
    """Return 1 for "Monday" through 7 for "Sunday", or null for any other value."""
    return nullifzero(array_position(_string_array(WEEKDAYS), as_column(name))).cast(
        "int"
    )


def month_name(day: ColumnOrName) -> Column:
    return element_at(_string_array(MONTHS), month(day))


def month_number(name: ColumnOrName) -> Column:
    """Return 1 for "January" through 12 for "December", or null for any other value."""
    return nullifzero(array_position(_string_array(MONTHS), as_column(name))).cast(
        "int"
    )


def month_label(name: ColumnOrName, year: ColumnOrName) -> Column:
    """Format a month for display, such as "March 2025"."""
    return concat(name, lit(" "), as_column(year).cast("string"))


def month_start(day: ColumnOrName = "tanggal") -> Column:
    return trunc(day, "month").alias("month_start")


def is_workday(day: ColumnOrName) -> Column:
    return weekday(day) < 5


def calendar_attributes(day: ColumnOrName) -> dict[str, Column]:
    """Return the date dimension's attribute expressions, keyed by column name."""
    return {
        "hari": weekday_name(day),
        "bulan": month_name(day),
        "tahun": F.year(day),
        "kuartal": quarter(day),
        "hari_kerja": is_workday(day),
    }


def date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of dates from `start` to `end` inclusive, or null if `end` < `start`."""
    start, end = as_column(start), as_column(end)
    epoch_days = sequence(unix_date(start), unix_date(end))
    return when(start <= end, transform(epoch_days, lambda n: date_from_unix_date(n)))


def count_workdays(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count workdays from `start` to `end` inclusive, without generating the date range."""
    start_weekday = weekday(start)
    since_monday = datediff(end, start) + 1 + start_weekday
    workdays = floor(since_monday / 7) * 5 + least(pmod(since_monday, lit(7)), lit(5))
    return greatest(workdays - least(start_weekday, lit(5)), lit(0))
