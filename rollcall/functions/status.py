"""Attendance statuses. Matching is case-insensitive but sensitive to whitespace and accents."""

from pyspark.sql import Column
from pyspark.sql.functions import lower

from rollcall.functions.columns import ColumnOrName

# The four known statuses in lower case, also used as report column names.
ON_TIME = "hadir"
LATE = "terlambat"
ABSENT = "absen"
EXCUSED = "izin"
STATUSES = [ON_TIME, LATE, ABSENT, EXCUSED]


def has_status(status: str, status_col: ColumnOrName = "status_absen") -> Column:
    """Check whether a row has the given status. Never returns null."""
    return lower(status_col).eqNullSafe(status)


def is_present(status_col: ColumnOrName = "status_absen") -> Column:
    """Check whether the employee was present, either on time or late. Never returns null."""
    return has_status(ON_TIME, status_col) | has_status(LATE, status_col)


def status_flags(status_col: ColumnOrName = "status_absen") -> dict[str, Column]:
    """Return 0/1 indicator columns keyed by status. A null or unknown status gives all zeros."""
    return {status: has_status(status, status_col).cast("int") for status in STATUSES}
