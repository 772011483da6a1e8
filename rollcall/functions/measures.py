"""Shared measure definitions for the reports.

Rows are first aggregated to additive totals, which can be re-aggregated across groups and batches.
Means and rates are derived from the totals last, so they are never averages of averages.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from rollcall.functions.columns import quoted
from rollcall.functions.ratios import basis_points, rounded_ratio
from rollcall.functions.status import LATE, ON_TIME, STATUSES, has_status

TOTAL_COLUMNS = [
    "total_absen",
    *STATUSES,
    "late_minutes",
    "late_values",
    "overtime_minutes",
    "overtime_values",
]


def total_aggregates() -> list[Column]:
    """Return aggregate expressions that compute `TOTAL_COLUMNS` from facts or raw records.

    Despite its name, `total_absen` counts every row regardless of status.
    """
    return [
        count("*").alias("total_absen"),
        *(count_if(has_status(status)).alias(status) for status in STATUSES),
        F.sum("terlambat_menit").alias("late_minutes"),
        count("terlambat_menit").alias("late_values"),
        F.sum("lembur_menit").alias("overtime_minutes"),
        count("lembur_menit").alias("overtime_values"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [expr(f"sum({name}) AS {name}") for name in map(quoted, names)]


def present_count() -> Column:
    return col(ON_TIME) + col(LATE)


def attendance_basis_points() -> Column:
    """Return the attendance rate in basis points. Excused leave also lowers the rate."""
    return basis_points(present_count(), "total_absen")


def attendance_rate() -> Column:
    return (attendance_basis_points() / 100).alias("persentase_hadir")


def mean_lateness() -> Column:
    """Return mean late minutes, including zeros (on time) and excluding nulls (absences)."""
    return rounded_ratio("late_minutes", "late_values").alias("rata_terlambat")


def mean_overtime() -> Column:
    return rounded_ratio("overtime_minutes", "overtime_values").alias("rata_lembur")


def overtime_hours() -> Column:
    return rounded_ratio("overtime_minutes", lit(60)).alias("total_lembur_jam")
