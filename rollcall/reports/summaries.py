"""Attendance, lateness and overtime by month, day, employee and shift.

All facts are counted, including duplicates and unknown statuses. Groups without facts are omitted.
`subtotals_df` lets reports share one scan of the fact table; see `totals_by`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last

from rollcall.functions.dates import month_label, month_number
from rollcall.functions.measures import (
    attendance_rate,
    mean_lateness,
    mean_overtime,
    overtime_hours,
)
from rollcall.functions.status import ABSENT, LATE, ON_TIME, STATUSES
from rollcall.operators.numbering import add_row_numbers
from rollcall.schemas import DATES, DEPARTMENTS, EMPLOYEES, SHIFTS, Star
from rollcall.sources.tables import read_star
from rollcall.star.joins import department_name, totals_by

TOP_LATE_EMPLOYEES = 20


def monthly_summary(
    star: Star, subtotals_df: DataFrame | None = None, chronological: bool = False
) -> DataFrame:
    """Aggregate attendance by month and department.

    Within a year, months sort alphabetically (June before May) unless `chronological` is set.
    """
    group_cols = ["tahun", "bulan", department_name()]
    report_df = totals_by(star, [DATES, DEPARTMENTS], group_cols, subtotals_df).select(
        month_label("bulan", "tahun").alias("bulan_tahun"),
        "bulan",
        "tahun",
        "departemen",
        "total_absen",
        *STATUSES,
        mean_lateness(),
        mean_overtime(),
        attendance_rate(),
    )
    month_sort_cols = [month_number("bulan"), "bulan"] if chronological else ["bulan"]
    return add_row_numbers(report_df, "tahun", *month_sort_cols, "departemen")


def format_daily_report(totals_df: DataFrame) -> DataFrame:
    """Select the daily report columns from totals per day and department."""
    return totals_df.select(
        "tanggal",
        "hari",
        "departemen",
        "total_absen",
        ON_TIME,
        LATE,
        mean_lateness(),
        attendance_rate(),
    )


def daily_attendance(star: Star, subtotals_df: DataFrame | None = None) -> DataFrame:
    """Aggregate attendance by day and department, including weekends, in date order."""
    group_cols = ["tanggal", "hari", department_name()]
    totals_df = totals_by(star, [DATES, DEPARTMENTS], group_cols, subtotals_df)
    return add_row_numbers(
        format_daily_report(totals_df), "tanggal", "hari", "departemen"
    )


def employee_stats(star: Star, top: int = TOP_LATE_EMPLOYEES) -> DataFrame:
    """Return the `top` employees by total late minutes.

    Dimension rows with the same employee number, name, department and job title are grouped as one
    employee. `total_hari_kerja` counts facts, not distinct days.
    """
    group_cols = ["nip", "nama", "departemen", "jabatan"]
    sort_cols = [desc_nulls_last("total_terlambat_menit"), *group_cols]
    report_df = totals_by(star, [EMPLOYEES], group_cols).select(
        *group_cols,
        col("total_absen").alias("total_hari_kerja"),
        ON_TIME,
        LATE,
        ABSENT,
        col("late_minutes").alias("total_terlambat_menit"),
        mean_lateness(),
        overtime_hours(),
    )
    return add_row_numbers(report_df.orderBy(*sort_cols).limit(top), *sort_cols)


def shift_stats(star: Star, subtotals_df: DataFrame | None = None) -> DataFrame:
    """Aggregate attendance by shift code and description, in descending order of fact count."""
    group_cols = ["kode_shift", "deskripsi"]
    report_df = totals_by(star, [SHIFTS], group_cols, subtotals_df).select(
        *group_cols,
        "total_absen",
        ON_TIME,
        LATE,
        mean_lateness(),
        mean_overtime(),
        attendance_rate(),
    )
    return add_row_numbers(report_df, desc("total_absen"), *group_cols)


def run_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attendance, lateness and overtime for every month and department."""
    return monthly_summary(read_star(spark, data_dir))


def run_daily_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attendance and lateness for every day and department."""
    return daily_attendance(read_star(spark, data_dir))


def run_employee_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 20 employees by total late minutes."""
    return employee_stats(read_star(spark, data_dir))


def run_shift_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attendance, lateness and overtime for every shift."""
    return shift_stats(read_star(spark, data_dir))
