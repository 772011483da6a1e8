"""Checks for stored facts that satisfy every constraint but are logically inconsistent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    zeroifnull,
)

from rollcall.functions.dates import month_start
from rollcall.functions.measures import sum_columns
from rollcall.functions.status import (
    ABSENT,
    EXCUSED,
    LATE,
    ON_TIME,
    has_status,
    is_present,
)
from rollcall.operators.joins import lookup_list
from rollcall.schemas import DEPARTMENTS, EMPLOYEES, Star
from rollcall.sources.tables import read_star
from rollcall.star.joins import department_name, join_dimensions, subtotals_by


def status_contradictions(star: Star) -> DataFrame:
    """Count facts whose status conflicts with their times or minutes, per department and month.

    Reports count by status but average the minutes, so these facts produce inconsistent metrics.
    """
    is_absence = has_status(ABSENT) | has_status(EXCUSED)
    has_clock_time = isnotnull("waktu_masuk") | isnotnull("waktu_keluar")
    has_late_minutes = zeroifnull("terlambat_menit") > 0
    checks = {
        "on_time_with_late_minutes": has_status(ON_TIME) & has_late_minutes,
        "late_without_minutes": has_status(LATE) & ~has_late_minutes,
        "present_without_times": is_present() & ~has_clock_time,
        "away_with_times": is_absence & has_clock_time,
        "unknown_status": ~is_present() & ~is_absence,
    }
    return (
        join_dimensions(star, dates=[month_start()], departments=[department_name()])
        .groupBy("departemen", "month_start")
        .agg(
            count("*").alias("facts"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
        )
    )


def department_agreement(star: Star) -> DataFrame:
    """Count employees and facts by the employee's department and the fact's department.

    The employee report uses the former and all other reports use the latter. When they differ,
    such as after a transfer is upserted, the same facts are attributed to different departments.
    """
    subtotals = subtotals_by(star.facts, [EMPLOYEES, DEPARTMENTS])
    departments = star.departments.withColumnRenamed("nama_departemen", "booked_to")
    return (
        lookup_list(subtotals, departments, "id_departemen")
        .join(star.employees, "id_karyawan")
        .groupBy("departemen", "booked_to")
        .agg(
            count_distinct("id_karyawan").alias("employees"),
            *sum_columns("total_absen"),
        )
        .withColumn("agrees", col("departemen") == col("booked_to"))
    )


def run_status_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts whose status conflicts with their clock times or late minutes."""
    return status_contradictions(read_star(spark, data_dir))


def run_department_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each fact's department matches its employee's department."""
    return department_agreement(read_star(spark, data_dir))
