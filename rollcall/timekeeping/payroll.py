"""Payroll metrics. Each day is paid once, so only the latest fact per employee and day is used."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    isnull,
    weekday,
    when,
    year,
)

from rollcall.functions.dates import month_start
from rollcall.functions.measures import overtime_hours
from rollcall.functions.status import STATUSES, has_status, is_present
from rollcall.schemas import Star
from rollcall.sources.store import publish_table
from rollcall.sources.tables import read_star
from rollcall.star.joins import employee_days


def monthly_timesheet(star: Star) -> DataFrame:
    """Count days by status and sum lateness and overtime on days worked, by employee and month."""
    # Encode the status as an integer so the per-day aggregation remains a hash aggregate.
    status_code = coalesce(
        *(when(has_status(s), code) for code, s in enumerate(STATUSES))
    )
    daily_facts = employee_days(
        star,
        status_code.alias("status_code"),
        _if_present("terlambat_menit"),
        _if_present("lembur_menit"),
    )
    monthly_totals = daily_facts.groupBy("id_karyawan", month_start()).agg(
        count("*").alias("recorded_days"),
        *(
            count_if(col("status_code") == code).alias(s)
            for code, s in enumerate(STATUSES)
        ),
        count_if(isnull("status_code")).alias("other_days"),
        F.sum("terlambat_menit").alias("total_terlambat_menit"),
        F.sum("lembur_menit").alias("overtime_minutes"),
    )
    return monthly_totals.join(star.employees, "id_karyawan").select(
        "id_karyawan",
        "month_start",
        "nip",
        "recorded_days",
        *STATUSES,
        "other_days",
        "total_terlambat_menit",
        overtime_hours(),
    )


def weekly_overtime(star: Star) -> DataFrame:
    """Return each employee's weeks with overtime, including a running total per ISO year."""
    week_start = date_sub("tanggal", weekday("tanggal")).alias("week_start")
    ytd_window = Window.partitionBy("id_karyawan", "iso_year").orderBy("week_start")
    return (
        employee_days(star, _if_present("lembur_menit"))
        .filter(col("lembur_menit") > 0)
        .select("id_karyawan", week_start, "lembur_menit")
        .groupBy(
            "id_karyawan",
            "week_start",
            year(date_add("week_start", 3)).alias("iso_year"),
        )
        .agg(
            count("*").alias("overtime_days"),
            F.sum("lembur_menit").alias("overtime_minutes"),
        )
        .withColumn("year_to_date_minutes", F.sum("overtime_minutes").over(ytd_window))
    )


def _if_present(col_name: str) -> Column:
    return when(is_present(), col(col_name)).alias(col_name)


def run_monthly_timesheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the payroll timesheets, partitioned by month."""
    timesheets = monthly_timesheet(read_star(spark, data_dir))
    return publish_table(timesheets, output_dir, "timesheets", month=col("month_start"))


def run_weekly_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and year-to-date overtime for each employee."""
    return weekly_overtime(read_star(spark, data_dir))
