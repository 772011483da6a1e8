"""Date spines, workday rosters and attendance coverage against expected workdays."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    last_day,
    lead,
    least,
    lit,
    months_between,
    sequence,
    when,
    zeroifnull,
)

from rollcall.functions.columns import bit_mask
from rollcall.functions.dates import (
    calendar_attributes,
    count_workdays,
    date_range,
    is_workday,
    iso_text,
    month_start,
    weekday_name,
)
from rollcall.functions.ratios import percentage
from rollcall.functions.status import is_present
from rollcall.schemas import Star
from rollcall.sources.tables import read_raw, read_star
from rollcall.star.dimensions import clean_employees, filter_valid_dates
from rollcall.star.joins import join_dimensions

ROSTER_END = date(2025, 3, 31)
ROSTER_DAYS_BACK = 30


def calendar_spine(attendance: DataFrame) -> DataFrame:
    """Build a date spine from the first to the last valid date, with zero-filled record counts."""
    counts = filter_valid_dates(attendance.groupBy("tanggal").count()).toDF(
        "recorded_day", "count"
    )
    # With one row per recorded day, this unpartitioned window is bounded by the date range.
    gap_end = date_sub(lead("recorded_day").over(Window.orderBy("recorded_day")), 1)
    record_count = when(col("tanggal") == col("recorded_day"), col("count")).otherwise(
        0
    )
    return (
        counts.withColumn("until", coalesce(gap_end, "recorded_day"))
        .withColumn("tanggal", explode(date_range("recorded_day", "until")))
        .select(
            "tanggal",
            iso_text("tanggal").alias("iso_text"),
            *(
                value.alias(name)
                for name, value in calendar_attributes("tanggal").items()
            ),
            record_count.alias("records"),
        )
    )


def workday_roster(raw_employees: DataFrame, start: date, end: date) -> DataFrame:
    """Return one row per employee record and workday in [`start`, `end`], ignoring hire dates."""
    days = (start + timedelta(offset) for offset in range((end - start).days + 1))
    date_array = lit([day.isoformat() for day in days]).cast("array<date>")
    return (
        clean_employees(raw_employees)
        .select("src_ord", "nip", "departemen", explode(date_array).alias("tanggal"))
        .filter(is_workday("tanggal"))
        .withColumn("hari", weekday_name("tanggal"))
    )


def missing_attendance(star: Star) -> DataFrame:
    """Find workdays with no fact row between each employee's first and last recorded dates.

    Only the gaps between recorded days are exploded, never the whole roster.
    """
    next_seen = lead("last_seen").over(
        Window.partitionBy("id_karyawan").orderBy("last_seen")
    )
    gap_dates = date_range(date_add("last_seen", 1), date_sub("next_seen", 1))
    return (
        join_dimensions(star, dates=["tanggal"])
        .select("id_karyawan", col("tanggal").alias("last_seen"))
        .distinct()
        .withColumn("next_seen", next_seen)
        .filter(datediff("next_seen", "last_seen") > 1)
        .withColumn("tanggal", explode(gap_dates))
        .filter(is_workday("tanggal"))
        .join(star.employees, "id_karyawan")
        .select("id_karyawan", "tanggal", "nip", "departemen", "last_seen")
    )


def roster_coverage(star: Star) -> DataFrame:
    """Count expected, recorded and present employee workdays by department and month.

    Employees are expected from their first recorded date to their last. Unlike the attendance
    rate in the reports, this rate decreases when records are missing.
    """
    return (
        _expected_months(_recorded_months(star))
        .join(star.employees, "id_karyawan")
        .groupBy("departemen", "month_start")
        .agg(
            count("*").alias("employees"),
            F.sum("expected_days").alias("expected_days"),
            F.sum("recorded_days").alias("recorded_days"),
            F.sum("present_days").alias("present_days"),
        )
        .withColumn("present_pct", percentage("present_days", "expected_days"))
    )


def _recorded_months(star: Star) -> DataFrame:
    """Aggregate facts by employee and month, using a bitmap to count distinct days in one pass."""
    day_bit = bit_mask(F.day("tanggal"))
    workday_bit = when(is_workday("tanggal"), day_bit).otherwise(0).alias("workday_bit")
    present_bit = when(is_present(), col("workday_bit")).otherwise(0)
    return (
        join_dimensions(star, dates=["tanggal", month_start(), workday_bit])
        .groupBy("id_karyawan", "month_start")
        .agg(
            F.min("tanggal").alias("first_fact"),
            F.max("tanggal").alias("last_fact"),
            bit_count(bit_or("workday_bit")).alias("recorded_days"),
            bit_count(bit_or(present_bit)).alias("present_days"),
        )
    )


def _expected_months(recorded_months: DataFrame) -> DataFrame:
    """Fill in missing months in each employee's date range and add expected workdays per month."""
    employee_window = Window.partitionBy("id_karyawan")
    next_month = lead("month_start").over(employee_window.orderBy("month_start"))
    gap_months = zeroifnull(months_between(next_month, "month_start").cast("int") - 1)
    expected_days = count_workdays(
        greatest("month_start", "span_start"),
        least(last_day("month_start"), "span_end"),
    )

    def zero_if_gap_month(col_name: str) -> Column:
        return when(col("ahead") == 0, col(col_name)).otherwise(0).alias(col_name)

    return (
        recorded_months.withColumns(
            {
                "span_start": F.min("first_fact").over(employee_window),
                "span_end": F.max("last_fact").over(employee_window),
                "silent_months": gap_months,
            }
        )
        .withColumn("ahead", explode(sequence(lit(0), "silent_months")))
        .withColumn("month_start", add_months("month_start", "ahead"))
        .select(
            "id_karyawan",
            "month_start",
            expected_days.alias("expected_days"),
            zero_if_gap_month("recorded_days"),
            zero_if_gap_month("present_days"),
        )
        .filter(col("expected_days") > 0)
    )


def run_calendar_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine from the raw records to expose days with no data."""
    return calendar_spine(read_raw(spark, data_dir).attendance)


def run_workday_roster(
    spark: SparkSession,
    data_dir: str,
    end: date = ROSTER_END,
    days_back: int = ROSTER_DAYS_BACK,
) -> DataFrame:
    """List the employees expected on each workday of the period ending on `end`."""
    return workday_roster(
        read_raw(spark, data_dir).employees, end - timedelta(days_back), end
    )


def run_missing_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workdays for which an active employee has no fact row."""
    return missing_attendance(read_star(spark, data_dir))


def run_roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure attendance against expected workdays, by department and month."""
    return roster_coverage(read_star(spark, data_dir))
