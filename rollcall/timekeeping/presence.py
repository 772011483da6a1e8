"""Presence metrics: rest periods between shifts and hourly headcount per site."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lag,
    lit,
    max_by,
    sequence,
    when,
)

from rollcall.functions.clock import (
    parse_clock_minutes,
    epoch_minutes,
    signed_offset_minutes,
    minutes_until,
    epoch_minutes_to_timestamp,
)
from rollcall.functions.status import is_present
from rollcall.operators.intervals import non_overlapping_start
from rollcall.schemas import Star
from rollcall.sources.tables import read_star
from rollcall.star.joins import join_dimensions
from rollcall.timekeeping.clock import scheduled_minutes

REQUIRED_REST_MINUTES = 11 * 60


def short_rest_periods(
    star: Star, required_minutes: int = REQUIRED_REST_MINUTES
) -> DataFrame:
    """Find shifts with insufficient rest since the employee's last shift on an earlier day.

    A shift spans its scheduled hours plus overtime. The rest period is negative if shifts overlap.
    """
    duration = minutes_until("start_minute", "end_minute")
    end = col("start") + duration + greatest("lembur_menit", lit(0))
    # Among facts with the same start, only the first and last can be adjacent to another day.
    # Keeping just those bounds each window partition by the date range, even for a skewed key
    # such as a badge shared by thousands.
    shift_starts = (
        join_dimensions(star, dates=["tanggal"], shifts=scheduled_minutes())
        .filter(is_present() & duration.isNotNull())
        .withColumn("start", epoch_minutes("tanggal", "start_minute"))
        .groupBy("id_karyawan", "tanggal", "start")
        .agg(
            F.min("id_absensi").alias("first_fact"),
            F.max("id_absensi").alias("last_fact"),
            max_by(end, "id_absensi").alias("end"),
        )
    )
    employee_window = Window.partitionBy("id_karyawan").orderBy("start")
    return (
        shift_starts.select(
            col("first_fact").alias("id_absensi"),
            "id_karyawan",
            "tanggal",
            lag("last_fact").over(employee_window).alias("previous_id_absensi"),
            (col("start") - lag("end").over(employee_window)).alias("rest_minutes"),
            (lag("tanggal").over(employee_window) != col("tanggal")).alias("new_day"),
        )
        .filter(col("new_day") & (col("rest_minutes") < required_minutes))
        .drop("new_day")
    )


def hourly_headcount(star: Star) -> DataFrame:
    """Count presence intervals (`stays`) and distinct employees per site at the top of each hour.

    An interval is half-open: from clock-in, resolved to the timestamp nearest the shift start, to
    the next occurrence of the clock-out time. Hours with no intervals are omitted.
    """
    arrival = epoch_minutes("tanggal", "start_minute") + signed_offset_minutes(
        "in_minute", "start_minute"
    )
    departure = arrival + minutes_until("in_minute", "out_minute")
    intervals = (
        join_dimensions(
            star, dates=["tanggal"], shifts=scheduled_minutes(), departments=["lokasi"]
        )
        .filter(is_present())
        .withColumn("in_minute", parse_clock_minutes("waktu_masuk"))
        .withColumn("out_minute", parse_clock_minutes("waktu_keluar"))
        .groupBy(
            "lokasi",
            "id_karyawan",
            ceil(arrival / 60).alias("first_hour"),
            ceil(departure / 60).alias("end_hour"),
        )
        .count()
    )
    counted_from = non_overlapping_start(
        ["lokasi", "id_karyawan"], "first_hour", "end_hour"
    )
    distinct_employees = when(col("hour") >= col("counted_from"), col("employees"))
    # Aggregate first so that only distinct intervals are exploded into hours.
    return (
        intervals.withColumn("counted_from", counted_from)
        .filter(col("first_hour") < col("end_hour"))
        .groupBy("lokasi", "first_hour", "counted_from", "end_hour")
        .agg(F.sum("count").alias("stays"), count("*").alias("employees"))
        .withColumn("hour", explode(sequence("first_hour", col("end_hour") - 1)))
        .groupBy(
            "lokasi", epoch_minutes_to_timestamp(col("hour") * 60).alias("at_hour")
        )
        .agg(
            F.sum("stays").alias("stays"), F.sum(distinct_employees).alias("employees")
        )
    )


def run_short_rest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shifts that followed less than eleven hours of rest."""
    return short_rest_periods(read_star(spark, data_dir))


def run_hourly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the employees at each site at the top of each hour."""
    return hourly_headcount(read_star(spark, data_dir))
