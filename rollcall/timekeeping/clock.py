"""Compare clock times with the shift schedule, including intervals that cross midnight."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from rollcall.functions.clock import (
    parse_clock_minutes,
    epoch_minutes,
    signed_offset_minutes,
    minutes_past,
    minutes_until,
    epoch_minutes_to_timestamp,
)
from rollcall.functions.status import STATUSES, is_present, status_flags
from rollcall.operators.joins import lookup_list
from rollcall.operators.ranking import earliest_per_key
from rollcall.schemas import CLOCK_COLUMNS, Star
from rollcall.sources.tables import read_raw, read_star
from rollcall.star.dimensions import clean_shifts, filter_valid_dates
from rollcall.star.joins import join_dimensions


def scheduled_minutes() -> list[Column]:
    """Return a shift's `start_minute` and `end_minute`, each null if its time is malformed."""
    return [
        parse_clock_minutes("jam_masuk").alias("start_minute"),
        parse_clock_minutes("jam_keluar").alias("end_minute"),
    ]


def shift_schedule(raw_shifts: DataFrame) -> DataFrame:
    """Return the start and end minutes from the first source row of each cleaned shift code."""
    shifts = clean_shifts(raw_shifts).select(
        "src_ord", "kode_shift", *scheduled_minutes()
    )
    return earliest_per_key(shifts, ["kode_shift"]).drop("src_ord")


def mask_absent_measures(attendance: DataFrame) -> DataFrame:
    """Drop invalid dates, add 0/1 status flags, and null the measures of employees not present."""
    masked = (
        when(col("present") == 1, col(name)).alias(name) for name in CLOCK_COLUMNS
    )
    return (
        filter_valid_dates(attendance)
        .withColumns({**status_flags(), "present": is_present().cast("int")})
        .select("src_ord", "nip", "tanggal", *STATUSES, "present", *masked)
    )


def clock_timestamps(attendance: DataFrame, raw_shifts: DataFrame) -> DataFrame:
    """Return scheduled and actual timestamps for records with a valid date and a known shift.

    Terminals report times without dates, so each resolves to the timestamp nearest its schedule.
    """
    start = epoch_minutes("tanggal", "start_minute")
    end = start + minutes_until("start_minute", "end_minute")
    epoch_minute_cols = {
        "shift_start": start,
        "shift_end": end,
        "clock_in": start
        + signed_offset_minutes(parse_clock_minutes("waktu_masuk"), "start_minute"),
        "clock_out": end
        + signed_offset_minutes(parse_clock_minutes("waktu_keluar"), "end_minute"),
    }
    return (
        lookup_list(
            filter_valid_dates(attendance), shift_schedule(raw_shifts), "kode_shift"
        )
        .withColumns(epoch_minute_cols)
        .select(
            "src_ord",
            *(
                epoch_minutes_to_timestamp(name).alias(name)
                for name in epoch_minute_cols
            ),
            (col("clock_out") - col("clock_in")).cast("int").alias("worked_minutes"),
        )
    )


def late_and_overtime_minutes(
    attendance: DataFrame, raw_shifts: DataFrame
) -> DataFrame:
    """Compute late and overtime minutes for every record; null if absent or not computable.

    There is no grace period, and arriving late doesn't reduce overtime.
    """
    return lookup_list(
        attendance, shift_schedule(raw_shifts), "kode_shift", "left"
    ).select(
        "src_ord",
        _minutes_late().alias("late_minutes"),
        _overtime_minutes().alias("overtime_minutes"),
    )


def minutes_audit(star: Star) -> DataFrame:
    """Reconcile stored minutes with those recomputed from clock times, by shift and measure."""

    def build_comparison(measure: str, stored_col: str, recomputed: Column) -> Column:
        return struct(
            lit(measure).alias("measure"),
            col(stored_col).alias("stored"),
            recomputed.alias("recomputed"),
        )

    comparisons = array(
        build_comparison("terlambat", "terlambat_menit", _minutes_late()),
        build_comparison("lembur", "lembur_menit", _overtime_minutes()),
    )
    stored = col("stored")
    recomputed = col("recomputed")
    return (
        join_dimensions(star, shifts=scheduled_minutes())
        .select("id_shift", inline(comparisons))
        .filter(stored.isNotNull() & recomputed.isNotNull())
        .groupBy("id_shift", "measure")
        .agg(
            count("*").alias("compared"),
            count_if(stored < recomputed).alias("understated"),
            count_if(stored > recomputed).alias("overstated"),
            F.sum(stored).alias("stored_minutes"),
            F.sum(recomputed).alias("recomputed_minutes"),
        )
    )


def _minutes_late() -> Column:
    return minutes_past(
        when(is_present(), parse_clock_minutes("waktu_masuk")), "start_minute"
    )


def _overtime_minutes() -> Column:
    return minutes_past(
        when(is_present(), parse_clock_minutes("waktu_keluar")), "end_minute"
    )


def run_mask_absent_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each record's status and null the measures of employees who were not present."""
    return mask_absent_measures(read_raw(spark, data_dir).attendance)


def run_clock_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's date and clock times to timestamps and minutes worked."""
    raw = read_raw(spark, data_dir)
    return clock_timestamps(raw.attendance, raw.shifts)


def run_late_and_overtime_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's late and overtime minutes from its clock times."""
    raw = read_raw(spark, data_dir)
    return late_and_overtime_minutes(raw.attendance, raw.shifts)


def run_minutes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shifts whose terminals under- or overstate lateness and overtime."""
    return minutes_audit(read_star(spark, data_dir))
