"""Data quality checks that report issues in raw records without dropping any rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    char_length,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rollcall.functions.clock import is_clock_time
from rollcall.functions.text import WHITE_SPACE
from rollcall.operators.frames import union_all
from rollcall.quality.constraints import column_findings
from rollcall.schemas import DAY_COLUMNS, RAW_TABLES, RawRecords, Table
from rollcall.sources.tables import read_raw
from rollcall.star.dimensions import filter_valid_dates
from rollcall.timekeeping.clock import shift_schedule


def raw_profile(raw: RawRecords) -> DataFrame:
    """Profile the string columns of the four raw tables, scanning each table once."""

    def profile_column(column: str) -> Column:
        trimmed = btrim(column, lit(WHITE_SPACE))
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("checked_rows"),
            count_if(isnull(column)).alias("null_rows"),
            count_if(trimmed == "").alias("blank_rows"),
            count_if(trimmed != col(column)).alias("padded_rows"),
            F.max(char_length(trimmed)).alias("max_length"),
        )

    def profile_table(table: Table) -> DataFrame:
        metrics = [
            profile_column(field.name)
            for field in table.fields
            if field.type == "string"
        ]
        return column_findings(raw[table], table.name, metrics)

    return union_all(map(profile_table, RAW_TABLES))


def check_time_entries(attendance: DataFrame, raw_shifts: DataFrame) -> DataFrame:
    """Count records with a malformed time or a clock-out before the clock-in, per known shift.

    The latter is expected on overnight shifts, so `unexcused` excludes those records.
    """
    both_valid = is_clock_time("waktu_masuk") & is_clock_time("waktu_keluar")
    # Valid clock times are zero-padded, so they can be compared as strings.
    is_reversed = both_valid & (col("waktu_keluar") < col("waktu_masuk"))
    counts = attendance.groupBy("kode_shift").agg(
        count("*").alias("records"),
        count_if(~both_valid).alias("malformed"),
        count_if(is_reversed).alias("out_before_in"),
    )
    is_overnight = coalesce(col("end_minute") < col("start_minute"), lit(False))
    return counts.join(shift_schedule(raw_shifts), "kode_shift").select(
        "kode_shift",
        is_overnight.alias("overnight"),
        "records",
        "malformed",
        "out_before_in",
        when(is_overnight, 0).otherwise(col("out_before_in")).alias("unexcused"),
    )


def repeated_attendance_days(attendance: DataFrame) -> DataFrame:
    """Find employee days with multiple records: duplicates if `versions` is 1, else conflicts."""
    versions = (
        filter_valid_dates(attendance)
        .filter(isnotnull("nip"))
        .groupBy("nip", "tanggal", *DAY_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("src_ord").alias("first_copy"),
            F.max("src_ord").alias("last_copy"),
        )
    )
    return (
        versions.groupBy("nip", "tanggal")
        .agg(
            F.sum("copies").alias("records"),
            count("*").alias("versions"),
            F.min("first_copy").alias("first_src_ord"),
            F.max("last_copy").alias("last_src_ord"),
        )
        .filter(col("records") > 1)
    )


def run_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and whitespace-padded strings in the raw data before transformation."""
    return raw_profile(read_raw(spark, data_dir))


def run_check_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed and reversed clock times for each shift."""
    raw = read_raw(spark, data_dir)
    return check_time_entries(raw.attendance, raw.shifts)


def run_repeated_attendance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of the expected grain of one record per employee and date."""
    return repeated_attendance_days(read_raw(spark, data_dir).attendance)
