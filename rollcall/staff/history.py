"""Employee history (SCD Type 2), derived from repeated registrations of an employee number."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnotnull, isnull, lag, lead, row_number, struct

from rollcall.functions.text import has_value
from rollcall.operators.joins import join_as_of
from rollcall.operators.ranking import latest_per_key
from rollcall.schemas import EMPLOYEE_ATTRIBUTES
from rollcall.sources.store import publish_table
from rollcall.sources.tables import read_raw
from rollcall.star.dimensions import clean_employees, filter_valid_dates


def valid_registrations(raw_employees: DataFrame) -> DataFrame:
    """Return the cleaned registrations that have both an employee number and a valid join date."""
    return clean_employees(raw_employees).filter(
        has_value("nip") & isnotnull("join_date")
    )


def employee_history(raw_employees: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions per employee number, each valid over [`valid_from`, `valid_to`).

    Only each day's latest registration is kept, and it starts a version only if attributes changed.
    """
    window = Window.partitionBy("nip").orderBy("join_date")
    attributes = struct(*EMPLOYEE_ATTRIBUTES)
    return (
        latest_per_key(valid_registrations(raw_employees), ["nip", "join_date"])
        .withColumn("changed", ~attributes.eqNullSafe(lag(attributes).over(window)))
        .filter("changed")
        .select(
            "nip",
            row_number().over(window).cast("bigint").alias("version_no"),
            *EMPLOYEE_ATTRIBUTES,
            col("join_date").alias("valid_from"),
            lead("join_date").over(window).alias("valid_to"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def attendance_as_of_registration(
    attendance: DataFrame, raw_employees: DataFrame
) -> DataFrame:
    """Return one row per record with a valid date, with its registration as of then, if any."""
    registrations = clean_employees(raw_employees).select(
        "nip",
        "join_date",
        col("src_ord").alias("employee_src_ord"),
        "departemen",
        "jabatan",
    )
    return join_as_of(
        filter_valid_dates(attendance).select("src_ord", "nip", "tanggal"),
        latest_per_key(registrations, ["nip", "join_date"], "employee_src_ord"),
        on="nip",
        at="tanggal",
        since="join_date",
    )


def run_employee_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the versions of every employee number, preserving history across transfers."""
    history = employee_history(read_raw(spark, data_dir).employees)
    return publish_table(history, output_dir, "employee_history")


def run_attendance_as_of_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each record to the department and job its employee had on that day."""
    raw = read_raw(spark, data_dir)
    return attendance_as_of_registration(raw.attendance, raw.employees)
