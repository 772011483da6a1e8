"""The four dimensions: cleaned source tables and observed dates, keyed 1 to n in source order.

Source tables are not deduplicated or filtered: an employee number registered twice keeps both rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, isnotnull, zeroifnull

from rollcall.functions.dates import calendar_attributes, parse_date
from rollcall.functions.text import clean_columns
from rollcall.operators.numbering import number_list, number_rows
from rollcall.schemas import (
    DATES,
    DEPARTMENTS,
    EMPLOYEE_ATTRIBUTES,
    EMPLOYEES,
    RAW_ATTENDANCE,
    RAW_DEPARTMENTS,
    RAW_EMPLOYEES,
    RAW_SHIFTS,
    SHIFTS,
    RawRecords,
    Table,
)
from rollcall.session import map_in_parallel
from rollcall.sources.scratch import materialize
from rollcall.sources.tables import read_raw


def clean_employees(raw_employees: DataFrame) -> DataFrame:
    """Clean the text columns and parse `join_date`, setting invalid dates to null."""
    cleaned = clean_columns(raw_employees, "nip", *EMPLOYEE_ATTRIBUTES)
    return cleaned.withColumn("join_date", parse_date("join_date"))


def clean_shifts(raw_shifts: DataFrame) -> DataFrame:
    """Clean the shift code and description, leaving the times unchanged."""
    return clean_columns(raw_shifts, "kode_shift", "deskripsi")


def clean_departments(raw_departments: DataFrame) -> DataFrame:
    return clean_columns(raw_departments, "nama_departemen", "lokasi")


def filter_valid_dates(attendance: DataFrame) -> DataFrame:
    """Parse `tanggal` as a date and keep only the rows where it is valid."""
    # Without the explode, Spark would inline the expression into the filter and parse dates twice.
    parsed_once = explode(array(parse_date("tanggal")))
    return attendance.withColumn("tanggal", parsed_once).filter(isnotnull("tanggal"))


def observed_dates(attendance: DataFrame) -> DataFrame:
    """Return each distinct valid date with its calendar attributes and its first `src_ord`."""
    # A valid date has only one string form, so group first and parse only the distinct strings.
    date_strings = attendance.groupBy("tanggal").agg(F.min("src_ord").alias("src_ord"))
    return filter_valid_dates(date_strings).withColumns(calendar_attributes("tanggal"))


_SOURCES = {
    EMPLOYEES: (RAW_EMPLOYEES, clean_employees),
    DATES: (RAW_ATTENDANCE, observed_dates),
    SHIFTS: (RAW_SHIFTS, clean_shifts),
    DEPARTMENTS: (RAW_DEPARTMENTS, clean_departments),
}


def dimension_members(raw: RawRecords, dimension: Table) -> DataFrame:
    """Extract a dimension's rows from the raw records, with `src_ord` but no surrogate key yet."""
    source, transform = _SOURCES[dimension]
    return transform(raw[source])


def assign_surrogate_keys(
    members: DataFrame, dimension: Table, after: int = 0
) -> DataFrame:
    """Assign keys from `after` + 1 in source order, and conform the rows to the declared schema."""
    assign_keys = number_rows if dimension is EMPLOYEES else number_list
    return dimension.conform(assign_keys(members, dimension.key, after=after))


def get_max_key(df: DataFrame, table: Table) -> int:
    """Return a table's highest surrogate key, after which new keys start, or 0 if it is empty."""
    return df.agg(zeroifnull(F.max(table.key))).first()[0]


def build_dimension(raw: RawRecords, dimension: Table) -> DataFrame:
    return assign_surrogate_keys(dimension_members(raw, dimension), dimension)


def build_dimensions(
    raw: RawRecords, dimensions: Sequence[Table]
) -> dict[Table, DataFrame]:
    """Build dimensions in parallel, for reuse across lookups.

    Employees and dates are materialized. Shifts and departments are small and cheaper to recompute.
    """

    def build(dimension: Table) -> DataFrame:
        df = build_dimension(raw, dimension)
        return df if dimension in (SHIFTS, DEPARTMENTS) else materialize(df)

    return map_in_parallel(raw.employees.sparkSession, build, dimensions)


def run_build_dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the employee dimension, with one row for every registration."""
    return build_dimension(read_raw(spark, data_dir), EMPLOYEES)


def run_build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the dates in the records, keyed by first appearance."""
    return build_dimension(read_raw(spark, data_dir), DATES)


def run_build_dim_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shift dimension from the raw shifts table."""
    return build_dimension(read_raw(spark, data_dir), SHIFTS)


def run_build_dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the department dimension from the raw departments table."""
    return build_dimension(read_raw(spark, data_dir), DEPARTMENTS)
