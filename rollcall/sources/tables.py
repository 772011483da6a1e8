"""Readers for an input folder, which holds each table as a file or folder `<name>.<format>`.

Every table is read with its declared schema; nothing is inferred.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.frames import create_small_df
from rollcall.schemas import (
    DATES,
    DEPARTMENTS,
    EMPLOYEES,
    FACTS,
    RAW_ATTENDANCE,
    RAW_DEPARTMENTS,
    RAW_EMPLOYEES,
    RAW_SHIFTS,
    SHIFTS,
    Field,
    RawRecords,
    Star,
    Table,
)
from rollcall.sources.files import FORMAT_OPTIONS, Folder
from rollcall.sources.store import TableStore

# Table names in an input folder for the warehouse extract and for its staged replacement.
EXTRACT_NAMES = {
    EMPLOYEES: "wh_karyawan",
    DATES: "wh_waktu",
    SHIFTS: "wh_shift",
    DEPARTMENTS: "wh_departemen",
    FACTS: "wh_absensi",
}
STAGED_NAMES = {**EXTRACT_NAMES, EMPLOYEES: "stage_karyawan", FACTS: "stage_absensi"}


def detect_format(spark: SparkSession, folder: str, name: str) -> str:
    """Detect a table's file format, defaulting to Parquet if the table doesn't exist yet."""
    directory = Folder(spark, folder)
    return next(
        (fmt for fmt in FORMAT_OPTIONS if directory.exists(f"{name}.{fmt}")), "parquet"
    )


def read_table(
    spark: SparkSession, folder: str, table: Table, name: str = ""
) -> DataFrame:
    """Read the table stored under `name` (default: `table.name`) with its declared schema."""
    name = name or table.name
    file_format = detect_format(spark, folder, name)
    reader = spark.read.format(file_format).options(**FORMAT_OPTIONS[file_format])
    return reader.schema(table.ddl).load(f"{folder}/{name}.{file_format}")


def read_raw(spark: SparkSession, folder: str) -> RawRecords:
    return RawRecords(lambda table: read_table(spark, folder, table))


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read the warehouse published to `folder`, falling back to the extract stored there."""
    snapshot = TableStore(spark, folder).current()
    if snapshot.version:
        return snapshot.star()
    return Star(lambda table: read_table(spark, folder, table, EXTRACT_NAMES[table]))


def read_staged(spark: SparkSession, folder: str) -> Star:
    return Star(lambda table: read_table(spark, folder, table, STAGED_NAMES[table]))


def raw_from_lists(
    spark: SparkSession,
    employees: Iterable[Mapping],
    shifts: Iterable[Mapping],
    departments: Iterable[Mapping],
    attendance: Iterable[Mapping],
) -> RawRecords:
    """Build raw tables from small lists of dicts. Order sets `src_ord`; missing keys are null."""

    def to_df(table: Table, records: Iterable[Mapping]) -> DataFrame:
        rows = (
            (
                position,
                *(
                    _coerce_to_field_type(record.get(f.name), f)
                    for f in table.fields[1:]
                ),
            )
            for position, record in enumerate(records, start=1)
        )
        return create_small_df(spark, rows, table.ddl)

    inputs = {
        RAW_EMPLOYEES: employees,
        RAW_SHIFTS: shifts,
        RAW_DEPARTMENTS: departments,
        RAW_ATTENDANCE: attendance,
    }
    return RawRecords(
        {table: to_df(table, records) for table, records in inputs.items()}
    )


def _coerce_to_field_type(value: object, field: Field) -> object:
    return str(value) if field.type == "string" and value is not None else value
