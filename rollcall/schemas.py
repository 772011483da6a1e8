"""Table schemas: the single source of truth for column types, keys, nullability and widths.

Table and column names are Indonesian, as in the time clock terminals and the warehouse. The README
has a glossary.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A column definition. `width` is the maximum string length in Unicode code points."""

    name: str
    type: str = "string"
    required: bool = False
    width: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition with the primary key as its first column and a foreign key per parent."""

    name: str
    fields: tuple[Field, ...]
    parents: tuple["Table", ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns, in order, each cast to its declared type."""
        return df.selectExpr(
            *(f"cast({f.name} as {f.type}) as {f.name}" for f in self.fields)
        )


def _required(name: str, data_type: str) -> Field:
    return Field(name, data_type, required=True)


def _key(name: str) -> Field:
    return _required(name, "bigint")


def _text(name: str, width: int) -> Field:
    return Field(name, required=True, width=width)


def _free_text(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name) for name in names)


_CLOCK_FIELDS = (
    *_free_text("waktu_masuk", "waktu_keluar"),
    Field("terlambat_menit", "int"),
    Field("lembur_menit", "int"),
)
# Fields that a terminal reports per employee and day, in upload file column order.
RECORD_FIELDS = (
    *_free_text("nip", "tanggal", "kode_shift", "status_absen"),
    *_CLOCK_FIELDS,
)

RECORD_COLUMNS = [field.name for field in RECORD_FIELDS]
CLOCK_COLUMNS = [field.name for field in _CLOCK_FIELDS]
MEASURE_COLUMNS = ["status_absen", *CLOCK_COLUMNS]
# Columns that a correction for the same employee and day can update.
DAY_COLUMNS = ["kode_shift", *MEASURE_COLUMNS]
EMPLOYEE_ATTRIBUTES = ["nama", "departemen", "jabatan", "status_kerja"]

# `src_ord` is a raw row's position in its source: unique and non-null, but not contiguous.
RAW_EMPLOYEES = Table(
    "raw_employees",
    (_key("src_ord"), *_free_text("nip", *EMPLOYEE_ATTRIBUTES, "join_date")),
)
RAW_SHIFTS = Table(
    "raw_shifts",
    (
        _key("src_ord"),
        *_free_text("kode_shift", "jam_masuk", "jam_keluar", "deskripsi"),
    ),
)
RAW_DEPARTMENTS = Table(
    "raw_departments", (_key("src_ord"), *_free_text("nama_departemen", "lokasi"))
)
RAW_ATTENDANCE = Table(
    "raw_attendance",
    (_key("src_ord"), *RECORD_FIELDS, Field("received_at", "timestamp_ntz")),
)
RAW_TABLES = (RAW_EMPLOYEES, RAW_SHIFTS, RAW_DEPARTMENTS, RAW_ATTENDANCE)
RAW_UPLOADS = Table(
    "raw_uploads",
    (_key("line_id"), _required("file_name", "string"), Field("line_text")),
)

EMPLOYEES = Table(
    "dim_karyawan",
    (
        _key("id_karyawan"),
        _text("nip", 20),
        _text("nama", 100),
        _text("departemen", 50),
        _text("jabatan", 50),
        _text("status_kerja", 20),
        _required("join_date", "date"),
    ),
)
DATES = Table(
    "dim_waktu",
    (
        _key("id_waktu"),
        _required("tanggal", "date"),
        _text("hari", 10),
        _text("bulan", 10),
        _required("tahun", "int"),
        _required("hari_kerja", "boolean"),
        _required("kuartal", "int"),
    ),
)
SHIFTS = Table(
    "dim_shift",
    (
        _key("id_shift"),
        _text("kode_shift", 10),
        _required("jam_masuk", "string"),
        _required("jam_keluar", "string"),
        _text("deskripsi", 100),
    ),
)
DEPARTMENTS = Table(
    "dim_departemen",
    (_key("id_departemen"), _text("nama_departemen", 50), _text("lokasi", 50)),
)
DIMENSIONS = (EMPLOYEES, DATES, SHIFTS, DEPARTMENTS)
FACTS = Table(
    "fakta_absensi",
    (
        _key("id_absensi"),
        *(_key(dimension.key) for dimension in DIMENSIONS),
        _text("status_absen", 20),
        *_CLOCK_FIELDS,
    ),
    parents=DIMENSIONS,
)
STAR_TABLES = (*DIMENSIONS, FACTS)


class TableSet:
    """DataFrames keyed by table definition, backed by a mapping or a loader function.

    Tables are loaded lazily, so a job never lists the files of a table it doesn't read.
    """

    def __init__(
        self, source: Mapping[Table, DataFrame] | Callable[[Table], DataFrame]
    ):
        self._open = cache(source) if callable(source) else source.__getitem__

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open(table)


class RawRecords(TableSet):
    """The four raw tables delivered by the source systems."""

    @property
    def employees(self) -> DataFrame:
        return self[RAW_EMPLOYEES]

    @property
    def shifts(self) -> DataFrame:
        return self[RAW_SHIFTS]

    @property
    def departments(self) -> DataFrame:
        return self[RAW_DEPARTMENTS]

    @property
    def attendance(self) -> DataFrame:
        return self[RAW_ATTENDANCE]


class Star(TableSet):
    """The star schema: the attendance fact table and its four dimensions."""

    @property
    def employees(self) -> DataFrame:
        return self[EMPLOYEES]

    @property
    def dates(self) -> DataFrame:
        return self[DATES]

    @property
    def shifts(self) -> DataFrame:
        return self[SHIFTS]

    @property
    def departments(self) -> DataFrame:
        return self[DEPARTMENTS]

    @property
    def facts(self) -> DataFrame:
        return self[FACTS]
