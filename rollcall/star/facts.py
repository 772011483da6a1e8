"""The attendance fact table: raw records with natural keys replaced by surrogate keys.

Dimension text is cleaned but record text is not, and every lookup is an inner join. So a record
with a padded or lowercase employee number yields no fact, and a number that is registered twice
yields two. `rollcall.star.reconciliation` reports how often either happens.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollcall.functions.dates import iso_text
from rollcall.operators.joins import lookup, lookup_list
from rollcall.operators.numbering import number_rows
from rollcall.schemas import DIMENSIONS, FACTS, RawRecords, Star
from rollcall.sources.tables import read_raw
from rollcall.star.dimensions import build_dimensions

ASSIGNMENT_KEYS = ["id_karyawan", "id_shift", "id_departemen"]


def resolve_date(records: DataFrame, dates: DataFrame) -> DataFrame:
    """Replace `tanggal` with `id_waktu`, joining on the string to avoid parsing every record."""
    date_lookup = dates.select(iso_text("tanggal").alias("tanggal"), "id_waktu")
    return lookup_list(records, date_lookup, "tanggal").drop("tanggal")


def resolve_assignment(records: DataFrame, dimensions: Star) -> DataFrame:
    """Replace `nip` and `kode_shift` with the employee, shift and department surrogate keys.

    The department comes from the employee, since records have no department column.
    """
    shifts = dimensions.shifts.select("kode_shift", "id_shift")
    employees = dimensions.employees.select("nip", "id_karyawan", "departemen")
    departments = dimensions.departments.select(
        col("nama_departemen").alias("departemen"), "id_departemen"
    )
    # Join employees first, so hot key detection scans one column and runs no joins.
    records = lookup(records, employees, "nip").drop("nip")
    records = lookup_list(records, shifts, "kode_shift").drop("kode_shift")
    return lookup_list(records, departments, "departemen").drop("departemen")


def build_facts(attendance: DataFrame, dimensions: Star, after: int = 0) -> DataFrame:
    """Build facts keyed from `after` + 1 in source order, keeping each source row's `src_ord`."""
    resolved = resolve_date(
        resolve_assignment(attendance, dimensions), dimensions.dates
    )
    unkeyed = resolved.select("src_ord", *FACTS.columns[1:])
    return number_rows(unkeyed, FACTS.key, tie_breaks=ASSIGNMENT_KEYS, after=after)


def build_star(raw: RawRecords) -> Star:
    """Build the star schema without validation. Dimensions are computed eagerly, facts lazily."""
    dimensions = build_dimensions(raw, DIMENSIONS)
    facts = build_facts(raw.attendance, Star(dimensions))
    return Star({**dimensions, FACTS: FACTS.conform(facts)})


def run_build_fact_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the attendance fact table from the four raw tables."""
    return build_star(read_raw(spark, data_dir)).facts
