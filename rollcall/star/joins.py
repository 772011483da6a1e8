"""Star schema query helpers: join facts to dimension attributes, or aggregate them by group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollcall.functions.columns import ColumnOrName
from rollcall.functions.measures import TOTAL_COLUMNS, total_aggregates, sum_columns
from rollcall.operators.joins import lookup, lookup_list
from rollcall.operators.ranking import latest_per_key
from rollcall.schemas import (
    DATES,
    DEPARTMENTS,
    EMPLOYEES,
    MEASURE_COLUMNS,
    SHIFTS,
    Star,
    Table,
)
from rollcall.sources.scratch import materialize
from rollcall.sources.store import publish_table
from rollcall.sources.tables import read_star

Attributes = Sequence[ColumnOrName] | None


def department_name() -> Column:
    """Return the fact's department name, aliased for reports. IDs sharing a name group together."""
    return col("nama_departemen").alias("departemen")


def join_dimensions(
    star: Star,
    dates: Attributes = None,
    shifts: Attributes = None,
    departments: Attributes = None,
    employees: Attributes = None,
) -> DataFrame:
    """Inner join the facts to each requested dimension, adding the requested attributes.

    Attributes may be expressions; they are evaluated once per dimension row, not once per fact.
    """
    facts = star.facts
    # Join employees first, while rows are narrowest: it is the only join that may shuffle.
    for dimension, attributes, join in (
        (EMPLOYEES, employees, lookup),
        (DATES, dates, lookup_list),
        (SHIFTS, shifts, lookup_list),
        (DEPARTMENTS, departments, lookup_list),
    ):
        if attributes is not None:
            facts = join(
                facts, star[dimension].select(dimension.key, *attributes), dimension.key
            )
    return facts


def employee_days(star: Star, *columns: Column) -> DataFrame:
    """Return one row per employee and day, with `columns` from that day's latest fact.

    Rows per employee are bounded by the number of dates, so the result is partitioned by employee,
    ready for windows and further grouping without another shuffle.
    """
    facts = join_dimensions(star, dates=["tanggal"])
    projected = facts.select("id_karyawan", "tanggal", "id_absensi", *columns)
    latest = latest_per_key(projected, ["id_karyawan", "tanggal"], "id_absensi")
    return latest.drop("id_absensi").repartition("id_karyawan")


def subtotals_by(facts: DataFrame, dimensions: Sequence[Table]) -> DataFrame:
    """Aggregate the facts by the keys of the given dimensions."""
    return facts.groupBy(*(dimension.key for dimension in dimensions)).agg(
        *total_aggregates()
    )


def materialize_subtotals(star: Star) -> DataFrame:
    """Materialize subtotals by date, department and shift, left joined to those dimensions.

    Their size is bounded by three small dimensions, so reports run in one task without a shuffle.
    """
    dimensions = [DATES, DEPARTMENTS, SHIFTS]
    subtotals = subtotals_by(star.facts, dimensions)
    for dimension in dimensions:
        flagged_dimension = star[dimension].withColumn(
            f"in_{dimension.name}", lit(True)
        )
        subtotals = subtotals.join(flagged_dimension, dimension.key, "left")
    return materialize(subtotals).coalesce(1)


def totals_by(
    star: Star,
    dimensions: Sequence[Table],
    group_cols: Sequence[ColumnOrName],
    subtotals: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the facts that match `dimensions` by the dimension attributes in `group_cols`.

    Facts are pre-aggregated by key before any join, which avoids skew and shuffling fact rows.
    Reports can share one scan and its joins by passing the result of `materialize_subtotals`.
    """
    df = subtotals_by(star.facts, dimensions) if subtotals is None else subtotals
    for dimension in dimensions:
        if subtotals is None:
            df = df.join(star[dimension], dimension.key)
        else:
            df = df.filter(f"in_{dimension.name}")
    return df.groupBy(*group_cols).agg(*sum_columns(*TOTAL_COLUMNS))


def build_wide_table(star: Star) -> DataFrame:
    """Denormalize the facts by adding the attributes of all four dimensions, as stored."""
    employee_cols = ["nip", "nama", "jabatan", "status_kerja", "join_date"]
    date_cols = ["tanggal", "hari", "bulan", "tahun", "kuartal", "hari_kerja"]
    shift_cols = ["kode_shift", "jam_masuk", "jam_keluar"]
    df = join_dimensions(
        star, date_cols, shift_cols, [department_name(), "lokasi"], employee_cols
    )
    return df.select(
        "id_absensi",
        *employee_cols,
        *date_cols,
        *shift_cols,
        "departemen",
        "lokasi",
        *MEASURE_COLUMNS,
    )


def run_star_wide_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Publish the star schema as one denormalized table, for tools that cannot join."""
    wide_table = build_wide_table(read_star(spark, data_dir))
    return publish_table(wide_table, output_dir, "attendance_wide", catalog=catalog)
