"""Upserts by natural key that return each row with the `action` taken."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from rollcall.functions.dates import month_start
from rollcall.operators.joins import lookup
from rollcall.operators.ranking import latest_per_key
from rollcall.plans.ledger import DAY_KEY, get_latest_records, collect_months
from rollcall.schemas import DAY_COLUMNS, EMPLOYEE_ATTRIBUTES, EMPLOYEES, Star
from rollcall.sources.store import TableStore, publish_table
from rollcall.sources.tables import read_raw, read_star
from rollcall.staff.history import valid_registrations
from rollcall.star.dimensions import assign_surrogate_keys, get_max_key
from rollcall.star.joins import join_dimensions

CURRENT_ATTENDANCE = "current_attendance"


def merge_employees(raw_employees: DataFrame, warehouse: TableStore) -> DataFrame:
    """Upsert the latest valid registration per employee number into the dimension (SCD Type 1).

    Existing rows keep their surrogate keys, even if absent from the source, so no fact is orphaned.
    """
    draft = warehouse.draft()
    existing = draft.read(EMPLOYEES.name)
    incoming = latest_per_key(valid_registrations(raw_employees), ["nip"])

    attributes = struct(*EMPLOYEE_ATTRIBUTES, "join_date")
    action = (
        when(isnull("listed"), "not_listed")
        .when(col("listed").eqNullSafe(attributes), "unchanged")
        .otherwise("updated")
    )
    retained = (
        lookup(
            existing, incoming.select("nip", attributes.alias("listed")), "nip", "left"
        )
        .withColumn("merged", coalesce("listed", attributes))
        .select(EMPLOYEES.key, "nip", "merged.*", action.alias("action"))
    )
    new_employees = incoming.join(existing.select("nip").distinct(), "nip", "left_anti")
    inserted = assign_surrogate_keys(
        new_employees, EMPLOYEES, get_max_key(existing, EMPLOYEES)
    )

    merged = retained.unionByName(inserted.withColumn("action", lit("inserted")))
    draft.drop(EMPLOYEES.name)
    draft.create(EMPLOYEES.name, EMPLOYEES.ddl)
    written = draft.append(EMPLOYEES.name, merged)
    draft.publish()
    return written


def current_attendance(star: Star) -> DataFrame:
    """Return the latest fact per employee number and date, denormalized to an attendance record."""
    facts = join_dimensions(
        star, dates=["tanggal"], shifts=["kode_shift"], employees=["nip"]
    )
    records = facts.select("id_absensi", *DAY_KEY, *DAY_COLUMNS)
    return latest_per_key(records, DAY_KEY, "id_absensi").drop("id_absensi")


def merge_attendance(attendance: DataFrame, store: TableStore) -> DataFrame:
    """Upsert the latest incoming record per employee number and date, replacing the entire row.

    Only the months with incoming records are read and rewritten; the result covers all months.
    """
    draft = store.draft()
    months = collect_months(attendance.filter(isnotnull("nip")))
    record = struct(*DAY_COLUMNS)
    existing = draft.read(CURRENT_ATTENDANCE, months).select(
        *DAY_KEY, record.alias("stored")
    )
    incoming = get_latest_records(attendance, DAY_COLUMNS).select(
        *DAY_KEY, record.alias("incoming")
    )
    action = (
        when(isnull("stored"), "inserted")
        .when(col("merged").eqNullSafe(col("stored")), "kept")
        .otherwise("updated")
    )
    merged = (
        existing.join(incoming, DAY_KEY, "full")
        .withColumn("merged", coalesce("incoming", "stored"))
        .select(*DAY_KEY, "merged.*", action.alias("action"))
    )
    unaffected = draft.read(
        CURRENT_ATTENDANCE, draft.months(CURRENT_ATTENDANCE) - set(months)
    )
    rewritten = draft.replace_months(CURRENT_ATTENDANCE, merged, month_start())
    draft.publish()
    return rewritten.unionByName(unaffected.withColumn("action", lit("kept")))


def run_employee_dim_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert raw employees into the dimension, initializing it from the extract if missing."""
    warehouse = TableStore(spark, warehouse_dir)
    if EMPLOYEES.name not in warehouse.current().tables:
        warehouse.publish({EMPLOYEES.name: read_star(spark, data_dir).employees})
    return merge_employees(read_raw(spark, data_dir).employees, warehouse)


def run_attendance_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving records and corrections into the extract's deduplicated attendance."""
    store = TableStore(spark, output_dir)
    if CURRENT_ATTENDANCE not in store.current().tables:
        initial_records = current_attendance(read_star(spark, data_dir))
        publish_table(initial_records, store.root, CURRENT_ATTENDANCE, month_start())
    return merge_attendance(read_raw(spark, data_dir).attendance, store)
