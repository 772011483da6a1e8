"""Incrementally load raw records into a warehouse without changing existing rows or keys."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64

from rollcall.operators.ranking import earliest_per_key
from rollcall.plans.load import copy_star
from rollcall.schemas import (
    DATES,
    DEPARTMENTS,
    DIMENSIONS,
    EMPLOYEES,
    FACTS,
    RAW_ATTENDANCE,
    SHIFTS,
    RawRecords,
    Star,
    Table,
)
from rollcall.session import map_in_parallel
from rollcall.sources.store import Draft, TableStore
from rollcall.sources.tables import read_raw, read_star
from rollcall.star.dimensions import (
    assign_surrogate_keys,
    dimension_members,
    get_max_key,
)
from rollcall.star.facts import build_facts

log = logging.getLogger(__name__)

NATURAL_KEYS = {
    EMPLOYEES: "nip",
    DATES: "tanggal",
    SHIFTS: "kode_shift",
    DEPARTMENTS: "nama_departemen",
}


def append_delivery(
    raw: RawRecords, warehouse: TableStore, delivery_id: str | None = None
) -> DataFrame:
    """Append a delivery's new dimension members and facts; return those facts with `src_ord`.

    A duplicate natural key resolves to its lowest surrogate key, which prevents join fan-out.
    Reloading a delivery adds no facts, though its reference data may add dimension members.
    Deliveries are identified by `delivery_id` or, at the cost of an extra scan, by content hash.
    """
    draft = warehouse.draft()
    existing_facts_df = draft.read(FACTS.name)
    loaded_deliveries = draft.deliveries(FACTS.name)
    output_cols = [FACTS.key, "src_ord", *FACTS.columns[1:]]
    new_members = map_in_parallel(
        warehouse.spark, lambda dim: _append_new_members(draft, raw, dim), DIMENSIONS
    )

    delivery_key = delivery_id or _fingerprint(raw.attendance)
    if delivery_key in loaded_deliveries:
        log.info(
            "Version %d already loaded the facts of %s",
            loaded_deliveries[delivery_key],
            delivery_key,
        )
        if not all(df.isEmpty() for df in new_members.values()):
            draft.publish()
        return (
            existing_facts_df.withColumn("src_ord", col(FACTS.key))
            .select(*output_cols)
            .limit(0)
        )

    deduped_star = Star(
        lambda dim: earliest_per_key(draft.read(dim.name), [NATURAL_KEYS[dim]], dim.key)
    )
    facts_df = build_facts(
        raw.attendance, deduped_star, after=get_max_key(existing_facts_df, FACTS)
    )
    appended_df = draft.append(FACTS.name, facts_df)
    loaded_deliveries[delivery_key] = draft.version
    draft.publish()
    return appended_df.select(*output_cols)


def _append_new_members(draft: Draft, raw: RawRecords, dimension: Table) -> DataFrame:
    """Append and return the members whose natural key is not yet in the dimension."""
    natural_key = NATURAL_KEYS[dimension]
    existing_df = draft.read(dimension.name)
    incoming_df = earliest_per_key(dimension_members(raw, dimension), [natural_key])
    new_df = incoming_df.join(
        existing_df.select(natural_key).distinct(), natural_key, "left_anti"
    )
    return draft.append(
        dimension.name,
        assign_surrogate_keys(new_df, dimension, get_max_key(existing_df, dimension)),
    )


def _fingerprint(attendance_df: DataFrame) -> str:
    """Compute a delivery's content hash, independent of row order and file layout."""
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    row_hash = xxhash64(*RAW_ATTENDANCE.columns, *map(isnull, RAW_ATTENDANCE.columns))
    row_count, digest = attendance_df.agg(
        count("*"), F.sum(row_hash.cast("decimal(38)"))
    ).first()
    return f"{row_count}:{digest}"


def run_incremental_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    delivery_id: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Append raw records to the warehouse, bootstrapping it from the extract on the first run."""
    warehouse = TableStore(spark, warehouse_dir, catalog)
    if FACTS.name not in warehouse.current().tables:
        copy_star(read_star(spark, data_dir), warehouse)
    return append_delivery(read_raw(spark, data_dir), warehouse, delivery_id)
