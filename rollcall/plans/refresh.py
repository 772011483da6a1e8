"""Full refresh: build a star schema from raw records, validate it and overwrite the warehouse."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.frames import create_small_df
from rollcall.plans.dashboard import Dashboard, write_chart_files
from rollcall.plans.load import (
    copy_star,
    create_warehouse,
    require_sound,
    stored_figures,
    verdict_of,
)
from rollcall.quality.validation import Verdict
from rollcall.reports.summaries import monthly_summary
from rollcall.schemas import DIMENSIONS, FACTS, RawRecords, Star
from rollcall.session import map_in_parallel
from rollcall.sources.database import CONNECTIONS, Database
from rollcall.sources.store import Draft, TableStore
from rollcall.sources.tables import read_raw, read_star
from rollcall.star.dimensions import build_dimension
from rollcall.star.facts import build_facts

log = logging.getLogger(__name__)


def refresh(
    raw: RawRecords, warehouse: TableStore, run_id: str | None = None
) -> Verdict:
    """Build and publish the star schema, or raise `LoadRefused` if any row is invalid.

    Uses write-audit-publish: tables are written, validated as stored and only then made visible,
    so each is computed once. A restart with the same `run_id` reuses the dimensions already
    written, so a `run_id` must always identify the same input.
    """
    draft = stage_dimensions(raw, warehouse, run_id)
    dimensions = {table: draft.read(table.name) for table in DIMENSIONS}
    facts = draft.replace(
        FACTS.name, FACTS.conform(build_facts(raw.attendance, Star(dimensions)))
    )
    validation = require_sound(Star({**dimensions, FACTS: facts}))
    draft.publish()
    return validation


def stage_dimensions(
    raw: RawRecords, warehouse: TableStore, run_id: str | None = None
) -> Draft:
    """Write the four dimensions to an unpublished draft, as the first phase of a refresh."""
    if run_id and (saved_draft := warehouse.resume(run_id)):
        log.info("Resuming refresh %s after its dimensions", run_id)
        return saved_draft
    draft = warehouse.draft()
    map_in_parallel(
        warehouse.spark,
        lambda table: draft.replace(table.name, build_dimension(raw, table)),
        DIMENSIONS,
    )
    if run_id:
        draft.save(run_id)
    return draft


def run_warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
    catalog: str | None = None,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Rebuild the warehouse from the raw records and return load statistics for its five tables."""
    warehouse = TableStore(spark, warehouse_dir, catalog)
    create_warehouse(warehouse)
    validation = verdict_of(refresh, read_raw(spark, data_dir), warehouse, run_id)
    if validation.sound:
        # Validation read the same files that were published, so its statistics can be reused.
        stats = {
            table: (check.rows, check.max_key)
            for table, check in validation.tables.items()
        }
    else:
        stats = stored_figures(warehouse)
    if url and validation.sound:
        Database(spark, url, properties, connections).load(warehouse.current().star())
    return create_small_df(
        spark,
        (
            (table.name, check.rows, check.bad_rows, validation.sound, *stats[table])
            for table, check in validation.tables.items()
        ),
        "table_name string, built_rows bigint, bad_rows bigint, loaded boolean, "
        "stored_rows bigint, max_key bigint",
    )


def run_refresh_and_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    export_dir: str | None = None,
    run_id: str | None = None,
    catalog: str | None = None,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    connections: int = CONNECTIONS,
    chart_dir: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse, export the dashboard and return the monthly summary."""
    warehouse = TableStore(spark, warehouse_dir, catalog)
    create_warehouse(warehouse)
    validation = verdict_of(refresh, read_raw(spark, data_dir), warehouse, run_id)
    star = warehouse.current().star()
    if not validation.sound:
        log.warning("Skipping the reports, because the load was refused")
        return monthly_summary(star).drop("row_no").limit(0)
    if url:
        database = Database(spark, url, properties, connections)
        database.load(star)
        star = database.star()
    dashboard = Dashboard(star)
    export = dashboard.export(TableStore(spark, export_dir, catalog))
    if chart_dir:
        write_chart_files(export, chart_dir)
    return dashboard.monthly.drop("row_no")


def run_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery on a scratch copy of the extract: interrupt a refresh and restart it."""
    raw = read_raw(spark, data_dir)
    warehouse = TableStore(spark)
    phases = {
        "before": lambda: copy_star(read_star(spark, data_dir), warehouse),
        "stopped": lambda: stage_dimensions(raw, warehouse, "rehearsal"),
        "restarted": lambda: verdict_of(refresh, raw, warehouse, "rehearsal"),
    }
    rows = []
    for phase, step in phases.items():
        step()
        rows += [
            (phase, table.name, *stats)
            for table, stats in stored_figures(warehouse).items()
        ]
    return create_small_df(
        spark,
        rows,
        "phase string, table_name string, visible_rows bigint, max_key bigint",
    )
