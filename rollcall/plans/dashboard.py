"""Export the datasets for the dashboard's five charts as one consistent snapshot."""

import io
import logging
from functools import cached_property

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from rollcall.functions.dates import weekday_number
from rollcall.functions.status import STATUSES
from rollcall.operators.frames import union_all
from rollcall.reports import charts
from rollcall.reports.summaries import (
    daily_attendance,
    employee_stats,
    monthly_summary,
    shift_stats,
)
from rollcall.schemas import Star
from rollcall.session import map_in_parallel
from rollcall.sources.files import Folder
from rollcall.sources.store import Draft, Snapshot, TableStore
from rollcall.sources.tables import read_star
from rollcall.star.joins import materialize_subtotals

log = logging.getLogger(__name__)

# The (label, series, value) columns of each chart.
CHART_AXES = {
    "monthly_trend": ("bulan_tahun", "departemen", "persentase_hadir"),
    "status_distribution": ("departemen", "status", "count"),
    "shift_lateness": ("kode_shift", "deskripsi", "rata_terlambat"),
    "employee_lateness": ("nama_tampil", "departemen", "total_terlambat_menit"),
    "weekday_heatmap": ("hari", "departemen", "persentase_hadir"),
}


class Dashboard:
    """Reports over a star schema. The monthly, daily and shift reports share one fact scan."""

    def __init__(self, star: Star):
        self._star = star

    @cached_property
    def _subtotals(self) -> DataFrame:
        return materialize_subtotals(self._star)

    @cached_property
    def monthly(self) -> DataFrame:
        return monthly_summary(self._star, self._subtotals)

    def export(self, store: TableStore, file_format: str = "parquet") -> Snapshot:
        """Atomically replace the five datasets, omitting the employee chart if it is empty."""
        draft = store.draft()
        writers = [self._write_employee_chart, self._write_group_charts]
        map_in_parallel(store.spark, lambda write: write(draft, file_format), writers)
        return draft.publish()

    def _write_employee_chart(self, draft: Draft, file_format: str) -> None:
        stats_df = employee_stats(self._star)
        if rows := stats_df.collect():
            chart_df = charts.employee_lateness_from_report(
                self._star, rows, stats_df.schema
            )
            draft.replace("employee_lateness", chart_df, file_format=file_format)
        else:
            log.warning("The employee report is empty, so its chart is not exported")
            draft.drop("employee_lateness")

    def _write_group_charts(self, draft: Draft, file_format: str) -> None:
        star, subtotals_df = self._star, self._subtotals
        builders = {
            "weekday_heatmap": lambda: charts.pivot_heatmap(
                charts.weekday_rates(daily_attendance(star, subtotals_df))
            ),
            "shift_lateness": lambda: charts.shift_lateness(
                shift_stats(star, subtotals_df)
            ),
            "status_distribution": lambda: charts.status_distribution(self.monthly),
            "monthly_trend": lambda: self.monthly.select(
                "row_no", *CHART_AXES["monthly_trend"]
            ),
        }
        map_in_parallel(
            draft.store.spark,
            lambda name: draft.replace(name, builders[name](), file_format=file_format),
            list(builders),
        )


def write_chart_files(snapshot: Snapshot, chart_dir: str) -> None:
    """Overwrite each `<chart_dir>/<chart>.csv` in display order, for tools that need a fixed path.

    Row counts are bounded by the calendar, the reference tables and the top-20 limit. Other files
    are untouched, and a chart missing from the snapshot gets a header-only file. Files are written
    sequentially, so the update is not atomic across charts.
    """
    spark = snapshot.store.spark
    custom_sort_keys = {
        "status_distribution": [
            array_position(lit(STATUSES), col("status")),
            "departemen",
        ],
        "weekday_heatmap": [weekday_number("hari").asc_nulls_last(), "hari"],
    }

    def collect_sorted(chart: str) -> pa.Table:
        if chart not in snapshot.tables:
            return pa.table({name: [] for name in charts.LATENESS_CHART_COLUMNS})
        return (
            snapshot.read(chart)
            .coalesce(1)
            .orderBy(custom_sort_keys.get(chart, "row_no"))
            .toArrow()
        )

    folder = Folder(spark, chart_dir)
    for chart, arrow_table in map_in_parallel(
        spark, collect_sorted, list(CHART_AXES)
    ).items():
        buffer = io.BytesIO()
        csv.write_csv(arrow_table, buffer)
        folder.rewrite(f"{chart}.csv", buffer.getvalue())


def chart_points(snapshot: Snapshot) -> DataFrame:
    """Return all exported data points as `dataset`, `label`, `series` and `value`."""

    def read_points(chart: str) -> DataFrame:
        df = snapshot.read(chart)
        if chart == "weekday_heatmap":
            df = charts.unpivot_heatmap(df)
        label_col, series_col, value_col = CHART_AXES[chart]
        return df.select(
            lit(chart).alias("dataset"),
            col(label_col).alias("label"),
            col(series_col).alias("series"),
            col(value_col).cast("double").alias("value"),
        )

    return union_all(
        read_points(chart) for chart in CHART_AXES if chart in snapshot.tables
    )


def run_dashboard_export(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    file_format: str = "parquet",
    catalog: str | None = None,
    chart_dir: str | None = None,
) -> DataFrame:
    """Write the five chart datasets, then read them back and return their data points."""
    dashboard = Dashboard(read_star(spark, data_dir))
    snapshot = dashboard.export(TableStore(spark, export_dir, catalog), file_format)
    if chart_dir:
        write_chart_files(snapshot, chart_dir)
    return chart_points(snapshot)
