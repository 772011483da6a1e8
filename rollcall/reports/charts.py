"""Chart-ready tables derived from the reports in `rollcall.reports.summaries`."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    desc_nulls_last,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    month,
    row_number,
    struct,
    try_element_at,
    year,
)
from pyspark.sql.types import StructType

from rollcall.functions.dates import (
    month_label,
    month_name,
    month_start,
    weekday_number,
)
from rollcall.functions.measures import attendance_basis_points, sum_columns
from rollcall.functions.status import STATUSES
from rollcall.operators.frames import create_small_df
from rollcall.operators.numbering import add_row_numbers
from rollcall.quality.employees import (
    ReportReview,
    filter_employees_by_name,
    repair_departments,
    with_display_names,
    filter_employees_with_facts,
)
from rollcall.reports.summaries import (
    TOP_LATE_EMPLOYEES,
    daily_attendance,
    employee_stats,
    monthly_summary,
    shift_stats,
)
from rollcall.schemas import DATES, DEPARTMENTS, Star
from rollcall.sources.scratch import materialize
from rollcall.sources.store import publish_table
from rollcall.sources.tables import read_star
from rollcall.star.joins import department_name, totals_by

log = logging.getLogger(__name__)

LATENESS_CHART_COLUMNS = (
    "row_no",
    "nama_tampil",
    "total_terlambat_menit",
    "departemen",
    "nip",
    "jabatan",
    "total_hari_kerja",
    "rata_terlambat",
    "total_lembur_jam",
)


def monthly_trend(star: Star) -> DataFrame:
    """Return monthly attendance rates by department, with month-over-month and yearly changes.

    A change is null if the month exactly 1 or 12 months earlier has no facts; it never falls back
    to an older month.
    """
    month_index = year("month_start") * 12 + month("month_start")
    department_window = Window.partitionBy("departemen").orderBy("month_index")

    def rate_change(lag_months: int) -> Column:
        previous_points = F.max("points").over(
            department_window.rangeBetween(-lag_months, -lag_months)
        )
        return (col("points") - previous_points) / 100

    return (
        totals_by(star, [DATES, DEPARTMENTS], [department_name(), month_start()])
        .withColumns({"points": attendance_basis_points(), "month_index": month_index})
        .select(
            "departemen",
            "month_start",
            row_number().over(department_window).cast("bigint").alias("point_no"),
            month_label(month_name("month_start"), year("month_start")).alias(
                "bulan_tahun"
            ),
            (col("points") / 100).alias("persentase_hadir"),
            rate_change(1).alias("month_change"),
            rate_change(12).alias("year_change"),
        )
    )


def department_status_totals(monthly_df: DataFrame) -> DataFrame:
    """Sum the monthly summary's four status counts by department."""
    return monthly_df.groupBy("departemen").agg(*sum_columns(*STATUSES))


def status_distribution(monthly_df: DataFrame) -> DataFrame:
    """Unpivot the status totals to long format, with four rows per department."""
    return department_status_totals(monthly_df).unpivot(
        "departemen", STATUSES, "status", "count"
    )


def shift_lateness(shift_stats_df: DataFrame) -> DataFrame:
    """Select the mean late minutes for each row of the shift report."""
    return shift_stats_df.select("row_no", "kode_shift", "deskripsi", "rata_terlambat")


def employee_lateness(
    star: Star, top: int = TOP_LATE_EMPLOYEES, repair: bool = True
) -> DataFrame:
    """Return bar chart data for the `top` employees by late minutes, warning on inconsistencies.

    If `repair` is set, a name that appears in several departments in the report is reassigned to
    one. This affects only the chart, not the warehouse, and also reassigns distinct employees who
    share a name.
    """
    stats_df = employee_stats(star, top)
    return employee_lateness_from_report(
        star, stats_df.collect(), stats_df.schema, repair
    )


def employee_lateness_from_report(
    star: Star, report_rows: Sequence[Row], schema: StructType, repair: bool = True
) -> DataFrame:
    """Build the `employee_lateness` table from already collected employee report rows."""
    report_df = create_small_df(
        star.employees.sparkSession, report_rows, schema
    ).coalesce(1)
    review = ReportReview.of(report_rows)
    for warning in review.warnings():
        log.warning(warning)
    if repair and review.names_in_conflict:
        same_name_df = filter_employees_by_name(
            star.employees, review.names_in_conflict
        )
        report_df = repair_departments(
            report_df, filter_employees_with_facts(same_name_df, star.facts)
        ).coalesce(1)

    chart_df = with_display_names(report_df, bool(review.repeated_names))
    chart_df = chart_df.withColumnRenamed("row_no", "report_line")
    sort_cols = [desc_nulls_last("total_terlambat_menit"), "nama_tampil", "report_line"]
    return add_row_numbers(chart_df, *sort_cols).select(*LATENESS_CHART_COLUMNS)


def weekday_rates(daily_df: DataFrame) -> DataFrame:
    """Return the attendance rate for each weekday and department pair in the daily report.

    The rate is the unweighted mean of the report's rounded daily rates, so every day counts
    equally regardless of its record count.
    """
    mean_rate = F.sum(attendance_basis_points()) / (count("*") * 100)
    return daily_df.groupBy("departemen", "hari").agg(
        mean_rate.alias("persentase_hadir")
    )


def weekday_heatmap(daily_df: DataFrame) -> DataFrame:
    """Expand `weekday_rates` to all weekday and department pairs, with null for missing rates."""
    rate_map = map_from_entries(collect_list(struct("hari", "persentase_hadir")))
    rates_df = (
        weekday_rates(daily_df).groupBy("departemen").agg(rate_map.alias("rates"))
    )
    weekdays_df = rates_df.select(explode(map_keys("rates")).alias("hari")).agg(
        collect_set("hari")
    )
    return rates_df.select("*", explode(weekdays_df.scalar()).alias("hari")).select(
        "hari",
        weekday_number("hari").alias("day_no"),
        "departemen",
        try_element_at("rates", "hari").alias("persentase_hadir"),
    )


def pivot_heatmap(cells_df: DataFrame) -> DataFrame:
    """Pivot the heatmap to one row per weekday, Monday first, and one column per department."""
    departments = sorted(
        row.departemen for row in cells_df.select("departemen").distinct().collect()
    )
    rate_map = map_from_entries(collect_list(struct("departemen", "persentase_hadir")))
    department_cols = [
        try_element_at("rates", lit(name)).alias(
            col_name, metadata={"departemen": name}
        )
        for name, col_name in zip(
            departments, _unique_column_names(departments), strict=True
        )
    ]
    return (
        cells_df.groupBy("hari")
        .agg(rate_map.alias("rates"))
        .coalesce(1)
        .orderBy(weekday_number("hari").asc_nulls_last(), "hari")
        .select("hari", *department_cols)
    )


def unpivot_heatmap(matrix_df: DataFrame) -> DataFrame:
    """Unpivot the output of `pivot_heatmap` back to long format."""
    departments = [field.metadata["departemen"] for field in matrix_df.schema[1:]]
    # Department names may contain dots and backticks, so rename the columns by position.
    rate_cols = [f"rate_{position}" for position in range(len(departments))]
    rate_map = map_from_arrays(
        lit(departments).cast("array<string>"), array(*rate_cols).cast("array<double>")
    )
    exploded_rates = explode(rate_map).alias("departemen", "persentase_hadir")
    return matrix_df.toDF("hari", *rate_cols).select("hari", exploded_rates)


def _unique_column_names(departments: Sequence[str]) -> list[str]:
    """Return a column name per department, suffixing collisions (case-insensitive, as in Spark)."""
    used_names, col_names = {"hari", ""}, []
    for col_name in departments:
        while col_name.lower() in used_names:
            col_name += "_"
        used_names.add(col_name.lower())
        col_names.append(col_name)
    return col_names


def run_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for each department's monthly attendance rate."""
    return monthly_trend(read_star(spark, data_dir))


def run_department_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each department's facts by status, with one column per status."""
    return department_status_totals(monthly_summary(read_star(spark, data_dir)))


def run_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the status distribution in each department."""
    return status_distribution(monthly_summary(read_star(spark, data_dir)))


def run_shift_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the mean late minutes per shift."""
    return shift_lateness(shift_stats(read_star(spark, data_dir)))


def run_employee_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the top 20 employees by late minutes, disambiguating shared names."""
    return employee_lateness(read_star(spark, data_dir))


def run_weekday_heatmap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the pivoted weekday-by-department attendance heatmap and return it in long format."""
    cells_df = materialize(
        weekday_heatmap(daily_attendance(read_star(spark, data_dir)))
    )
    publish_table(pivot_heatmap(cells_df), output_dir, "weekday_heatmap")
    return cells_df
