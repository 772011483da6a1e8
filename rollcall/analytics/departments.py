"""Department and site analytics: rollups, rolling rates, outlier detection and audit samples."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    date_from_unix_date,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    median,
    sha2,
    struct,
    unix_date,
)

from rollcall.functions.dates import month_start
from rollcall.functions.measures import (
    TOTAL_COLUMNS,
    attendance_basis_points,
    attendance_rate,
    mean_lateness,
    present_count,
    total_aggregates,
    sum_columns,
)
from rollcall.functions.ratios import percentage
from rollcall.operators.intervals import non_overlapping_start
from rollcall.operators.ranking import top_n_per_key
from rollcall.schemas import DATES, DEPARTMENTS, Star
from rollcall.sources.tables import read_star
from rollcall.star.joins import department_name, join_dimensions, totals_by


def attendance_rollup(star: Star) -> DataFrame:
    """Roll up attendance over the location and time hierarchies. Rolled-up columns are null.

    Facts are pre-aggregated per employee at the finest grain, then expanded to nine grouping sets.
    """
    location_cols = ["lokasi", "departemen"]
    time_cols = ["tahun", "kuartal"]
    grouping_sets = [
        location_cols[:i] + time_cols[:j] for i, j in product(range(3), repeat=2)
    ]
    return (
        join_dimensions(
            star, dates=time_cols, departments=["lokasi", department_name()]
        )
        .groupBy(*location_cols, *time_cols, "id_karyawan")
        .agg(*total_aggregates())
        .groupingSets(grouping_sets, *location_cols, *time_cols)
        .agg(
            *sum_columns(*TOTAL_COLUMNS),
            count_distinct("id_karyawan").alias("employees"),
        )
        .filter(col("total_absen") > 0)
        .select(
            *location_cols,
            *time_cols,
            "total_absen",
            "employees",
            attendance_rate(),
            mean_lateness(),
        )
    )


def rolling_attendance_rate(star: Star, window_days: int = 30) -> DataFrame:
    """Compute each department's rolling attendance rate and distinct employee count.

    Only days with facts are returned. To avoid exploding rows across the window, each employee
    emits +1 on entering it and -1 on leaving; the running sum is the exact distinct count.
    """
    day = unix_date("tanggal").alias("day")
    daily_df = totals_by(star, [DATES, DEPARTMENTS], [department_name(), day]).select(
        "departemen",
        "day",
        col("total_absen").alias("facts"),
        present_count().alias("present"),
    )

    def make_delta(day_col: str, delta: int) -> Column:
        return struct(col(day_col).alias("day"), lit(delta).alias("change"))

    # An employee's facts in one `window_days` bucket are close enough to merge into one interval.
    deltas_df = (
        join_dimensions(star, dates=[day], departments=[department_name()])
        .groupBy("departemen", "id_karyawan", floor(col("day") / window_days))
        .agg(F.min("day").alias("start"), (F.max("day") + window_days).alias("end"))
        .withColumn(
            "entry",
            non_overlapping_start(["departemen", "id_karyawan"], "start", "end"),
        )
        .select(
            "departemen", inline(array(make_delta("entry", 1), make_delta("end", -1)))
        )
    )

    cumulative_window = Window.partitionBy("departemen").orderBy("day")
    rolling_window = cumulative_window.rangeBetween(1 - window_days, Window.currentRow)
    return (
        daily_df.unionByName(deltas_df, allowMissingColumns=True)
        .groupBy("departemen", "day")
        .agg(*sum_columns("facts", "present", "change"))
        .withColumns(
            {
                "total_absen": F.sum("facts").over(rolling_window),
                "total_present": F.sum("present").over(rolling_window),
                "employees": F.sum("change").over(cumulative_window),
            }
        )
        .filter(isnotnull("facts"))
        .select(
            "departemen",
            date_from_unix_date("day").alias("tanggal"),
            "total_absen",
            "employees",
            percentage("total_present", "total_absen").alias("persentase_hadir"),
        )
    )


def unusual_attendance_days(star: Star, mad_threshold: int = 3) -> DataFrame:
    """Return workdays with attendance more than `mad_threshold` MADs below the department median.

    The median absolute deviation (MAD) is robust to outliers. Rates are computed in integer basis
    points, so the medians and the comparison are exact.
    """
    department_window = Window.partitionBy("departemen")
    rate_bps = col("points")
    median_bps = col("usual")
    mad_bps = col("spread")
    return (
        totals_by(
            star, [DATES, DEPARTMENTS], [department_name(), "tanggal", "hari_kerja"]
        )
        .filter("hari_kerja")
        .withColumn("points", attendance_basis_points())
        .withColumn("usual", median(rate_bps).over(department_window))
        .withColumn(
            "spread", median(F.abs(rate_bps - median_bps)).over(department_window)
        )
        .filter(rate_bps < median_bps - mad_threshold * mad_bps)
        .select(
            "departemen",
            "tanggal",
            "total_absen",
            (rate_bps / 100).alias("persentase_hadir"),
            (median_bps / 100).alias("median_rate"),
            (mad_bps / 100).alias("median_deviation"),
        )
    )


def audit_sample(star: Star, sample_size: int = 25, seed: str = "audit:") -> DataFrame:
    """Draw a stratified sample of up to `sample_size` facts per department and month, with weights.

    Facts are ranked by a hash of `seed` and the fact key, so the sample is reproducible.
    """
    strata_cols = ["departemen", "month_start"]
    sample_hash = sha2(concat(lit(seed), col("id_absensi").cast("string")), 256)
    facts_df = join_dimensions(
        star, dates=[month_start()], departments=[department_name()]
    ).select("id_absensi", *strata_cols, sample_hash.alias("ticket"))
    strata_totals_df = totals_by(
        star, [DATES, DEPARTMENTS], [department_name(), month_start()]
    )
    stratum_size = col("total_absen")
    return (
        top_n_per_key(facts_df, strata_cols, ["ticket"], sample_size, "draw_no")
        .join(strata_totals_df, strata_cols)
        .select(
            "id_absensi",
            *strata_cols,
            "draw_no",
            stratum_size.alias("stratum_rows"),
            (stratum_size / least(stratum_size, lit(sample_size))).alias("weight"),
        )
    )


def run_attendance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise attendance by site, department, year and quarter, with every subtotal."""
    return attendance_rollup(read_star(spark, data_dir))


def run_rolling_attendance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's rolling 30-day attendance rate and active employee count."""
    return rolling_attendance_rate(read_star(spark, data_dir))


def run_unusual_attendance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag workdays on which a department's attendance was abnormally low."""
    return unusual_attendance_days(read_star(spark, data_dir))


def run_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 25 facts per department and month for manual review."""
    return audit_sample(read_star(spark, data_dir))
