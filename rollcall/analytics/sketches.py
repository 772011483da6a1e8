"""Approximate aggregations that use small, mergeable sketches to avoid a full shuffle."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
)

from rollcall.functions.dates import month_start
from rollcall.functions.status import is_present
from rollcall.operators.frames import shuffle_partitions
from rollcall.schemas import Star
from rollcall.sources.store import publish_table
from rollcall.sources.tables import read_raw, read_star
from rollcall.star.joins import department_name, join_dimensions

PERCENTILES = (50, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def approx_lateness_percentiles(star: Star) -> DataFrame:
    """Estimate the median and tail percentiles of late minutes per department and shift."""
    estimates = percentile_approx(
        "terlambat_menit",
        [percentile / 100 for percentile in PERCENTILES],
        _PERCENTILE_ACCURACY,
    )
    return (
        join_dimensions(star, shifts=["kode_shift"], departments=[department_name()])
        .filter(col("terlambat_menit") > 0)
        .groupBy("departemen", "kode_shift")
        .agg(
            count("*").alias("late_facts"),
            *(
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def presence_sketches(star: Star) -> DataFrame:
    """Build a HyperLogLog sketch of the employees present in each department and month."""
    return (
        join_dimensions(star, dates=[month_start()], departments=[department_name()])
        .filter(is_present())
        .groupBy("departemen", "month_start")
        .agg(
            count("*").alias("present_facts"),
            hll_sketch_agg("id_karyawan", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def approx_active_employees(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct employees over a department and month cube."""
    return sketches_df.cube("departemen", "month_start").agg(
        F.sum("present_facts").alias("present_facts"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("employees"),
    )


def approx_frequent_numbers(
    attendance_df: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Find employee numbers in at least 1 / `inverse_support` of the records with a non-null `nip`.

    A frequent-items sketch yields at most 2 * `inverse_support` candidates, with no false
    negatives. A second scan counts only those, so counts are exact and the long tail is never
    shuffled.
    """
    numbers_df = attendance_df.select("nip").filter(isnotnull("nip"))
    # A single task merges the partial sketches, so their number must not grow with the file count.
    num_partitions = shuffle_partitions(numbers_df.sparkSession)
    sketch_df = numbers_df.coalesce(num_partitions).freqItems(
        ["nip"], support=0.5 / inverse_support
    )
    candidates_df = sketch_df.select(explode("nip_freqItems").alias("suspect"))
    return (
        numbers_df.join(broadcast(candidates_df), col("nip") == col("suspect"), "left")
        .groupBy(col("suspect").alias("nip"))
        .agg(count("*").alias("estimated_records"))
        .withColumn(
            "total_records", F.sum("estimated_records").over(Window.partitionBy())
        )
        .filter(
            isnotnull("nip")
            & (col("estimated_records") * inverse_support >= col("total_records"))
        )
    )


def run_approx_lateness_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail lateness, which the mean does not capture."""
    return approx_lateness_percentiles(read_star(spark, data_dir))


def run_approx_active_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish sketches per department and month, then estimate active employees from them."""
    sketches_df = presence_sketches(read_star(spark, data_dir))
    return approx_active_employees(
        publish_table(sketches_df, output_dir, "presence_sketches")
    )


def run_approx_frequent_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shared, guest and stuck cards by their disproportionate share of the records."""
    return approx_frequent_numbers(read_raw(spark, data_dir).attendance)
