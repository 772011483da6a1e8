"""Employee analytics: lateness rankings, absence streaks and tenure cohorts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    months_between,
    trunc,
    when,
)

from rollcall.functions.dates import month_start
from rollcall.functions.measures import total_aggregates, sum_columns
from rollcall.functions.ratios import percentage
from rollcall.functions.status import ABSENT, LATE, has_status
from rollcall.operators.ranking import top_n_per_key
from rollcall.schemas import Star
from rollcall.sources.scratch import materialize
from rollcall.sources.tables import read_star
from rollcall.star.joins import department_name, employee_days, join_dimensions


def top_late_per_department(star: Star, n: int = 20) -> DataFrame:
    """Return the top `n` employees by late minutes per department and month, with their share."""
    keys = ["departemen", "month_start"]
    facts_df = join_dimensions(
        star, dates=[month_start()], departments=[department_name()]
    )
    late_df = facts_df.filter(col("terlambat_menit") > 0)
    employee_totals_df = materialize(
        late_df.groupBy(*keys, "id_karyawan").agg(
            count("*").alias("late_facts"),
            F.sum("terlambat_menit").alias("late_minutes"),
        )
    )
    totals_df = employee_totals_df.groupBy(*keys).agg(
        F.sum("late_minutes").alias("group_minutes")
    )
    return (
        top_n_per_key(
            employee_totals_df, keys, [desc("late_minutes"), "id_karyawan"], n, "row_no"
        )
        .join(totals_df, keys)
        .select(
            *keys,
            "row_no",
            "id_karyawan",
            "late_facts",
            "late_minutes",
            percentage("late_minutes", "group_minutes").alias("share_pct"),
        )
    )


def absence_streaks(star: Star, min_days: int = 3) -> DataFrame:
    """Find streaks of unexcused absence lasting at least `min_days` consecutive recorded days.

    Days without a fact, such as weekends, neither extend nor end a streak.
    """
    is_absent, day = col("absent"), col("tanggal")
    preceding_window = (
        Window.partitionBy("id_karyawan")
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The window excludes the current row, so the day that ends a streak is grouped with it.
    return (
        employee_days(star, has_status(ABSENT).alias("absent"))
        .withColumn("run", count_if(~is_absent).over(preceding_window))
        .groupBy("id_karyawan", "run")
        .agg(
            F.min(when(is_absent, day)).alias("first_day"),
            F.max(when(is_absent, day)).alias("last_day"),
            count_if(is_absent).alias("absent_days"),
            F.max(when(~is_absent, day)).alias("next_recorded_day"),
        )
        .filter(col("absent_days") >= min_days)
        .drop("run")
    )


def tenure_cohorts(star: Star) -> DataFrame:
    """Compute absence and lateness rates by contract type, hire month and months of tenure."""
    cohort_keys = ["status_kerja", "join_month"]
    employees_df = star.employees.select(
        "id_karyawan", "status_kerja", trunc("join_date", "month").alias("join_month")
    )
    cohort_sizes_df = employees_df.groupBy(*cohort_keys).agg(
        count("*").alias("cohort_size")
    )
    tenure = (
        months_between("month_start", "join_month").cast("int").alias("tenure_months")
    )
    return (
        join_dimensions(star, dates=[month_start()])
        .groupBy("id_karyawan", "month_start")
        .agg(*total_aggregates())
        .join(employees_df, "id_karyawan")
        .groupBy(*cohort_keys, tenure)
        .agg(count("*").alias("employees"), *sum_columns("total_absen", ABSENT, LATE))
        .join(cohort_sizes_df, cohort_keys)
        .select(
            *cohort_keys,
            "tenure_months",
            "cohort_size",
            "employees",
            "total_absen",
            percentage(ABSENT, "total_absen").alias("absent_pct"),
            percentage(LATE, "total_absen").alias("late_pct"),
        )
    )


def run_top_late_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 employees by late minutes in each department and month."""
    return top_late_per_department(read_star(spark, data_dir))


def run_absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every streak of three or more unexcused absences."""
    return absence_streaks(read_star(spark, data_dir))


def run_tenure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the absence and lateness rates of hiring cohorts by tenure."""
    return tenure_cohorts(read_star(spark, data_dir))
