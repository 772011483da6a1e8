"""Predict an employee's absence risk and late minutes for a scheduled shift.

Both models use only the weekday, employee and shift as features, all known at scheduling time.
The jobs train on the facts before a cutoff date, save the model, and score the remaining facts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from rollcall.functions.dates import date_literal
from rollcall.functions.status import ABSENT, has_status, is_present
from rollcall.models.credibility import CredibilityModel
from rollcall.operators.joins import lookup
from rollcall.schemas import Star
from rollcall.sources.scratch import materialize
from rollcall.sources.store import TableStore
from rollcall.sources.tables import read_star
from rollcall.star.joins import join_dimensions

CUTOFF = date(2024, 8, 1)
# Employee precedes shift so that employee effects aren't attributed to the shift.
FEATURES = ["hari", "id_karyawan", "id_shift"]
# Larger values are early arrivals that a terminal miscounted across midnight.
_MAX_PLAUSIBLE_LATE_MINUTES = 719


def absence_risk(star: Star, store: TableStore, cutoff: date = CUTOFF) -> DataFrame:
    """Return facts on or after `cutoff` with their absence label and predicted probability."""
    facts_df = _matched_facts(star).withColumn("absent", has_status(ABSENT).cast("int"))
    scored_df = _train_and_score(facts_df, "absent", "risk", 0.5, store, cutoff)
    return scored_df.withColumn("risk", least("risk", lit(1.0)))


def expected_lateness(
    star: Star, store: TableStore, cutoff: date = CUTOFF
) -> DataFrame:
    """Return plausible arrivals on or after `cutoff` with actual and predicted late minutes."""
    is_plausible = col("terlambat_menit").between(0, _MAX_PLAUSIBLE_LATE_MINUTES)
    facts_df = _matched_facts(star).filter(is_present() & is_plausible)
    return _train_and_score(
        facts_df, "terlambat_menit", "predicted_minutes", 0.0, store, cutoff
    )


def _matched_facts(star: Star) -> DataFrame:
    """Return the facts that match all four dimensions.

    The few unknown employees can be broadcast for an anti join, whereas joining the full employee
    dimension would require a shuffle.
    """
    employee_ids_df = star.facts.select("id_karyawan").distinct()
    unmatched_df = materialize(
        employee_ids_df.join(star.employees, "id_karyawan", "left_anti")
    )
    facts_df = join_dimensions(
        star, dates=["tanggal", "hari"], shifts=[], departments=[]
    )
    return lookup(facts_df, unmatched_df, "id_karyawan", "left_anti")


def _train_and_score(
    facts_df: DataFrame,
    label_col: str,
    prediction_col: str,
    default: float,
    store: TableStore,
    cutoff: date,
) -> DataFrame:
    is_before_cutoff = col("tanggal") < date_literal(cutoff)
    CredibilityModel.fit(
        facts_df.filter(is_before_cutoff), label_col, FEATURES, default
    ).save(store)
    holdout_df = facts_df.filter(~is_before_cutoff).select(
        "id_absensi", "tanggal", *FEATURES, label_col
    )
    scored_df = CredibilityModel.load(store).predict(holdout_df, prediction_col)
    return scored_df.select(
        "id_absensi", "id_karyawan", "tanggal", label_col, prediction_col
    )


def run_absence_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train and apply the absence risk model, used to plan shift coverage."""
    return absence_risk(
        read_star(spark, data_dir), TableStore(spark, output_dir), cutoff
    )


def run_late_minutes_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train and apply a model that predicts late minutes by employee, weekday and shift."""
    return expected_lateness(
        read_star(spark, data_dir), TableStore(spark, output_dir), cutoff
    )
