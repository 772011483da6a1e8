"""Segment employees by clustering on their lateness, absence and overtime."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from rollcall.functions.status import ABSENT, LATE
from rollcall.schemas import EMPLOYEES
from rollcall.session import map_in_parallel
from rollcall.sources.scratch import materialize
from rollcall.sources.tables import read_star
from rollcall.star.joins import subtotals_by

PROFILE_FEATURES = ["late_share", "absent_share", "mean_overtime"]
# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def employee_profiles(facts_df: DataFrame) -> DataFrame:
    """Compute `PROFILE_FEATURES` for each employee in the fact table."""
    return subtotals_by(facts_df, [EMPLOYEES]).select(
        "id_karyawan",
        (col(LATE) / col("total_absen")).alias("late_share"),
        (col(ABSENT) / col("total_absen")).alias("absent_share"),
        zeroifnull(try_divide("overtime_minutes", "overtime_values")).alias(
            "mean_overtime"
        ),
    )


def employee_segments(facts_df: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each profile a `segment` using k-means on features scaled to unit variance."""
    profiles_df = materialize(employee_profiles(facts_df))
    stddevs = profiles_df.agg(
        *(
            when(F.min(feature) < F.max(feature), stddev_pop(feature))
            for feature in PROFILE_FEATURES
        )
    ).first()
    scaled_cols = [
        col(feature) / stddev
        for feature, stddev in zip(PROFILE_FEATURES, stddevs, strict=True)
        if stddev
    ]
    if not scaled_cols:
        return profiles_df.withColumn("segment", lit(0))

    features_df = profiles_df.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=50, predictionCol="segment"
        ).fit(features_df)

    models = map_in_parallel(facts_df.sparkSession, fit, _SEEDS).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def run_employee_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employees into four attendance segments."""
    return employee_segments(read_star(spark, data_dir).facts)
