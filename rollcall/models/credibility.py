"""A multiplicative model of a non-negative outcome: a base rate times one factor per feature.

Each factor is a feature value's observed-to-expected ratio given the earlier features, shrunk
towards 1 when data is sparse. The shrinkage is estimated by comparing between-group and
within-group variance (Bühlmann-Straub credibility). Factors are stored as DataFrames, so a
feature can have billions of distinct values. Unseen values get a factor of 1.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from rollcall.functions.measures import sum_columns
from rollcall.operators.frames import create_small_df
from rollcall.operators.joins import lookup
from rollcall.sources.scratch import materialize
from rollcall.sources.store import TableStore

_SUMMARY = "model"


@dataclass(frozen=True)
class CredibilityModel:
    base_rate: float
    factors: dict[str, DataFrame]

    @classmethod
    def fit(
        cls, df: DataFrame, outcome_col: str, features: Sequence[str], default: float
    ) -> "CredibilityModel":
        """Fit `features` in order from one scan of `df`. With no data, predict `default`."""
        outcome = col(outcome_col).cast("double")
        grouped_df = materialize(
            df.groupBy(*features).agg(
                count(outcome).alias("rows"),
                F.sum(outcome).alias("observed"),
                F.sum(outcome * outcome).alias("squares"),
            )
        )
        base_rate = grouped_df.agg(
            try_divide(F.sum("observed"), F.sum("rows"))
        ).first()[0]
        model = cls(default if base_rate is None else base_rate, {})
        for feature in features if base_rate else ():
            factors_df = _fit_factors(model.predict(grouped_df, "rate"), feature)
            model = cls(base_rate, {**model.factors, feature: factors_df})
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the expected outcome as the column `output_col`."""
        scored_df = df.withColumn(output_col, lit(self.base_rate))
        for feature, factors_df in self.factors.items():
            prediction = col(output_col) * coalesce("_factor", lit(1.0))
            scored_df = lookup(
                scored_df, factors_df.toDF(feature, "_factor"), feature, "left"
            )
            scored_df = scored_df.select(*df.columns, prediction.alias(output_col))
        return scored_df

    def save(self, store: TableStore) -> None:
        summary_df = create_small_df(
            store.spark,
            [(self.base_rate, list(self.factors))],
            "base_rate double, features array<string>",
        )
        tables = {
            f"factors_{feature}": factors_df
            for feature, factors_df in self.factors.items()
        }
        store.publish({_SUMMARY: summary_df, **tables})

    @classmethod
    def load(cls, store: TableStore) -> "CredibilityModel":
        snapshot = store.current()
        base_rate, features = snapshot.read(_SUMMARY).first()
        return cls(
            base_rate, {name: snapshot.read(f"factors_{name}") for name in features}
        )


def _fit_factors(grouped_df: DataFrame, feature: str) -> DataFrame:
    """Estimate a factor for each value of `feature`, given each group's current expected `rate`."""
    stats_df = materialize(
        grouped_df.filter(col("rate") > 0)
        .groupBy(feature)
        .agg(
            *sum_columns("rows", "observed"),
            F.sum(col("rows") * col("rate")).alias("expected"),
            F.sum(col("squares") / col("rate")).alias("scaled_squares"),
        )
    )
    within, between = _variance_components(stats_df)
    observed = col("observed")
    expected = col("expected")
    factor = (
        (observed * between + within) / (expected * between + within)
        if between
        else lit(1.0)
    )
    return stats_df.select(feature, factor.alias("factor"))


def _variance_components(stats_df: DataFrame) -> tuple[float, float]:
    """Estimate within-group variance (per unit of expected outcome) and between-group variance."""
    observed = col("observed")
    expected = col("expected")
    totals = stats_df.agg(
        count("*").alias("groups"),
        *sum_columns("rows", "observed", "expected", "scaled_squares"),
        F.sum(observed * observed / expected).alias("explained"),
        F.sum(expected * expected).alias("squared_weights"),
    ).first()
    if totals.groups < 2 or totals.rows == totals.groups:
        return 0.0, 0.0
    within_var = max(totals.scaled_squares - totals.explained, 0.0) / (
        totals.rows - totals.groups
    )
    between_sum_sq = totals.explained - totals.observed**2 / totals.expected
    weight = totals.expected - totals.squared_weights / totals.expected
    return (
        within_var,
        max(between_sum_sq - (totals.groups - 1) * within_var, 0.0) / weight,
    )
