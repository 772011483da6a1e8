"""Two-way fixed effects model of lateness (employee + shift), fitted by least squares.

There are too many employee effects to solve for, so they are eliminated by demeaning within each
employee. That leaves one equation per shift. The conjugate gradient solver makes one Spark pass
over the employees per iteration, and needs at most about one iteration per shift.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    size,
    struct,
)

from rollcall.operators.frames import create_small_df
from rollcall.sources.scratch import materialize
from rollcall.sources.tables import read_star

# The solver stops when the residual's L1 norm is within the absolute tolerance (in minutes), or
# when only floating-point noise within the relative tolerance remains.
_TOLERANCE_MINUTES = 1e-5
_ROUNDING_EPSILON = 1e-13


def adjusted_shift_lateness(facts_df: DataFrame) -> DataFrame:
    """Return each shift's mean late minutes, both raw and adjusted as if all staff worked it."""
    totals_df = materialize(_employee_shift_totals(facts_df))
    employee_mean = _sum_over_cells(lambda cell: cell["minutes"]) / _sum_over_cells(
        lambda cell: cell["facts"]
    )
    shifts = (
        totals_df.select(employee_mean.alias("own_mean"), "cells")
        .select("own_mean", inline("cells"))
        .groupBy("id_shift")
        .agg(
            F.sum("facts").alias("facts"),
            F.sum("minutes").alias("minutes"),
            F.sum(col("minutes") - col("facts") * col("own_mean")).alias("excess"),
        )
        .collect()
    )
    shift_ids = [shift.id_shift for shift in shifts]
    counts, minutes, demeaned_minutes = (
        np.array([shift[name] for shift in shifts], float)
        for name in ("facts", "minutes", "excess")
    )

    multi_shift_df = totals_df.filter(size("cells") > 1)
    effects = _conjugate_gradients(
        lambda x: _explained_minutes(multi_shift_df, shift_ids, x),
        demeaned_minutes,
        counts,
    )
    mean_employee_effect = (minutes.sum() - counts @ effects) / max(counts.sum(), 1)
    return create_small_df(
        facts_df.sparkSession,
        (
            (
                shift.id_shift,
                shift.facts,
                shift.minutes / shift.facts,
                float(adjusted_mean),
            )
            for shift, adjusted_mean in zip(
                shifts, effects + mean_employee_effect, strict=True
            )
        ),
        "id_shift bigint, facts bigint, plain_mean double, adjusted_mean double",
    )


def _employee_shift_totals(facts_df: DataFrame) -> DataFrame:
    """Return one row per employee, with a `cells` array holding the totals of each shift worked."""
    return (
        facts_df.filter(isnotnull("terlambat_menit"))
        .groupBy("id_karyawan", "id_shift")
        .agg(count("*").alias("facts"), F.sum("terlambat_menit").alias("minutes"))
        .groupBy("id_karyawan")
        .agg(collect_list(struct("id_shift", "facts", "minutes")).alias("cells"))
        .select("cells")
    )


def _sum_over_cells(value_fn: Callable[[Column], Column]) -> Column:
    return aggregate("cells", lit(0.0), lambda acc, cell: acc + value_fn(cell))


def _explained_minutes(
    totals_df: DataFrame, shift_ids: list[int], effects: np.ndarray
) -> np.ndarray:
    """Return the total employee-demeaned late minutes that `effects` predicts for each shift."""
    effect_map = map_from_arrays(
        lit(shift_ids).cast("array<bigint>"), lit(effects.tolist())
    )
    weighted_sum = _sum_over_cells(
        lambda cell: cell["facts"] * effect_map[cell["id_shift"]]
    )
    mean_shift_effect = weighted_sum / _sum_over_cells(lambda cell: cell["facts"])
    predicted_minutes = col("facts") * (effect_map[col("id_shift")] - col("own_effect"))
    minutes_by_shift = dict(
        totals_df.select(mean_shift_effect.alias("own_effect"), "cells")
        .select("own_effect", inline("cells"))
        .groupBy("id_shift")
        .agg(F.sum(predicted_minutes))
        .collect()
    )
    return np.array([minutes_by_shift.get(shift_id, 0.0) for shift_id in shift_ids])


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve the positive semi-definite system matvec(x) = rhs with a diagonal `preconditioner`."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / preconditioner
    rho = residual @ direction
    tolerance = max(_TOLERANCE_MINUTES, _ROUNDING_EPSILON * np.abs(rhs).sum())
    while np.abs(residual).sum() > tolerance:
        product = matvec(direction)
        curvature = direction @ product
        if curvature <= _ROUNDING_EPSILON * (direction @ (preconditioner * direction)):
            break
        solution = solution + rho / curvature * direction
        residual = residual - rho / curvature * product
        rho, prev_rho = residual @ (residual / preconditioner), rho
        direction = residual / preconditioner + rho / prev_rho * direction
    return solution


def run_adjusted_shift_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shift's effect on lateness, controlling for the employees who work it."""
    return adjusted_shift_lateness(read_star(spark, data_dir).facts)
