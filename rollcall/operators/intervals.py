"""Count distinct keys across overlapping intervals without a distinct count per point."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest


def non_overlapping_start(keys: Sequence[str], start_col: str, end_col: str) -> Column:
    """Return a half-open interval's start, advanced past earlier intervals with the same key.

    The trimmed intervals of a key are disjoint and cover the same points as the originals, so a
    plain count at any point equals the distinct key count. The result is at least `end_col` for a
    fully covered interval. Reduce each key to a bounded number of intervals first.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(start_col, end_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return greatest(start_col, F.max(end_col).over(preceding_window))
