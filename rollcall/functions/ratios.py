"""Exactly rounded ratios of integers, with halves rounded away from zero.

Floating point can misround ties: 23 of 160 is 14.375 percent, yet rounds to 14.37 as a double.
Integer arithmetic avoids this and is much cheaper than high-precision decimals.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, when

from rollcall.functions.columns import ColumnOrName, as_column


def scaled_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Round `scale * numerator / denominator` to an integer; null unless `denominator` > 0."""
    scaled = as_column(numerator).cast("bigint") * (2 * scale)
    divisor = as_column(denominator).cast("bigint")
    divisor = when(divisor > 0, divisor)
    rounding_offset = when(scaled < 0, -divisor).otherwise(divisor)
    return call_function("div", scaled + rounding_offset, divisor * 2)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int = 1
) -> Column:
    return scaled_ratio(numerator, denominator, 10**decimals) / 10**decimals


def basis_points(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio in integer basis points, so downstream arithmetic stays exact."""
    return scaled_ratio(numerator, denominator, 10_000)


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage rounded to two decimal places."""
    return basis_points(numerator, denominator) / 100
