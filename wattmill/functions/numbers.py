"""Comparisons and ratios that tolerate floating-point rounding error.

A sum of doubles depends on summation order, and therefore on partitioning. Sums are rounded to a
fixed number of decimal places before they are ranked or compared with zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 1e-6


def rounded_sort_key(value: Column, decimals: int = 6) -> Column:
    """Return a sign-preserving sort key that is equal for values that agree to ``decimals`` places."""
    return F.rint(value * 10.0**decimals)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator rounds to zero at six decimal places."""
    return F.when(rounded_sort_key(denominator) != 0, numerator / denominator)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the bounds, preserving nulls, which ``least`` and ``greatest`` alone would skip."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )
