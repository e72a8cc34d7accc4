"""Exact decimal arithmetic for the report percentages and means.

Spark's decimal division keeps a bounded number of digits, so rounding its
result to 4 places can round twice and land on the wrong neighbour. Ratios
here are computed on scaled integers instead: for non-negative ``a`` and
``b``, ``a / b`` rounded half away from zero to ``p`` places is
``floor((2 * a * 10^p + b) / (2 * b))`` units of ``10^-p``. The floor of an
exact quotient is taken as ``(x - x % y) / y``, which Spark computes without
rounding because the division is exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(x: Column, y: Column) -> Column:
    """``floor(x / y)`` for non-negative decimals, computed exactly."""
    return ((x - x % y) / y).cast("decimal(38,0)")


def round_ratio(numerator: Column, denominator: Column, places: int, precision: int,
                multiplier: int = 1) -> Column:
    """``numerator x multiplier / denominator`` rounded once, half away from zero.

    Typed ``decimal(precision, places)``; null when the denominator is null or
    0, and null when the rounded value does not fit the type.
    """
    a = F.abs(numerator)
    b = F.abs(denominator)
    units = floor_div(a * F.lit(2 * multiplier * 10 ** places) + b, b * F.lit(2))
    negative = (numerator < 0) != (denominator < 0)
    # Units beyond decimal(precision, 0) cannot fit the result and become null; narrowing
    # first keeps the scaling multiplication exact (no precision-loss rescaling).
    signed = F.when(negative, -units).otherwise(units).try_cast(f"decimal({precision},0)")
    value = signed * F.lit(Decimal(1).scaleb(-places))
    return F.when(b != 0, value.try_cast(f"decimal({precision},{places})"))


def percent(numerator: Column, denominator: Column, places: int = 4, precision: int = 10) -> Column:
    """``numerator / denominator x 100`` rounded once, half away from zero."""
    return round_ratio(numerator, denominator, places, precision, multiplier=100)


def mean(total: Column, count: Column, places: int, precision: int) -> Column:
    """The exact mean ``total / count`` rounded half away from zero."""
    return round_ratio(total, count.cast("decimal(20,0)"), places, precision)
