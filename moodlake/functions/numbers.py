"""Exact arithmetic on counts, to avoid floating-point rounding errors in metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EIGHTEEN_DIGITS = 10**18


def wide(count: Column) -> Column:
    """Cast a count to decimal so that multiplying two counts cannot overflow."""
    return count.cast("decimal(19,0)")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exact ratio of two integers, rounded half away from zero, or null if undefined."""
    return F.round(F.try_divide(wide(numerator), wide(denominator)), scale)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for non-negative fractions from the integer part and 36 decimal places.

    Distinct fractions with denominators below 10^18 differ within that precision, whereas they can round
    to the same double once the counts exceed about 10^8.
    """
    key_parts = []
    remainder = wide(numerator)
    for _ in range(3):
        key_parts.append(F.call_function("div", remainder, wide(denominator)))
        remainder = (remainder % wide(denominator)) * F.lit(_EIGHTEEN_DIGITS)
    return F.array(*key_parts)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite, preserving nulls. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    return F.when(~F.isnan(value), value)
