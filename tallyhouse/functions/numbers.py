"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

# Smaller magnitudes are treated as floating-point error, which varies with summation order.
EPSILON = 1e-9


def total(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with exactly 0."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))


def ratio_to_two_places(numerator: Column, denominator: Column) -> Column:
    """Round a count ratio to two decimals, using integer math so ties round away from zero."""
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    return when(
        denominator > 0,
        integer_divide(200 * numerator + rounding_offset, 2 * denominator) / 100,
    )
