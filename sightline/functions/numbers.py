"""Numeric expressions that handle non-finite values, division by zero and floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    floor,
    format_string,
    lit,
    rint,
    try_divide,
    when,
)

# Absolute tolerance for comparing computed values with each other or with a boundary.
TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def exact_mean(rating: Column) -> Column:
    """Compute the mean using decimal arithmetic. Values must be below 10^8.

    The last digits of a floating-point sum depend on row order. That is enough to shift a tree
    split or give a constant column nonzero variance, so features use this mean.
    """
    return avg(rating.cast("decimal(24,16)")).cast("double")


def exact_sum(rating: Column) -> Column:
    """Compute a decimal sum with the same precision as ``exact_mean``, for two-phase mean aggregation."""
    return F.sum(rating.cast("decimal(24,16)"))


def exact_quotient(total: Column, count: Column) -> Column:
    """Divide an ``exact_sum`` of ratings by their count. Equal means compare equal regardless of the counts."""
    return (total.cast("decimal(32,16)") / count).cast("double")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def format_two_decimals(value: Column) -> Column:
    """Format the value to two decimal places, rounding ties (within ``TOLERANCE``) to even."""
    scaled = value * 100
    midpoint = floor(scaled) + 0.5
    snapped = when(F.abs(scaled - midpoint) <= 100 * TOLERANCE, midpoint).otherwise(
        scaled
    )
    rounded = rint(snapped) / 100
    # Casting is much faster, so only fall back to format_string for values that don't fit the decimal type.
    return coalesce(
        rounded.try_cast("decimal(18,2)").cast("string"), format_string("%.2f", value)
    )
