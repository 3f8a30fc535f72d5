"""Expressions over factor vectors held as ``array<double>``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    lit,
    nanvl,
    signum,
    sqrt,
    transform,
    when,
    zip_with,
)

from sightline.functions.numbers import is_finite

# Replacement values for NaN and infinite factors.
NAN_REPLACEMENT = 1e-8
INFINITY_REPLACEMENT = 1e8


def dot(left: Column, right: Column) -> Column:
    """Return the dot product, or null if either vector is null."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def norm(vector: Column) -> Column:
    return sqrt(dot(vector, vector))


def sanitize(vector: Column) -> Column:
    """Replace NaN and infinite elements with finite values, leaving other elements unchanged."""

    def replace_non_finite(element: Column) -> Column:
        bounded = when(is_finite(element), element).otherwise(
            signum(element) * INFINITY_REPLACEMENT
        )
        return nanvl(bounded, lit(NAN_REPLACEMENT))

    # Fast path: nearly all vectors are finite, and array_min/array_max use codegen while lambdas are interpreted.
    all_finite = is_finite(array_max(vector)) & is_finite(array_min(vector))
    return when(all_finite, vector).otherwise(transform(vector, replace_non_finite))
