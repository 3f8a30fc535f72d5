"""Exact quantiles from value counts, and cheaper approximate quantiles from sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from sightline.functions.columns import quote_column_name
from sightline.operators.ordering import with_running_total
from sightline.workspace import stage

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return a staged table of each distinct non-null ``value`` and its ``count`` per group.

    Quantiles, histograms and densities are all derived from these counts, so the input is scanned
    once and skewed values add no extra cost.
    """
    non_null_df = df.na.drop(subset=[column, *group_cols])
    count_expr = F.sum(weight) if weight else count("*")
    return stage(
        non_null_df.groupBy(*group_cols, col(column).alias("value")).agg(
            count_expr.alias("count")
        ),
        "value_counts",
    )


def exact_quantiles(
    counts_df: DataFrame,
    quantiles: Mapping[str, float],
    group_cols: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with a column per named quantile, plus any extra aggregates over ``counts_df``.

    Quantile p is the value at position p * (n - 1) of the sorted values, interpolated linearly.
    Unlike the built-in ``percentile``, this does not need a group's distinct values to fit in one task.
    """
    cumulative_df = with_running_total(counts_df, col("count"), ["value"], group_cols)
    return cumulative_df.groupBy(*group_cols).agg(
        *(_quantile(p).alias(name) for name, p in quantiles.items()), *aggregates
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each column's percentiles with a relative rank error of at most ``rank_error``.

    All columns are sketched in a single pass, and only the sketches are shuffled.
    """
    probabilities = lit([percentile / 100 for percentile in percentiles])
    sketches = [
        struct(
            lit(name).alias("column_name"),
            count(quote_column_name(name)).alias("present"),
            percentile_approx(
                col(quote_column_name(name)).cast("double"),
                probabilities,
                round(4 / rank_error),
            ).alias("estimates"),
        )
        for name in columns
    ]
    return (
        df.agg(array(*sketches).alias("columns"))
        .select(inline("columns"))
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percent"))
        .select(
            "column_name",
            "percent",
            "present",
            get("estimates", "place").alias("estimate"),
        )
    )


def _quantile(p: float) -> Column:
    position = (col("group_total") - 1) * p
    lower = F.max(when(col("total_before") <= floor(position), col("value")))
    upper = F.max(when(col("total_before") <= ceil(position), col("value")))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
