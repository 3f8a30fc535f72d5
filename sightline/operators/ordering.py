"""Deduplication, top-N ranking, row numbering and running totals that avoid sorting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from sightline.functions.columns import columns_of_type, quote_column_name
from sightline.limits import SINGLE_TASK_BYTES, fits_within_limit
from sightline.operators.joins import join_lookup
from sightline.workspace import stage

Order = Sequence[str | Column]


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key, plus any aggregates over all rows with that key.

    ``order_by`` must have no ties within a key. Partial aggregation means each task shuffles at most
    one row per key.
    """
    value_cols = [quote_column_name(name) for name in df.columns if name != key]
    fixed_width_cols = columns_of_type(
        df, NumericType, BooleanType, DateType, TimestampType
    )
    if len(order_by) == 1 and fixed_width_cols == df.columns:
        # Separate fixed-width buffers allow a hash aggregate and column pruning; a struct forces a sort.
        first_exprs = [
            expr(f"min_by({name}, {quote_column_name(order_by[0])}) AS {name}")
            for name in value_cols
        ]
        first_df = df.groupBy(key).agg(*first_exprs, *aggregates)
    else:
        first_struct = min_by(struct(*value_cols), struct(*order_by)).alias("_first")
        first_df = (
            df.groupBy(key)
            .agg(first_struct, *aggregates)
            .select("*", "_first.*")
            .drop("_first")
        )
    return first_df.selectExpr(
        *map(quote_column_name, dict.fromkeys([*df.columns, *first_df.columns]))
    )


def rank_top_n(df: DataFrame, n: int, order_by: Order) -> DataFrame:
    """Return the top ``n`` rows with a leading 1-based ``rank`` column. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Order,
    group_cols: Sequence[str] = (),
    range_expr: Column | None = None,
) -> DataFrame:
    """Add consecutive 0-based row numbers per group. ``order_by`` must have no ties. See ``with_running_total``."""
    numbered_df = with_running_total(df, lit(1), order_by, group_cols, range_expr)
    return numbered_df.withColumnRenamed("total_before", output_col).drop("group_total")


def with_running_total(
    df: DataFrame,
    weight: Column,
    order_by: Order,
    group_cols: Sequence[str] = (),
    range_expr: Column | None = None,
) -> DataFrame:
    """Add ``total_before``, the sum of ``weight`` over the group's preceding rows, and ``group_total``.

    Input too large for one task is range-partitioned on the sort order. Each range is summed
    independently, then offset by the totals of the preceding ranges. Range boundaries are sampled
    unless ``range_expr`` is given, which must be non-decreasing in the sort order.

    ``df`` is scanned more than once, so stage it first. Group columns must not be null.
    """
    if fits_within_limit(df, SINGLE_TASK_BYTES):
        return df.withColumns(_running_total_columns(weight, order_by, group_cols))
    if range_expr is None:
        ranged_df = stage(
            df.repartitionByRange(*group_cols, *order_by).withColumn(
                "_range", spark_partition_id()
            ),
            "ranges",
        )
    else:
        ranged_df = df.withColumn("_range", range_expr)
    range_totals_df = ranged_df.groupBy(*group_cols, "_range").agg(
        F.sum(weight).alias("_size")
    )
    offsets_df = stage(
        range_totals_df.withColumns(
            _running_total_columns(col("_size"), ["_range"], group_cols)
        ).drop("_size"),
        "range_offsets",
    )
    local_totals_df = ranged_df.withColumn(
        "_within",
        _running_total_columns(weight, order_by, [*group_cols, "_range"])[
            "total_before"
        ],
    )
    joined_df = join_lookup(
        local_totals_df, offsets_df, [*group_cols, "_range"], "inner"
    )
    return joined_df.withColumn("total_before", expr("total_before + _within")).drop(
        "_range", "_within"
    )


def _running_total_columns(
    weight: Column, order_by: Order, group_cols: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "total_before": F.sum(weight).over(cumulative_window) - weight,
        "group_total": F.sum(weight).over(full_window),
    }
