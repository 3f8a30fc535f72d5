"""Pearson correlation for every pair of columns, using pairwise-complete observations.

One built-in aggregate per pair would mean hundreds of aggregates, far beyond Spark's codegen limits.
Instead, each task computes partial moments with matrix products, and Spark merges the results.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    try_subtract,
    when,
)
from pyspark.sql.types import LongType

from sightline.functions.arrow import to_numpy
from sightline.functions.columns import columns_of_type, quote_column_name

_MOMENTS_SCHEMA = "a int, b int, n double, mean_a double, mean_b double, squares_a double, squares_b double, products double"


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the complete observation count ``pairs`` and correlation ``r`` for each ordered column pair.

    ``r`` is null if either column is constant over those observations. ``df`` is read twice, so stage it.
    """
    num_columns = len(columns)
    values = _shift_and_cast_to_double(df.select(*map(quote_column_name, columns)))
    # An all-null row doesn't affect the moments, but ensures an empty input still reports every pair.
    null_row = df.sparkSession.range(0, 1, numPartitions=1).select(
        *[lit(None).cast("double")] * num_columns
    )
    moments = values.union(null_row).mapInArrow(
        lambda batches: _compute_partition_moments(batches, num_columns),
        _MOMENTS_SCHEMA,
    )

    n = col("n")
    pair_window = Window.partitionBy("a", "b")
    shifted = moments.withColumns(
        {
            mean_col: col(mean_col)
            - F.max(struct(n, mean_col)).over(pair_window)[mean_col]
            for mean_col in ("mean_a", "mean_b")
        }
    )

    def merge_moments(
        moment_col: str, left_mean_col: str, right_mean_col: str
    ) -> Column:
        between_partitions = F.sum(
            n * col(left_mean_col) * col(right_mean_col)
        ) - try_divide(
            F.sum(n * col(left_mean_col)) * F.sum(n * col(right_mean_col)), F.sum(n)
        )
        return F.sum(moment_col) + between_partitions

    denominator = sqrt(merge_moments("squares_a", "mean_a", "mean_a")) * sqrt(
        merge_moments("squares_b", "mean_b", "mean_b")
    )
    r = greatest(
        lit(-1.0),
        least(lit(1.0), merge_moments("products", "mean_a", "mean_b") / denominator),
    )
    upper_triangle = shifted.groupBy("a", "b").agg(
        F.sum(n).cast("long").alias("pairs"),
        when(denominator > 0, when(expr("a = b"), 1.0).otherwise(r)).alias("r"),
    )
    column_names = lit(list(columns))
    full_matrix = upper_triangle.selectExpr(
        "explode(array_distinct(array(array(a, b), array(b, a)))) AS pair", "pairs", "r"
    )
    return full_matrix.select(
        column_names[col("pair")[0]].alias("column_a"),
        column_names[col("pair")[1]].alias("column_b"),
        "pairs",
        "r",
    )


def _shift_and_cast_to_double(df: DataFrame) -> DataFrame:
    """Cast all columns to double, first centring 64-bit ids on their midpoint to avoid precision loss."""
    long_columns = columns_of_type(df, LongType)
    midpoint_exprs = [
        f"min({quote_column_name(name)}) DIV 2 + max({quote_column_name(name)}) DIV 2"
        for name in long_columns
    ]
    shifts = (
        dict(zip(long_columns, df.selectExpr(*midpoint_exprs).first()))
        if long_columns
        else {}
    )
    return df.select(
        *(
            coalesce(
                try_subtract(quote_column_name(name), lit(shifts.get(name) or 0)).cast(
                    "double"
                ),
                col(quote_column_name(name)) - float(shifts.get(name) or 0),
            ).alias(f"column_{index}")
            for index, name in enumerate(df.columns)
        )
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], num_columns: int
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's moments. Matrix entry [a, b] describes column a over rows where b is also present.

    Rows with the same null pattern are centred together and merged using the update formula of Chan,
    Golub and LeVeque (1979), which keeps a constant column's sum of squares at exactly zero.
    """
    n, mean, sum_squares, sum_products = np.zeros((4, num_columns, num_columns))
    for batch in batches:
        for block in _group_by_null_pattern(
            np.column_stack([to_numpy(column) for column in batch.columns])
        ):
            is_present = ~np.isnan(block[0])
            pair_mask = np.outer(is_present, is_present)
            block[:, ~is_present] = 0.0
            block_mean = block[0] + (block - block[0]).mean(axis=0)
            block -= block_mean
            gram = block.T @ block
            weight = pair_mask * len(block) / (n + len(block))
            delta = block_mean[:, None] - mean
            sum_squares += (
                pair_mask * np.diag(gram)[:, None] + delta * delta * n * weight
            )
            sum_products += gram + delta * delta.T * n * weight
            mean += delta * weight
            n += pair_mask * len(block)
    a, b = (index.astype(np.int32) for index in np.triu_indices(num_columns))
    yield pa.record_batch(
        [
            a,
            b,
            n[a, b],
            mean[a, b],
            mean[b, a],
            sum_squares[a, b],
            sum_squares[b, a],
            sum_products[a, b],
        ],
        names=["a", "b", "n", "mean_a", "mean_b", "squares_a", "squares_b", "products"],
    )


def _group_by_null_pattern(values: np.ndarray) -> list[np.ndarray]:
    null_masks = np.packbits(np.isnan(values), axis=1)
    order = np.lexsort(null_masks.T)
    return np.split(
        values[order],
        np.flatnonzero(np.diff(null_masks[order], axis=0).any(axis=1)) + 1,
    )
