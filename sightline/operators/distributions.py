"""Aggregations for histograms, density curves, box plots, bar charts and scatter plots."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from sightline.functions.numbers import TOLERANCE
from sightline.operators.joins import join_lookup
from sightline.operators.ordering import with_row_number
from sightline.operators.profiling import sample_statistics
from sightline.operators.quantiles import QUARTILES, exact_quantiles, value_counts
from sightline.workspace import stage

RATING_BINS = 30
ACTIVITY_BINS = 40
DENSITY_POINTS = 200
NEGLIGIBLE_DENSITY = 1e-12
WHISKER_IQR_MULTIPLIER = 1.5


def histogram(counts: DataFrame, num_bins: int) -> DataFrame:
    """Aggregate value counts into equal-width bins, including empty bins.

    The bins span the minimum to the maximum value, and the last includes its upper edge. A single
    distinct value is centred in a range of width 1. Empty input produces no bins.
    """
    low, high = counts.agg(F.min("value"), F.max("value")).first()
    all_bins = counts.sparkSession.range(
        0, 0 if low is None else num_bins, numPartitions=1
    )
    if low == high:
        low, high = (low or 0) - 0.5, (high or 0) + 0.5
    bin_index = floor((col("value") - float(low)) * num_bins / (high - low) + TOLERANCE)
    binned = counts.select(least(bin_index, lit(num_bins - 1)).alias("id"), "count")
    totals = (
        binned.unionByName(all_bins.withColumn("count", lit(0)))
        .groupBy("id")
        .agg(F.sum("count").alias("visits"))
    )
    return totals.select(
        col("id").cast("int").alias("bin"),
        (col("id") * float(high - low) / num_bins + low).alias("bin_low"),
        ((col("id") + 1) * float(high - low) / num_bins + low).alias("bin_high"),
        "visits",
    )


def density(
    counts: DataFrame, num_points: int = DENSITY_POINTS, num_bins: int = RATING_BINS
) -> DataFrame:
    """Estimate a Gaussian kernel density from value counts on a uniform grid, using Scott's bandwidth.

    ``height`` is the density scaled to a histogram with ``num_bins`` bins. Each task aggregates its
    values' kernels over its own copy of the grid. The result is empty for fewer than two distinct values.
    """
    stats = counts.agg(
        *(expr.alias(name) for name, expr in sample_statistics(counts).items())
    ).first()
    if stats.low == stats.high:
        return counts.limit(0).selectExpr(
            "0 AS point", "0D AS x", "0D AS density", "0D AS height"
        )
    value_range = stats.high - stats.low
    bandwidth = stats.stddev * stats.visits**-0.2
    x = col("point") * float(value_range) / (num_points - 1) + stats.low
    distance = (x - col("value")) / bandwidth
    estimate = F.sum(col("count") * exp(-distance * distance / 2)) / (
        stats.visits * bandwidth * math.sqrt(2 * math.pi)
    )
    curve = (
        counts.withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
        .groupBy("point")
        .agg(
            when(estimate >= NEGLIGIBLE_DENSITY, estimate)
            .otherwise(0.0)
            .alias("density")
        )
    )
    height = col("density") * stats.visits * value_range / num_bins
    return curve.select("point", x.alias("x"), "density", height.alias("height"))


def box_statistics(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute exact quartiles, whisker endpoints and outlier counts for each non-null group."""
    counts = value_counts(df, value_col, [group_col])
    quartiles = stage(exact_quantiles(counts, QUARTILES, [group_col]), "boxes")
    value = col("value")
    fence_offset = (col("q3") - col("q1")) * WHISKER_IQR_MULTIPLIER + TOLERANCE
    is_low_outlier = value < col("q1") - fence_offset
    is_high_outlier = value > col("q3") + fence_offset
    inlier_value = when(~is_low_outlier & ~is_high_outlier, value)
    return (
        join_lookup(counts, quartiles, group_col, "inner")
        .groupBy(group_col, *QUARTILES)
        .agg(
            F.sum("count").alias("visits"),
            least("q1", F.min(inlier_value)).alias("whisker_low"),
            greatest("q3", F.max(inlier_value)).alias("whisker_high"),
            F.sum(when(is_low_outlier, col("count")).otherwise(0)).alias(
                "outliers_low"
            ),
            F.sum(when(is_high_outlier, col("count")).otherwise(0)).alias(
                "outliers_high"
            ),
        )
        .select(
            group_col,
            "visits",
            *QUARTILES,
            "whisker_low",
            "whisker_high",
            "outliers_low",
            "outliers_high"
        )
    )


def ranked_counts(df: DataFrame, column: str) -> DataFrame:
    """Count ``visits`` per non-null value and assign a ``rank``, starting at 1 for the most frequent."""
    counts = value_counts(df, column).toDF(column, "visits")
    ranked = with_row_number(counts, "rank", [desc("visits"), column])
    return ranked.withColumn("rank", (col("rank") + 1).cast("int"))


def visits_by_user_activity(visits: DataFrame) -> DataFrame:
    """Count visits by their user's total visit count, without joining the totals back to the visits."""
    return value_counts(
        visits.groupBy("user_id").agg(count("*").alias("visits")),
        "visits",
        weight="visits",
    )


def ratings_by_popularity(visits: DataFrame) -> DataFrame:
    """Count visits per distinct pair of rating and popularity (the attraction's total visit count)."""
    rating_counts = value_counts(visits, "rating", ["attraction_id"]).withColumnRenamed(
        "value", "rating"
    )
    popularity = rating_counts.groupBy("attraction_id").agg(
        F.sum("count").alias("popularity")
    )
    points = join_lookup(rating_counts, popularity, "attraction_id", "inner")
    return points.groupBy("popularity", "rating").agg(F.sum("count").alias("visits"))
