"""Data quality metrics: table shape, null counts, rating statistics, join coverage and dropped rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    posexplode,
    sqrt,
    struct,
    try_divide,
)

from sightline.functions.columns import quote_column_name
from sightline.operators.cleaning import (
    KEY_FIELDS,
    all_not_null,
    deduplicate_transactions,
    with_visit_date,
)
from sightline.operators.master import MASTER_LINKS, Tables, build_master, describe
from sightline.operators.ordering import rank_top_n
from sightline.operators.quantiles import QUARTILES, exact_quantiles, value_counts
from sightline.operators.splits import is_test_row
from sightline.sources.csv_files import markers_to_nulls
from sightline.workspace import stage


def summarize(master_df: DataFrame) -> DataFrame:
    """Return one row with the row count, column count and exact distinct user and attraction counts."""
    return master_df.agg(
        F.count("*").alias("visits"),
        lit(len(master_df.columns)).alias("column_count"),
        count_distinct("user_id").alias("distinct_users"),
        count_distinct("attraction_id").alias("distinct_attractions"),
    )


def estimate_distinct_counts(
    visits_df: DataFrame, group_col: str, precision_bits: int = 14
) -> DataFrame:
    """Count visits and estimate distinct users and attractions per ``group_col`` value and overall ('all').

    HyperLogLog sketches are shuffled instead of raw IDs, and the overall row merges the per-group sketches.
    The standard error is 1.04 / sqrt(2 ** precision_bits), or 0.8% by default.
    """
    id_cols_by_metric = {
        "distinct_users": "user_id",
        "distinct_attractions": "attraction_id",
    }
    sketches = (
        hll_sketch_agg(column, precision_bits).alias(name)
        for name, column in id_cols_by_metric.items()
    )
    per_group_df = (
        visits_df.groupBy(group_col)
        .agg(F.count("*").alias("visits"), *sketches)
        .withColumn(group_col, col(group_col).cast("string"))
    )
    overall_df = per_group_df.agg(
        lit("all"),
        coalesce(F.sum("visits"), lit(0)),
        *map(hll_union_agg, id_cols_by_metric),
    )
    estimates = (hll_sketch_estimate(name).alias(name) for name in id_cols_by_metric)
    return per_group_df.union(overall_df).select(
        col(group_col).alias("scope"), "visits", *estimates
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count the nulls in each column in a single pass."""
    return df.select(*null_count_exprs(df)).unpivot([], None, "column_name", "missing")


def null_count_exprs(df: DataFrame) -> list[Column]:
    """Return a null-count aggregate for each column, aliased to the column's name."""
    return [
        F.expr(
            f"count(*) - count({quote_column_name(name)}) AS {quote_column_name(name)}"
        )
        for name in df.columns
    ]


def top_null_columns(df: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` columns with the most nulls."""
    return rank_top_n(count_nulls(df), n, [desc("missing"), "column_name"])


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the column's count, mean, sample standard deviation, min, max and exact quartiles."""
    return _describe_counts(value_counts(df, column), column)


def summarize_with_rating_stats(
    master_df: DataFrame,
) -> tuple[dict[str, int], dict[str, float]]:
    """Compute the ``summarize`` metrics and the rating's ``describe_column`` statistics in one scan of the master."""
    stack_expr = "stack(3, 'user', user_id, double(NULL), 'attraction', attraction_id, NULL, 'rating', NULL, rating)"
    unpivoted_df = master_df.selectExpr(f"{stack_expr} AS (facet, id, value)")
    counts_df = stage(unpivoted_df.groupBy(*unpivoted_df.columns).count(), "counts")
    summary_df = counts_df.selectExpr(
        "coalesce(sum(count) FILTER (WHERE facet = 'user'), 0) AS visits",
        f"{len(master_df.columns)} AS column_count",
        "count(id) FILTER (WHERE facet = 'user') AS distinct_users",
        "count(id) FILTER (WHERE facet = 'attraction') AS distinct_attractions",
    )
    rating_counts_df = stage(
        counts_df.select("value", "count").na.drop(), "rating_counts"
    )
    return (
        summary_df.first().asDict(),
        _describe_counts(rating_counts_df, "rating").first().asDict(),
    )


def _describe_counts(counts_df: DataFrame, column: str) -> DataFrame:
    stat_exprs = [
        expr.alias(name) for name, expr in sample_statistics(counts_df).items()
    ]
    stats_df = exact_quantiles(counts_df, QUARTILES, aggregates=stat_exprs)
    min_value = col("low").alias(f"min_{column}")
    max_value = col("high").alias(f"max_{column}")
    return stats_df.select("visits", "mean", "stddev", min_value, *QUARTILES, max_value)


def sample_statistics(counts_df: DataFrame) -> dict[str, Column]:
    """Return aggregate expressions that compute the original rows' summary statistics from their value counts."""
    # Center the sums on the mode to avoid catastrophic cancellation when values are nearly constant.
    mode = counts_df.agg(F.max(struct("count", "value"))["value"]).first()[0] or 0.0
    offset = col("value") - mode
    count = col("count")
    row_count = F.sum(count)
    sum_offsets = F.sum(count * offset)
    sum_squares = F.sum(count * offset * offset)
    return {
        "visits": coalesce(row_count, lit(0)),
        "mean": sum_offsets / row_count + mode,
        "stddev": sqrt(
            try_divide(
                sum_squares - sum_offsets * sum_offsets / row_count, row_count - 1
            )
        ),
        "low": F.min("value"),
        "high": F.max("value"),
    }


def compute_join_coverage(tables: Tables) -> DataFrame:
    """Count visits with null, matched and unmatched join keys for each of the master table's joins."""
    flagged_lookups = {
        link.table: tables[link.table].withColumn(f"_in_{link.table}", lit(True))
        for link in MASTER_LINKS
    }
    outcome_exprs = (
        F.expr(
            f"struct({link.key} IS NULL AS no_key, if(_in_{link.table}, NULL, {link.key}) AS unknown_key)"
        )
        for link in MASTER_LINKS
    )
    # Outcome combinations have low cardinality, so aggregate before exploding to one row per join.
    outcome_counts_df = (
        build_master({**tables, **flagged_lookups})
        .groupBy(array(*outcome_exprs).alias("outcomes"))
        .count()
    )
    per_join_df = outcome_counts_df.select(
        "count", explode(map_from_arrays(lit(list(flagged_lookups)), "outcomes"))
    )
    coverage_df = (
        per_join_df.selectExpr("key AS table_name", "value.*", "count")
        .groupBy("table_name")
        .agg(
            F.expr("sum(count) FILTER (WHERE no_key) AS null_key"),
            F.expr(
                "sum(count) FILTER (WHERE NOT no_key AND unknown_key IS NULL) AS matched"
            ),
            F.expr("sum(count) FILTER (WHERE unknown_key IS NOT NULL) AS unmatched"),
            count_distinct("unknown_key").alias("unmatched_keys"),
        )
    )
    table_names_df = coverage_df.sparkSession.range(1).select(
        explode(lit(list(flagged_lookups))).alias("table_name")
    )
    return table_names_df.join(coverage_df, "table_name", "left").na.fill(0)


def count_dropped_rows(tables: Tables) -> DataFrame:
    """Count the rows retained and dropped at each stage from the raw log to the training set, in a single pass."""
    deduplicated_df = with_visit_date(
        deduplicate_transactions(tables["visits"], F.count("*").alias("_copies"))
    )
    master_df = markers_to_nulls(
        describe(deduplicated_df, tables, keys_like=tables["visits"])
    )
    is_complete = all_not_null(master_df.columns)
    stage_count_exprs = {
        "raw": coalesce(F.sum("_copies"), lit(0)),
        "first_copy": F.count("*"),
        "valid_rating": F.count("rating"),
        "has_keys": count_if(all_not_null(KEY_FIELDS)),
        "complete": count_if(is_complete),
        "train": count_if(is_complete & ~is_test_row()),
    }
    return (
        master_df.agg(array(*stage_count_exprs.values()).alias("counts"))
        .select(
            "counts", posexplode(lit(list(stage_count_exprs))).alias("place", "stage")
        )
        .selectExpr(
            "place + 1 AS stage_no",
            "stage",
            "counts[place] AS kept",
            "counts[greatest(place - 1, 0)] - counts[place] AS lost",
        )
    )
