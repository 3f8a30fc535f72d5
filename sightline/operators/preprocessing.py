"""Preprocessing of the cleaned master table: imputation, feature engineering, encoding and scaling.

Only per-column statistics, such as medians and means, are collected to the driver. Category codes
and per-user aggregates remain DataFrames.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, when

from sightline.functions.columns import numeric_columns, quote_column_name, text_columns
from sightline.operators.aggregates import per_attraction, per_user
from sightline.operators.joins import join_lookup
from sightline.operators.ordering import with_row_number
from sightline.operators.profiling import count_nulls
from sightline.operators.quantiles import exact_quantiles, value_counts
from sightline.session import run_concurrently
from sightline.workspace import stage

UNKNOWN = "unknown"

CATEGORICAL_COLUMNS = (
    "visit_mode",
    "continent_name",
    "country_name",
    "region_name",
    "attraction_type",
)

# These columns have no nulls after cleaning, so they are never imputed and keep their types.
NON_NULL_COLUMNS = (
    "source_row",
    "transaction_id",
    "user_id",
    "visit_year",
    "visit_month",
    "attraction_id",
    "rating",
)


def compute_column_medians(df: DataFrame) -> dict[str, float]:
    """Return the exact median of each numeric column that may contain nulls, omitting all-null columns."""
    imputable_cols = numeric_columns(df, exclude=NON_NULL_COLUMNS)
    return (
        dict(
            _compute_medians(df, imputable_cols)
            .select("column_name", "fill_number")
            .collect()
        )
        if imputable_cols
        else {}
    )


def compute_imputation_values(df: DataFrame) -> DataFrame:
    """Return the null count and imputation value for each string or numeric column with nulls.

    String columns use 'unknown' and numeric columns use their exact median. ``df`` is scanned twice,
    so stage it first.
    """
    text_cols = text_columns(df)
    numeric_cols = numeric_columns(df)
    null_counts_df = df.sparkSession.createDataFrame(
        count_nulls(df.select(*map(quote_column_name, text_cols + numeric_cols)))
        .filter("missing > 0")
        .toArrow()
    )
    numeric_cols_with_nulls = [
        row.column_name
        for row in null_counts_df.collect()
        if row.column_name in numeric_cols
    ]
    if numeric_cols_with_nulls:
        null_counts_df = null_counts_df.join(
            _compute_medians(df, numeric_cols_with_nulls), "column_name", "left"
        )
    else:
        null_counts_df = null_counts_df.withColumn(
            "fill_number", lit(None).cast("double")
        )
    return null_counts_df.withColumn(
        "fill_text", when(col("column_name").isin(text_cols), UNKNOWN)
    )


def impute_missing(df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Impute nulls with 'unknown' in string columns and with the median in numeric columns.

    Numeric columns outside ``NON_NULL_COLUMNS`` are cast to string if categorical, otherwise to double.
    """
    imputed_exprs = {
        name: coalesce(quote_column_name(name), lit(UNKNOWN))
        for name in text_columns(df)
    }
    for name in numeric_columns(df, exclude=NON_NULL_COLUMNS):
        median = medians.get(name)
        if name in CATEGORICAL_COLUMNS:
            label = None if median is None else f"{median:.1f}".removesuffix(".0")
            imputed_exprs[name] = coalesce(col(name).cast("string"), lit(label))
        else:
            imputed_exprs[name] = coalesce(
                col(quote_column_name(name)).cast("double"), lit(median)
            )
    return df.withColumns(imputed_exprs)


def build_category_codes(df: DataFrame) -> DataFrame:
    """Assign 0-based codes to each categorical column's labels in lexicographic order, so '10' precedes '2'."""
    codes_df = with_row_number(count_labels(df), "code", ["label"], ["column_name"])
    return codes_df.selectExpr(
        "column_name", "label", "CAST(code AS int) AS code", "visits"
    )


def count_labels(df: DataFrame) -> DataFrame:
    """Return a staged table of ``visits`` per categorical column and label."""
    counts_df = value_counts(
        _unpivot(df, _get_categorical_columns(df), "string"), "value", ["column_name"]
    )
    return counts_df.selectExpr("column_name", "value AS label", "count AS visits")


def encode_categories(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Label-encode the categorical columns. Labels missing from ``codes_df`` become null."""
    for name in _get_categorical_columns(df):
        mapping_df = codes_df.filter(col("column_name") == name).selectExpr(
            f"label AS {name}", "code AS _code"
        )
        df = (
            join_lookup(df, mapping_df, name)
            .withColumn(name, col("_code"))
            .drop("_code")
        )
    return df


def compute_visit_features(
    visits_df: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return user features, attraction features, and the visit-level moments of those features and the rating.

    Moments are computed from the aggregated tables, weighted by visit count, to avoid joining back
    to the visits. ``visits_df`` is scanned three times, so stage it first.
    """
    users_df, attractions_df, rating_counts_df = run_concurrently(
        visits_df.sparkSession,
        lambda: stage(per_user(visits_df), "users"),
        lambda: stage(per_attraction(visits_df), "attractions"),
        lambda: value_counts(visits_df, "rating").withColumnRenamed("value", "rating"),
    )
    weighted_dfs = [
        _unpivot(rating_counts_df, ["rating"], "double", "count"),
        _unpivot(users_df, users_df.columns[1:], "double", "user_total_visits"),
        _unpivot(
            attractions_df,
            attractions_df.columns[1:],
            "double",
            "attraction_total_visits",
        ),
    ]
    return (
        users_df,
        attractions_df,
        compute_weighted_moments(reduce(DataFrame.unionByName, weighted_dfs)),
    )


def compute_weighted_moments(values_df: DataFrame) -> DataFrame:
    """Compute the ``mean`` and ``scale`` of ``value`` per ``column_name``, weighted by ``weight``.

    The scale is the population standard deviation, or 1 for a constant column so that its z-scores are 0.
    """
    value, weight = col("value"), col("weight")
    mean = when(F.min(value) == F.max(value), F.min(value)).otherwise(
        F.sum(value * weight) / F.sum(weight)
    )
    means_df = stage(values_df.groupBy("column_name").agg(mean.alias("mean")), "means")
    stddev = sqrt(F.sum(weight * F.pow(value - col("mean"), 2)) / F.sum(weight))
    return (
        join_lookup(values_df, means_df, "column_name", "inner")
        .groupBy("column_name", "mean")
        .agg(when(stddev > 0, stddev).otherwise(1.0).alias("scale"))
    )


def standard_scale(
    df: DataFrame, columns: Sequence[str], moments: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Standardize columns to z-scores using their (mean, scale). Columns missing from ``moments`` become null."""
    scaled_exprs = {}
    for name in columns:
        mean, scale = moments.get(name, (None, None))
        scaled_exprs[name] = (
            col(quote_column_name(name)).cast("double") - mean
        ) / scale
    return df.withColumns(scaled_exprs)


def _compute_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts_df = value_counts(_unpivot(df, columns, "double"), "value", ["column_name"])
    return exact_quantiles(counts_df, {"fill_number": 0.5}, ["column_name"])


def _get_categorical_columns(df: DataFrame) -> list[str]:
    return [name for name in CATEGORICAL_COLUMNS if name in df.columns]


def _unpivot(
    df: DataFrame, columns: Sequence[str], data_type: str, weight_expr: str = "1"
) -> DataFrame:
    """Unpivot to long format: ``weight``, ``column_name`` and ``value``. Values are null if ``columns`` is empty."""
    value_exprs = [
        f"CAST({quote_column_name(name)} AS {data_type}) AS {quote_column_name(name)}"
        for name in columns
    ] or [f"{data_type}(NULL)"]
    unpivoted_df = df.selectExpr(f"{weight_expr} AS _weight", *value_exprs).unpivot(
        "_weight", None, "column_name", "value"
    )
    return unpivoted_df.withColumnRenamed("_weight", "weight")
