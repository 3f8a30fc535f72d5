"""Profiling and data quality queries for the cleaned data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sightline.functions.columns import numeric_columns
from sightline.operators import profiling
from sightline.operators.cleaning import clean
from sightline.operators.master import build_master
from sightline.operators.quantiles import approximate_quantiles
from sightline.plans import inputs
from sightline.sources.tables import read_tables


def master_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, distinct users and distinct attractions in the master table.

    Lookup tables have unique join keys, so the joins add columns but no rows and only their schemas are needed.
    """
    tables = read_tables(spark, data_dir)
    columns = build_master({name: df.limit(0) for name, df in tables.items()}).columns
    return profiling.summarize(clean(tables["visits"])).withColumn(
        "column_count", lit(len(columns))
    )


def describe_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the valid ratings."""
    return profiling.describe_column(
        inputs.load_valid_visits(spark, data_dir), "rating"
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten master table columns with the most nulls."""
    return profiling.top_null_columns(inputs.master(spark, data_dir))


def join_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits with null, matched and unmatched join keys for each lookup join in the master table."""
    return profiling.compute_join_coverage(read_tables(spark, data_dir))


def row_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained and dropped at each stage from the raw visits to the training set."""
    return profiling.count_dropped_rows(read_tables(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and attraction counts per visit year and overall."""
    return profiling.estimate_distinct_counts(
        inputs.load_valid_visits(spark, data_dir), "visit_year"
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the numeric master columns, except ``source_row``, with at most 0.1% rank error."""
    master_df = inputs.master(spark, data_dir)
    return approximate_quantiles(
        master_df, numeric_columns(master_df, exclude=["source_row"])
    )
