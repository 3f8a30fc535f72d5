"""Queries for the processed master table and the features and fitted parameters used to build it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sightline.functions.columns import quote_column_name
from sightline.functions.dates import utc_year
from sightline.jobs.preprocess import apply_state, fit_state, preprocess_master
from sightline.models.preprocessor import KNOWN_FLAGS
from sightline.operators import aggregates, preprocessing
from sightline.operators.cleaning import drop_missing_keys
from sightline.operators.master import build_master
from sightline.plans import inputs
from sightline.sources.csv_files import markers_to_nulls
from sightline.sources.schemas import NAMED_LOOKUPS
from sightline.sources.tables import read_tables
from sightline.workspace import new_scratch_path, stage

# Visits loaded before this year (UTC) are the historical data used to fit the preprocessor.
NEW_BATCH_START_YEAR = 2024


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating and counts of visits, active years and distinct attractions."""
    return aggregates.per_user(inputs.load_keyed_visits(spark, data_dir))


def attraction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attraction's mean rating and visit count."""
    return aggregates.per_attraction(inputs.load_keyed_visits(spark, data_dir))


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill value and null count for each column that needs imputation."""
    return preprocessing.compute_imputation_values(
        stage(
            drop_missing_keys(inputs.simulate_master_csv_round_trip(spark, data_dir)),
            "master",
        )
    )


def label_code_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label-to-code mapping for each categorical column, so that codes can be decoded."""
    # Skip the travelers join: it adds no label-encoded columns and is the only join that may need a shuffle.
    master_df = drop_missing_keys(
        build_master(read_tables(spark, data_dir, ["visits", *NAMED_LOOKUPS]))
    )
    categories_df = stage(
        markers_to_nulls(master_df.select(*preprocessing.CATEGORICAL_COLUMNS)),
        "categories",
    )
    return preprocessing.build_category_codes(
        preprocessing.impute_missing(
            categories_df, preprocessing.compute_column_medians(categories_df)
        )
    )


def scaler_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and scale used for each standardized column of the processed master table."""
    visits_df = inputs.load_keyed_visits(spark, data_dir).select(
        "user_id", "attraction_id", "visit_year", "rating"
    )
    *_, moments_df = preprocessing.compute_visit_features(stage(visits_df, "visits"))
    return moments_df


def processed_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preprocessing job on the master CSV and return the processed table."""
    return preprocess_master(
        spark, inputs.master_csv(spark, data_dir), new_scratch_path(spark, "processed")
    ).processed


def preprocess_new_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on historical rows only, save it, and transform all rows, labelled by ``batch``."""
    tables = read_tables(spark, data_dir)
    state_dir = new_scratch_path(spark, "preprocessing")
    tables["visits"] = tables["visits"].withColumn(
        "is_new", utc_year(col("loaded_at")) >= NEW_BATCH_START_YEAR
    )
    master_df = stage(markers_to_nulls(build_master(tables)), "master")
    history_df = master_df.filter("NOT is_new").drop("is_new")
    new_df = master_df.filter("is_new").drop("is_new")

    def with_batch_label(processed_df: DataFrame, batch_label: str) -> DataFrame:
        columns = map(quote_column_name, processed_df.drop(*KNOWN_FLAGS).columns)
        return processed_df.select(
            *columns, lit(batch_label).alias("batch"), *KNOWN_FLAGS
        )

    processed_history_df = with_batch_label(
        fit_state(history_df, state_dir).apply(history_df), "history"
    )
    return processed_history_df.union(
        with_batch_label(
            apply_state(state_dir, new_df, new_scratch_path(spark, "batch")).processed,
            "new",
        )
    )
