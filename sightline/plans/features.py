"""Train/test split and feature engineering queries on the master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from sightline.functions.columns import quote_column_name
from sightline.operators import features, splits
from sightline.operators.cleaning import drop_incomplete, drop_missing_keys
from sightline.operators.encoding import FeatureSpace
from sightline.operators.features import RATING_FEATURE_COLUMNS, RatingStatistics
from sightline.plans import inputs
from sightline.session import run_concurrently
from sightline.sources.schemas import RATING_COLUMNS
from sightline.workspace import stage


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complete master rows 80/20 by hash and log the number of incomplete rows dropped."""
    columns = (
        "transaction_id",
        "user_id",
        "attraction_id",
        "visit_mode",
        "rating",
        "split",
    )
    split_df = stage(
        splits.with_split(
            inputs.simulate_master_csv_round_trip(spark, data_dir)
        ).select(*columns),
        "split",
    )
    splits.count_split_rows(split_df)
    return split_df.filter(isnotnull("split"))


def exact_size_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complete master rows, assigning exactly 20% (rounded up) to the test set."""
    complete_df = drop_incomplete(
        inputs.simulate_master_csv_round_trip(spark, data_dir)
    )
    return splits.split_exactly(stage(complete_df.select("transaction_id"), "complete"))


def train_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add user and attraction rating means and counts to both splits, computed from the training set only."""
    split_df = inputs.stage_split(spark, data_dir, *RATING_COLUMNS)
    ratings_df = split_df.select(
        "transaction_id", "split", "user_id", "attraction_id", "rating"
    )
    return RatingStatistics.fit(splits.get_train_rows(split_df)).attach(ratings_df)


def out_of_fold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to three folds and compute each fold's rating features from the other two."""
    train_df = splits.get_train_rows(inputs.load_split(spark, data_dir)).select(
        *RATING_COLUMNS
    )
    features_df = features.with_out_of_fold_features(
        stage(splits.with_random_folds(train_df), "folds")
    )
    return features_df.select("transaction_id", "fold", *RATING_FEATURE_COLUMNS)


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model features in vector order: numeric columns first, then one-hot indicators."""
    return FeatureSpace.fit(inputs.load_split(spark, data_dir)).features()


def feature_matrix(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureSpace]:
    """Return both splits with the full ``features`` vector column, along with the fitted feature space."""
    split_df = inputs.stage_split(spark, data_dir)
    rating_stats, feature_space = _fit_features(split_df)
    return feature_space.encode(rating_stats.attach(split_df)), feature_space


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``feature_matrix`` as scalar columns: numeric features and each categorical column's one-hot index."""
    encoded_df, feature_space = feature_matrix(spark, data_dir)
    columns = map(
        quote_column_name,
        [
            *feature_space.numeric,
            *(f"{name}_position" for name in feature_space.indicators),
        ],
    )
    return encoded_df.selectExpr(
        *columns, f"{feature_space.width} AS width", "rating", "split"
    )


def align_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the visits excluded as incomplete in the training feature space and return their non-zero entries."""
    split_df = stage(
        splits.with_split(
            drop_missing_keys(inputs.simulate_master_csv_round_trip(spark, data_dir))
        ),
        "split",
    )
    rating_stats, feature_space = _fit_features(split_df.filter(isnotnull("split")))
    encoded_df = feature_space.encode(
        rating_stats.attach(split_df.filter(isnull("split")))
    )
    return feature_space.nonzero_entries(encoded_df, "transaction_id")


def id_index_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each training user and attraction ID to its contiguous matrix index and sorted position."""
    return features.build_id_maps(
        inputs.stage_train_rows(
            spark, data_dir, "transaction_id", "user_id", "attraction_id"
        )
    )


def indexed_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both splits as (user index, attraction index, rating) interactions."""
    split_df = inputs.stage_split(spark, data_dir, *RATING_COLUMNS)
    indexed_df = features.with_matrix_indices(split_df, splits.get_train_rows(split_df))
    return indexed_df.select(
        "transaction_id", "split", "user_idx", "attraction_idx", "rating", "warm"
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the training rows so that every visit mode has the same total weight."""
    train_df = inputs.stage_train_rows(spark, data_dir, "transaction_id", "visit_mode")
    return splits.with_class_weights(train_df, "visit_mode")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to three folds, stratified by visit mode."""
    train_df = inputs.stage_train_rows(spark, data_dir, "transaction_id", "visit_mode")
    return splits.with_stratified_folds(train_df, "visit_mode")


def representative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attraction's first training row with its rating features, for content-based scoring."""
    attribute_columns = (
        "user_id",
        "visit_date",
        "visit_mode",
        "segment",
        "budget",
        "attraction_type",
    )
    train_df = inputs.stage_train_rows(
        spark, data_dir, "attraction_id", "transaction_id", *attribute_columns, "rating"
    )
    rating_stats, first_rows_df = run_concurrently(
        spark,
        lambda: RatingStatistics.fit(train_df),
        lambda: features.first_row_per_attraction(train_df),
    )
    return rating_stats.attach(first_rows_df).select(
        "attraction_id", "transaction_id", *attribute_columns, *RATING_FEATURE_COLUMNS
    )


def _fit_features(split_df: DataFrame) -> tuple[RatingStatistics, FeatureSpace]:
    rating_stats, feature_space = run_concurrently(
        split_df.sparkSession,
        lambda: RatingStatistics.fit(splits.get_train_rows(split_df)),
        lambda: FeatureSpace.fit(split_df),
    )
    return rating_stats, feature_space
