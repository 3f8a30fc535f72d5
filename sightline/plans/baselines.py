"""Queries that evaluate the baseline predictors any model should outperform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from sightline.operators import metrics
from sightline.operators.features import RatingStatistics
from sightline.operators.splits import get_test_rows, get_train_rows
from sightline.plans import inputs
from sightline.sources.schemas import RATING_COLUMNS


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test-set R squared, MSE and MAE for the training-mean, user-mean and attraction-mean baselines."""
    test_df, train_mean = _load_test_features(spark, data_dir)
    predictors = {
        "training_mean": lit(train_mean),
        "user_mean": col("user_avg_rating"),
        "attraction_mean": col("attraction_avg_rating"),
    }
    return metrics.compute_regression_metrics(test_df, predictors)


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test visits with an unseen user or attraction, and evaluate the mean baseline on them."""
    return metrics.evaluate_cold_start_groups(*_load_test_features(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test-set confusion matrix when predicting each user's most frequent visit mode."""
    matrix_df = metrics.build_confusion_matrix(
        _count_baseline_outcomes(spark, data_dir)
    )
    return matrix_df.toDF("actual_mode", "predicted_mode", "visits")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test-set precision, recall and F1 per visit mode when predicting each user's most frequent mode."""
    return metrics.build_classification_report(
        _count_baseline_outcomes(spark, data_dir)
    )


def _load_test_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, float | None]:
    split_df = inputs.stage_split(spark, data_dir, *RATING_COLUMNS)
    rating_stats = RatingStatistics.fit(get_train_rows(split_df))
    return rating_stats.attach(get_test_rows(split_df)), rating_stats.mean


def _count_baseline_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    split_df = inputs.stage_split(
        spark, data_dir, "transaction_id", "user_id", "visit_mode"
    )
    predictions_df = metrics.with_baseline_mode(
        get_test_rows(split_df), get_train_rows(split_df)
    )
    return metrics.count_prediction_outcomes(
        predictions_df.filter(isnotnull("predicted_mode")),
        "visit_mode",
        "predicted_mode",
    )
