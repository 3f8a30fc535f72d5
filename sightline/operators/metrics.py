"""Evaluation metrics for predictions and recommendations, all computed as Spark aggregations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from sightline.functions.numbers import is_finite, ratio_or_zero
from sightline.operators.joins import join_lookup
from sightline.session import run_concurrently
from sightline.workspace import stage


def compute_regression_metrics(
    df: DataFrame, predictors: Mapping[str, Column], label_col: str = "rating"
) -> DataFrame:
    """Compute ``test_rows``, ``r2``, ``mse`` and ``mae`` per ``predictor`` in a single pass.

    If the labels are constant, r2 is 1 for a perfect predictor and 0 otherwise. Predictors with
    no predictions are omitted.
    """
    variance = var_pop(label_col)
    has_variance = F.min(label_col) < F.max(label_col)
    metric_structs = []
    for name, predicted in predictors.items():
        error = predicted - col(label_col)
        mse = avg(error * error)
        r2 = when(has_variance, 1 - mse / variance).when(mse == 0, 1.0).otherwise(0.0)
        metric_structs.append(
            struct(lit(name), count(error), r2, mse, avg(F.abs(error)))
        )
    metrics = df.agg(array(*metric_structs).alias("results")).select(inline("results"))
    return metrics.toDF("predictor", "test_rows", "r2", "mse", "mae").filter(
        "test_rows > 0"
    )


def compute_factor_model_errors(predictions: DataFrame) -> DataFrame:
    """Compute RMSE and MAE for ``predicted_rating``, including cold starts and excluding non-finite pairs.

    Returns one row, or an empty DataFrame if there are no finite pairs.
    """
    rating = col("rating")
    predicted = col("predicted_rating")
    error = when(is_finite(rating) & is_finite(predicted), predicted - rating)
    return predictions.agg(
        count("*").alias("test_rows"),
        count_if(~col("warm")).alias("cold_rows"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
    ).filter(isnotnull("rmse"))


def count_prediction_outcomes(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return a staged table counting ``visits`` per observed pair of ``actual`` and ``predicted`` class."""
    return stage(
        df.groupBy(label_col, prediction_col)
        .count()
        .toDF("actual", "predicted", "visits"),
        "outcomes",
    )


def build_confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Build a dense confusion matrix over all actual and predicted classes, filling missing pairs with zero."""
    classes = outcomes.select(explode(array("actual", "predicted"))).agg(
        collect_set("col").alias("classes")
    )
    zero_counts = classes.selectExpr(
        "explode(classes) AS actual", "classes"
    ).selectExpr("actual", "explode(classes) AS predicted", "0 AS visits")
    return (
        outcomes.unionByName(zero_counts)
        .groupBy("actual", "predicted")
        .agg(F.sum("visits").alias("visits"))
    )


def build_classification_report(outcomes: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and weighted averages.

    0 / 0 is treated as 0. Every row also includes the overall ``accuracy``.
    """
    actual_counts = outcomes.selectExpr(
        "actual AS label",
        "visits AS support",
        "0 AS calls",
        "if(actual = predicted, visits, 0) AS correct",
    )
    predicted_counts = outcomes.selectExpr(
        "predicted AS label", "0 AS support", "visits AS calls", "0 AS correct"
    )
    support = F.sum("support")
    num_predicted = F.sum("calls")
    num_correct = F.sum("correct")
    per_class = (
        actual_counts.unionByName(predicted_counts)
        .groupBy(col("label").cast("string").alias("label"))
        .agg(
            ratio_or_zero(num_correct, num_predicted).alias("precision"),
            ratio_or_zero(num_correct, support).alias("recall"),
            ratio_or_zero(2 * num_correct, support + num_predicted).alias("f1"),
            support.alias("support"),
        )
    )

    def average_metrics(label: str, weight: Column) -> DataFrame:
        means = [
            (F.sum(weight * col(name)) / F.sum(weight)).alias(name)
            for name in ("precision", "recall", "f1")
        ]
        return per_class.groupBy(lit(label).alias("label")).agg(
            *means, support.alias("support")
        )

    report = per_class.union(average_metrics("macro avg", lit(1))).union(
        average_metrics("weighted avg", col("support"))
    )
    return report.withColumn(
        "accuracy", actual_counts.agg(num_correct / support).scalar()
    )


def with_baseline_mode(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``predicted_mode``, the baseline that a classifier has to beat.

    Predicts the user's most frequent visit mode in training, falling back to the most frequent overall
    for unseen users. Ties go to the lowest code. ``training`` is read twice, so stage it.
    """
    most_frequent_mode = min_by(
        "visit_mode", struct(-col("count"), "visit_mode")
    ).alias("predicted_mode")
    per_user = (
        training.groupBy("user_id", "visit_mode")
        .count()
        .groupBy("user_id")
        .agg(most_frequent_mode)
    )
    user_modes, global_mode = run_concurrently(
        df.sparkSession,
        lambda: stage(per_user, "usual_modes"),
        lambda: training.groupBy("visit_mode")
        .count()
        .agg(most_frequent_mode)
        .first()[0],
    )
    predictions = join_lookup(df, user_modes, "user_id")
    return predictions.withColumn(
        "predicted_mode", coalesce("predicted_mode", lit(global_mode))
    )


def evaluate_cold_start_groups(
    features_df: DataFrame, training_mean: float | None
) -> DataFrame:
    """Compute counts and the training-mean fallback RMSE for all four known/unknown user and attraction groups."""
    group_metrics = features_df.groupBy("user_known", "attraction_known").agg(
        count("*").alias("visits"),
        count_distinct("user_id").alias("distinct_users"),
        count_distinct("attraction_id").alias("distinct_attractions"),
        sqrt(avg(F.pow(col("rating") - lit(training_mean), 2))).alias("fallback_rmse"),
    )
    all_groups = features_df.sparkSession.sql(
        "VALUES (true, true), (true, false), (false, true), (false, false) AS mixes(user_known, attraction_known)"
    )
    return all_groups.join(group_metrics, all_groups.columns, "left").na.fill(
        0, ["visits", "distinct_users", "distinct_attractions"]
    )


def get_evaluation_targets(training: DataFrame, held_out: DataFrame) -> DataFrame:
    """Return distinct held-out user-attraction pairs for known users, excluding pairs seen in training."""
    join_keys = ["user_id", "attraction_id"]
    training_pairs = training.select(*join_keys).distinct()
    unseen_pairs = (
        held_out.select(*join_keys)
        .distinct()
        .join(training_pairs, join_keys, "left_anti")
    )
    return unseen_pairs.join(
        training.select("user_id").distinct(), "user_id", "left_semi"
    )


def compute_hit_rates(
    recommendations: DataFrame, targets: DataFrame, methods: Sequence[str], n: int
) -> DataFrame:
    """Compute hits, precision, recall and hit rate per ``method`` for top-``n`` recommendations.

    The rates are null if there are no targets. ``targets`` is read twice, so stage it.
    """
    num_targets, num_users = targets.agg(count("*"), count_distinct("user_id")).first()
    hits = (
        recommendations.join(targets, ["user_id", "attraction_id"], "left_semi")
        .groupBy("method")
        .agg(count("*").alias("hits"), count_distinct("user_id").alias("users_hit"))
    )
    all_methods = targets.sparkSession.range(1).select(
        explode(lit(list(methods))).alias("method")
    )
    hit_counts = all_methods.join(hits, "method", "left").na.fill(0)
    return hit_counts.select(
        "method",
        lit(num_users).cast("long").alias("target_users"),
        lit(num_targets).cast("long").alias("targets"),
        "hits",
        try_divide("hits", lit(n * num_users)).alias(f"precision_at_{n}"),
        try_divide("hits", lit(num_targets)).alias("recall"),
        try_divide("users_hit", lit(num_users)).alias("hit_rate"),
    )
