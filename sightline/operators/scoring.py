"""Collaborative filtering and hybrid scores for user-attraction pairs."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode,
    when,
)

from sightline.functions.numbers import finite_or_null, is_finite
from sightline.functions.vectors import dot, sanitize
from sightline.operators.joins import join_lookup
from sightline.operators.metrics import compute_regression_metrics
from sightline.operators.ordering import rank_top_n

DEFAULT_ALPHA = 0.7


@dataclass(frozen=True)
class Factors:
    """Latent factors of a collaborative filtering model, trained by this package or supplied externally.

    ``users`` is keyed by ``user_id`` and ``attractions`` by ``attraction_id``. Both have a ``factors``
    column and should be stored or staged tables. ``fallback`` is the mean training rating.
    """

    users: DataFrame
    attractions: DataFrame
    fallback: float | None = None

    def predict(self, pairs_df: DataFrame) -> DataFrame:
        """Add ``warm`` (true if both IDs have factors) and ``predicted_rating``.

        The prediction is the unclipped dot product of the factors, or the fallback if that is null or non-finite.
        """
        user_factors_df = self.users.selectExpr("user_id", "factors AS _user")
        attraction_factors_df = self.attractions.selectExpr(
            "attraction_id", "factors AS _attraction"
        )
        joined_df = join_lookup(
            join_lookup(pairs_df, user_factors_df, "user_id"),
            attraction_factors_df,
            "attraction_id",
            keys_like=pairs_df,
        )
        predictions_df = joined_df.select(
            *pairs_df.columns,
            (isnotnull("_user") & isnotnull("_attraction")).alias("warm"),
            dot(col("_user"), col("_attraction")).alias("predicted_rating"),
        )
        finite_prediction = finite_or_null(col("predicted_rating"))
        return predictions_df.withColumn(
            "predicted_rating", coalesce(finite_prediction, lit(self.fallback))
        )


def repair_and_explode_factors(factors_df: DataFrame) -> DataFrame:
    """Sanitize ``factors`` and explode to one row per element, with index ``j``, ``value`` and a ``repaired`` flag."""
    key_cols = factors_df.drop("factors").columns
    zipped_factors = arrays_zip(
        col("factors").alias("before"), sanitize(col("factors")).alias("value")
    )
    exploded_df = factors_df.select(
        *key_cols, posexplode(zipped_factors).alias("j", "entry")
    )
    return exploded_df.select(
        *key_cols,
        "j",
        "entry.value",
        (~is_finite(col("entry.before"))).alias("repaired"),
    )


def hybrid_score(alpha: float) -> Column:
    """Return the hybrid score. Cold-start pairs use the content score alone, without blending in the fallback."""
    content_score = col("content_score")
    return when(
        col("warm"), col("collaborative_score") * alpha + content_score * (1 - alpha)
    ).otherwise(content_score)


def score_pairs(
    pairs_df: DataFrame,
    factors: Factors,
    content_df: DataFrame,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Add ``warm``, ``collaborative_score``, the attraction's ``content_score`` and the hybrid ``score``."""
    collaborative_scores_df = factors.predict(pairs_df).withColumnRenamed(
        "predicted_rating", "collaborative_score"
    )
    content_scores_df = content_df.select("attraction_id", "content_score")
    return join_lookup(
        collaborative_scores_df, content_scores_df, "attraction_id", keys_like=pairs_df
    ).withColumn("score", hybrid_score(alpha))


def sweep_alpha(
    ratings_df: DataFrame,
    factors: Factors,
    content_df: DataFrame,
    alpha_percents: Iterable[int] = range(0, 101, 10),
) -> DataFrame:
    """Evaluate the hybrid score at each alpha in a single pass over the ratings that have a content score.

    ``best`` flags the lowest mean squared error, with ties broken by the lowest alpha.
    """
    predictors = {
        str(percent): hybrid_score(percent / 100) for percent in alpha_percents
    }
    scored_df = score_pairs(ratings_df, factors, content_df).filter(
        isnotnull("content_score")
    )
    metrics_df = compute_regression_metrics(scored_df, predictors).withColumn(
        "alpha_percent", col("predictor").cast("int")
    )
    ranked_df = rank_top_n(metrics_df, len(predictors), ["mse", "alpha_percent"])
    return ranked_df.selectExpr(
        "alpha_percent", "test_rows", "mse", "mae", "rank = 1 AS best"
    )
