"""Rating features and id indices fitted on training data only."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    greatest,
    isnotnull,
    lit,
    when,
)

from sightline.functions.numbers import exact_mean
from sightline.operators.joins import broadcast_if_small, join_lookup
from sightline.operators.ordering import with_row_number
from sightline.operators.splits import FOLDS
from sightline.session import run_concurrently
from sightline.workspace import stage

ENTITY_TYPES = ("user", "attraction")

# Column names for the mean rating and rating count of each entity type.
RATING_FEATURES = {
    "user": ("user_avg_rating", "user_total_visits"),
    "attraction": ("attraction_avg_rating", "attraction_popularity"),
}
RATING_FEATURE_COLUMNS = (*RATING_FEATURES["user"], *RATING_FEATURES["attraction"])

# A visit by an unseen user, or to an unseen attraction, counts as that entity's first visit.
COLD_START_COUNT = 1


@dataclass(frozen=True)
class RatingStatistics:
    """The mean and count of training ratings per user and per attraction, plus the global mean."""

    users: DataFrame
    attractions: DataFrame
    mean: float | None

    @classmethod
    def fit(cls, training: DataFrame) -> Self:
        """Compute the rating statistics. ``training`` is read three times, so stage it."""

        def aggregate_ratings(side: str) -> DataFrame:
            mean_col, count_col = RATING_FEATURES[side]
            grouped = training.groupBy(f"{side}_id")
            return stage(
                grouped.agg(
                    exact_mean(col("rating")).alias(mean_col),
                    count("*").alias(count_col),
                ),
                side,
            )

        jobs = [partial(aggregate_ratings, side) for side in ENTITY_TYPES]
        return cls(
            *run_concurrently(
                training.sparkSession, *jobs, partial(mean_rating, training)
            )
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add the four rating features, ``user_known`` and ``attraction_known``.

        Ids not seen in training fall back to the global mean and a count of 1.
        """
        joined = join_lookup(rows, self.users, "user_id")
        joined = join_lookup(joined, self.attractions, "attraction_id", keys_like=rows)
        known_flags = {
            f"{side}_known": isnotnull(count_col)
            for side, (_, count_col) in RATING_FEATURES.items()
        }
        imputed = {}
        for mean_col, count_col in RATING_FEATURES.values():
            imputed |= {
                mean_col: coalesce(mean_col, lit(self.mean)),
                count_col: coalesce(count_col, lit(COLD_START_COUNT)),
            }
        return joined.withColumns(known_flags).withColumns(imputed)


def mean_rating(rows: DataFrame) -> float | None:
    """Return the mean rating, or None if the input is empty."""
    return rows.agg(exact_mean(col("rating"))).first()[0]


def with_out_of_fold_features(rows: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add the four rating features, computed for each row from the rows outside its ``fold``.

    One aggregation per entity type covers all folds. ``rows`` is read four times, so stage it.
    """
    out_of_fold_ratings = [
        when(col("fold") != fold, col("rating")) for fold in range(num_folds)
    ]
    means = array(*map(exact_mean, out_of_fold_ratings))
    counts = array(*map(count, out_of_fold_ratings))

    def aggregate_ratings(side: str) -> DataFrame:
        mean_col, count_col = RATING_FEATURES[side]
        return stage(
            rows.groupBy(f"{side}_id").agg(
                means.alias(mean_col), counts.alias(count_col)
            ),
            f"{side}_folds",
        )

    def get_fold_value(values_by_fold: str | Column) -> Column:
        return get(values_by_fold, "fold")

    jobs = [partial(aggregate_ratings, side) for side in ENTITY_TYPES]
    *entity_stats, global_means = run_concurrently(
        rows.sparkSession, *jobs, lambda: rows.agg(means).first()[0]
    )
    enriched = rows
    for side, stats in zip(ENTITY_TYPES, entity_stats):
        mean_col, count_col = RATING_FEATURES[side]
        enriched = join_lookup(
            enriched, stats, f"{side}_id", keys_like=rows
        ).withColumns(
            {
                mean_col: coalesce(
                    get_fold_value(mean_col), get_fold_value(lit(global_means))
                ),
                count_col: greatest(get_fold_value(count_col), lit(COLD_START_COUNT)),
            }
        )
    return enriched


def get_first_transaction_ids(training: DataFrame, side: str) -> DataFrame:
    """Return a staged table of the minimum ``transaction_id`` for each id of entity type ``side``."""
    return stage(
        training.groupBy(f"{side}_id").agg(
            F.min("transaction_id").alias("transaction_id")
        ),
        f"first_{side}",
    )


def index_by_appearance(training: DataFrame, side: str) -> DataFrame:
    """Return a staged table mapping each entity id to a dense, zero-based ``idx`` in order of first appearance."""
    indexed = with_row_number(
        get_first_transaction_ids(training, side),
        "idx",
        ["transaction_id", f"{side}_id"],
    )
    return stage(indexed.drop("transaction_id"), f"{side}_index")


def build_id_maps(training: DataFrame) -> DataFrame:
    """Map each user and attraction id to its ``idx`` by first appearance and its ``sorted_position`` by value."""

    def build_entity_map(side: str) -> DataFrame:
        ranked = with_row_number(
            index_by_appearance(training, side), "sorted_position", [f"{side}_id"]
        )
        return ranked.selectExpr(
            f"'{side}' AS side", f"{side}_id AS id", "idx", "sorted_position"
        )

    users, attractions = run_concurrently(
        training.sparkSession,
        *(partial(build_entity_map, side) for side in ENTITY_TYPES),
    )
    return users.unionByName(attractions)


def with_matrix_indices(rows: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``user_idx`` and ``attraction_idx`` (null for ids not seen in training) and the ``warm`` flag."""
    indices = run_concurrently(
        rows.sparkSession,
        *(partial(index_by_appearance, training, side) for side in ENTITY_TYPES),
    )
    indexed = rows
    for side, index in zip(ENTITY_TYPES, indices):
        indexed = join_lookup(
            indexed,
            index.withColumnRenamed("idx", f"{side}_idx"),
            f"{side}_id",
            keys_like=rows,
        )
    return indexed.withColumn(
        "warm", isnotnull("user_idx") & isnotnull("attraction_idx")
    )


def first_row_per_attraction(training: DataFrame) -> DataFrame:
    """Return each attraction's row with the lowest ``transaction_id``, which represents it in content scoring.

    The ids are selected first to avoid sorting or shuffling the wide rows.
    """
    first_ids = get_first_transaction_ids(training, "attraction").select(
        "transaction_id"
    )
    return training.join(broadcast_if_small(first_ids), "transaction_id", "left_semi")
