"""Deterministic train/test splits, cross-validation folds and class weights."""

import logging
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    lit,
    shiftright,
    substring,
    when,
    xxhash64,
)

from sightline.functions.hashing import SEED, digest_word, seeded_digest
from sightline.operators.cleaning import all_not_null, drop_incomplete
from sightline.operators.joins import join_lookup
from sightline.operators.ordering import with_row_number, with_running_total
from sightline.workspace import stage

log = logging.getLogger(__name__)

TEST_PERCENT = 20
FOLDS = 3

_HASH_PREFIX_LENGTH = 3


def is_test_row(test_percent: int = TEST_PERCENT, seed: int = SEED) -> Column:
    return digest_word(seeded_digest("transaction_id", seed), 0) % 100 < test_percent


def split_complete_rows(
    master_df: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Drop rows with any null and label the rest 'train' or 'test' in ``split``.

    Assignment depends only on the transaction ID, so it is stable as the log grows.
    """
    return drop_incomplete(master_df).withColumn(
        "split", _split_label(is_test_row(test_percent, seed))
    )


def with_split(
    master_df: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Split like ``split_complete_rows``, but keep incomplete rows with a null ``split`` so they can be counted."""
    return master_df.withColumn(
        "split",
        when(
            all_not_null(master_df.columns),
            _split_label(is_test_row(test_percent, seed)),
        ),
    )


def count_split_rows(split_df: DataFrame) -> dict[str, int]:
    """Count and log the incomplete, train and test rows in the output of ``with_split``."""
    counts = dict(split_df.groupBy("split").count().collect())
    split_labels = {"incomplete_rows": None, "train_rows": "train", "test_rows": "test"}
    split_sizes = {name: counts.get(label, 0) for name, label in split_labels.items()}
    log.info(
        "Dropped %(incomplete_rows)d incomplete rows, leaving %(train_rows)d train and %(test_rows)d test.",
        split_sizes,
    )
    return split_sizes


def get_train_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter("split = 'train'").drop("split")


def get_test_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter("split = 'test'").drop("split")


def split_exactly(
    df: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Label exactly ``test_percent`` of the rows (rounded up) as 'test', choosing the lowest hash digests.

    Row counts per digest prefix locate the prefix containing the cutoff. Only rows with that prefix
    are sorted, so the full table is never shuffled. ``df`` is scanned three times, so stage it first.
    """
    digest = seeded_digest("transaction_id", seed)
    prefix = substring(digest, 1, _HASH_PREFIX_LENGTH)
    prefix_counts_df = stage(
        df.groupBy(prefix.alias("prefix")).count(), "prefix_counts"
    )
    num_test_rows = math.ceil(
        (prefix_counts_df.agg(F.sum("count")).first()[0] or 0)
        * Fraction(test_percent, 100)
    )
    if not num_test_rows:
        return df.withColumn("split", _split_label(lit(False)))
    test_prefixes_df = with_running_total(
        prefix_counts_df, col("count"), ["prefix"]
    ).filter(col("total_before") < num_test_rows)
    boundary = test_prefixes_df.orderBy(desc("prefix")).first()
    boundary_df = stage(
        df.filter(prefix == boundary.prefix).select(
            digest.alias("digest"), "transaction_id"
        ),
        "boundary",
    )
    numbered_df = with_row_number(boundary_df, "place", ["digest", "transaction_id"])
    cutoff_row = numbered_df.filter(
        col("place") == num_test_rows - boundary.total_before - 1
    ).first()
    is_test = (digest < cutoff_row.digest) | (
        (digest == cutoff_row.digest)
        & (col("transaction_id") <= cutoff_row.transaction_id)
    )
    return df.withColumn("split", _split_label(is_test))


def with_random_folds(
    df: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column with roughly equal fold sizes, assigned independently of the train/test split."""
    return df.withColumn(
        "fold",
        (digest_word(seeded_digest("transaction_id", seed), 1) % num_folds).cast("int"),
    )


def with_stratified_folds(
    df: DataFrame, label_col: str, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column such that fold sizes differ by at most one within each class.

    Each class's rows are assigned round-robin in hash order. The hash's leading bits partition even
    the majority class into many ranges, which avoids skew. ``df`` is scanned twice, so stage it first.
    """
    range_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 3
    )
    hashed_df = df.withColumn("_lot", xxhash64(lit(seed), "transaction_id"))
    range_expr = shiftright("_lot", 64 - range_bits)
    numbered_df = with_row_number(
        hashed_df, "_turn", ["_lot", "transaction_id"], [label_col], range_expr
    )
    return numbered_df.withColumn("fold", (col("_turn") % num_folds).cast("int")).drop(
        "_lot", "_turn"
    )


def compute_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Return a consecutive ``class_no`` (in label order) and a balanced ``weight`` for each class.

    The weight is total rows / (number of classes * rows in the class), so row weights sum to the row count.
    """
    class_counts_df = stage(df.groupBy(label_col).count(), "class_counts")
    mean_count = class_counts_df.agg(avg("count")).scalar()
    numbered_df = with_row_number(class_counts_df, "class_no", [label_col])
    return stage(
        numbered_df.select(
            label_col, "class_no", (mean_count / col("count")).alias("weight")
        ),
        "class_weights",
    )


def with_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add each row's class ``weight``. ``df`` is scanned twice, so stage it first."""
    return join_lookup(
        df, compute_class_weights(df, label_col).drop("class_no"), label_col
    )


def _split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")
