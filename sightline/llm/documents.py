"""Standard document columns used by the operators, and helpers to sample, filter and deduplicate documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    nullif,
    struct,
    xxhash64,
)

from sightline.operators.joins import broadcast_if_small, join_lookup
from sightline.workspace import stage

# Composite join key for documents. It includes the text hash because ids may be null or duplicated.
DOC_KEY_COLUMNS = ["doc_id", "text_hash"]

_NULL_ID_SENTINEL = 2**63 - 1


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with output columns."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitized_text().alias("text")
    )


def with_doc_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS``, ``text`` and ``extra_cols``, replacing null ids with the maximum bigint."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    text = sanitized_text()
    return docs.select(
        doc_id.alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *extra_cols
    )


def restore_null_ids(df: DataFrame, *id_cols: str) -> DataFrame:
    """Convert the sentinel set by ``with_doc_key`` back to null in ``id_cols``."""
    return df.withColumns(
        {name: nullif(col(name), lit(_NULL_ID_SENTINEL)) for name in id_cols}
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``DOC_KEY_COLUMNS``, preserving all document columns."""
    return _filter_by_doc_key(
        docs, stage(rejected.select(*DOC_KEY_COLUMNS), "rejected"), "left_anti"
    ).select("row.*")


def choose_survivors(
    members: DataFrame, group_cols: Sequence[str], *order_by: Column
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to staged rows that have ``DOC_KEY_COLUMNS`` and ``group_cols``.

    Each group keeps the row with the lowest ``order_by`` values, with ties broken by smallest id. Groups are
    aggregated before the shuffle and large ones are salted in the join, so any amount of skew is supported.
    """
    rank = struct(*order_by, *DOC_KEY_COLUMNS)
    groups = members.groupBy(*group_cols).agg(
        F.min(rank).alias("best"), count("*").alias("group_size")
    )
    joined = join_lookup(
        members, stage(groups.filter("group_size > 1"), "groups"), group_cols
    )
    best = coalesce("best", rank)
    decision_cols = {
        "keep_id": best["doc_id"],
        "group_size": coalesce("group_size", lit(1)),
        "kept": best == rank,
    }
    return joined.withColumns(decision_cols).drop("best")


def keep_survivors(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per ``choose_survivors`` group, even if that row has duplicates."""
    key_counts = (
        decisions.filter("group_size > 1").groupBy(*DOC_KEY_COLUMNS, "kept").count()
    )
    duplicates = stage(key_counts.filter("NOT kept OR count > 1"), "surplus")
    deduped = _filter_by_doc_key(docs, duplicates.select(*DOC_KEY_COLUMNS), "left_anti")
    keys_to_restore = duplicates.filter("kept").select(*DOC_KEY_COLUMNS)
    if keys_to_restore.count():
        deduped = deduped.union(
            _filter_by_doc_key(docs, keys_to_restore, "left_semi").dropDuplicates(
                DOC_KEY_COLUMNS
            )
        )
    return deduped.select("row.*")


def sample_texts(docs: DataFrame, max_rows: int) -> DataFrame:
    """Return ``doc_id`` and ``text`` for up to ``max_rows`` documents, sampled by lowest id hash."""
    return _fetch_sample(docs, texts(docs).select("doc_id"), max_rows)


def sample_labelled(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Like ``sample_texts``, but only for documents whose ``labels[label_col]`` is 0 or 1, returned as ``label``."""
    return _fetch_sample(docs, _valid_labels(labels, label_col), max_rows)


def sample_distinct_texts(docs: DataFrame, max_rows: int) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and ``text`` for up to ``max_rows`` distinct texts, sampled by lowest text hash."""
    return _fetch_distinct(
        docs,
        with_doc_key(docs).groupBy("text_hash").agg(F.min("doc_id").alias("doc_id")),
        max_rows,
    )


def sample_distinct_labelled(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Like ``sample_distinct_texts``, but only for labelled documents. Duplicate texts get their maximum ``label``."""
    labelled = (
        with_doc_key(docs.filter("doc_id IS NOT NULL"))
        .drop("text")
        .join(_valid_labels(labels, label_col), "doc_id")
    )
    deduped = labelled.groupBy("text_hash").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    return _fetch_distinct(docs, deduped, max_rows)


def _valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    typed = labels.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        labels[label_col].cast("double").alias("label"),
    )
    return typed.filter("label IN (0, 1)")


def _fetch_distinct(docs: DataFrame, candidates: DataFrame, max_rows: int) -> DataFrame:
    sampled = candidates.orderBy("text_hash").limit(max_rows)
    return (
        with_doc_key(docs)
        .join(broadcast(sampled), DOC_KEY_COLUMNS)
        .dropDuplicates(DOC_KEY_COLUMNS)
    )


def _fetch_sample(docs: DataFrame, candidates: DataFrame, max_rows: int) -> DataFrame:
    """Sample deterministically, regardless of partitioning. For duplicate ids, take the maximum of each column."""
    ordered = candidates.filter("doc_id IS NOT NULL").orderBy(
        xxhash64("doc_id"), *candidates.columns
    )
    sampled = texts(docs).join(broadcast(ordered.limit(max_rows).distinct()), "doc_id")
    return sampled.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in sampled.columns[1:])
    )


def _filter_by_doc_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    keyed_docs = with_doc_key(docs, struct("*").alias("row")).drop("text")
    return keyed_docs.join(broadcast_if_small(doc_keys), DOC_KEY_COLUMNS, how)
