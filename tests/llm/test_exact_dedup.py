"""Tests for exact deduplication against a brute-force reference, and for its fuse filters and snapshots."""

import hashlib
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from sightline.llm import queries, sql
from sightline.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    match_batch,
)
from sightline.llm.fuse_filter import FuseFilter
from sightline.workspace import stage
from tests.helpers import assert_same_table
from tests.llm.corpus import make_documents_df, sort_rows, generate_text


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((doc_id, text or ""))
    for content, members in groups.items():
        canonical = min(members, key=lambda row: (-len(row[1]), row[0] is None, row[0]))
        for row in members:
            yield row[0], canonical[0], len(members), row == canonical, hashlib.sha256(
                content.encode()
            ).hexdigest()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63, size + 50_000), [size]
    )
    fuse_filter = FuseFilter.build(np.concatenate([keys, keys[:5]]))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() == pytest.approx(
        1 / 256, rel=0.3
    )
    assert size < 200_000 or 8 * len(fuse_filter.slots) / size < 9.6


def test_exact_copies_query_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_data}/documents.parquet'"
        )
        assert_same_table(
            queries.exact_copies(spark, medium_data),
            connection.sql(sql.EXACT_COPIES).to_arrow_table(),
        )


def test_matches_brute_force_on_edge_case_rows(odd_docs, odd_rows):
    assert sort_rows(find_exact_duplicates(odd_docs).collect()) == sort_rows(
        brute_force_dedup(odd_rows)
    )


def test_handles_digest_collisions_and_hot_key_across_batches(spark, small_limits):
    rows = [
        (
            doc_id,
            "hot" + " " * (doc_id % 7) if doc_id % 3 else generate_text(doc_id % 40, 5),
        )
        for doc_id in range(400)
    ]
    actual = find_exact_duplicates(
        make_documents_df(spark, rows), batches=3, digest_bits=3
    )
    assert sort_rows(actual.collect()) == sort_rows(brute_force_dedup(rows))


def test_handles_mix_of_shared_and_unique_digests(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id % 90 + doc_id // 150 * 30, 4) + " " * (doc_id % 4),
        )
        for doc_id in range(300)
    ]
    assert sort_rows(
        find_exact_duplicates(make_documents_df(spark, rows), digest_bits=7).collect()
    ) == sort_rows(brute_force_dedup(rows))


def test_keeps_one_row_per_group_and_preserves_columns(odd_docs, odd_rows):
    deduplicated = drop_exact_duplicates(odd_docs, batches=1)
    actual_rows = deduplicated.collect()
    assert deduplicated.columns == odd_docs.columns and set(actual_rows) <= set(
        odd_docs.collect()
    )
    assert sort_rows([row.doc_id] for row in actual_rows) == sort_rows(
        row[:1] for row in set(brute_force_dedup(odd_rows)) if row[3]
    )


def test_snapshot_detects_duplicates_in_later_batch_and_prunes_buckets(spark, tmp_path):
    first_batch = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 9)) for doc_id in range(300)]
    )
    Snapshot.seal(first_batch, match_batch(first_batch), str(tmp_path / "first"))
    snapshot = Snapshot.open(spark, str(tmp_path / "first"))
    second_batch = make_documents_df(
        spark,
        [
            (-1, generate_text(7, 9) + "\n"),
            (500, "new"),
            (501, "n e w"),
            (502, "other"),
        ],
    )
    matches = match_batch(second_batch, [snapshot])[
        "doc_id", "first_id", "seen_before"
    ].collect()
    assert sorted(matches) == [
        (-1, 7, True),
        (500, 500, False),
        (501, 500, False),
        (502, 502, False),
    ]
    assert (
        snapshot.screen(
            spark.range(5000).selectExpr("xxhash64(id) AS digest"), 5000
        ).count()
        < 50
    )
    # Deliberately corrupt other buckets so that the lookup fails if it reads them.
    for path in (tmp_path / "first/entries").glob("bucket=[1-9]/*.parquet"):
        path.write_bytes(b"damaged")
    assert (
        snapshot.look_up(stage(spark.range(1).toDF("digest"), "digests")).count() == 0
    )
    with pytest.raises(FileNotFoundError):
        Snapshot.open(spark, str(tmp_path / "second"))


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()
