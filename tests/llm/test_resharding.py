"""Test min-cost flow against brute force, and resharding for scale-up, scale-down and failure recovery."""

import zlib
from itertools import permutations
from unittest.mock import Mock

import numpy as np
import pytest

from sightline.llm import min_cost_flow, queries
from sightline.llm.min_cost_flow import solve_min_cost_flow
from sightline.llm.resharding import ShardedCorpus, plan_transfers
from sightline.sources import files
from tests.llm.corpus import (
    make_documents_df,
    read_fixture_rows,
    sort_rows,
    generate_text,
)


def get_validated_listing(corpus):
    """Return the shard listing after asserting that each shard's slots are contiguous from zero."""
    listing = queries.shard_listing(corpus).toPandas()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in listing.groupby("shard").slot
    )
    return listing.set_index("doc_id").sort_index()


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(0, 3, 5)
    sinks = rng.integers(0, 4, 6)
    costs = rng.integers(0, 9, (3, 4))
    supplies = np.bincount(sources, minlength=3)
    capacities = np.bincount(sinks, minlength=4)
    flow = solve_min_cost_flow(supplies, capacities, costs)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supplies).all()
        and (flow.sum(axis=0) <= capacities).all()
    )
    assert (flow * costs).sum() == min(
        costs[sources, list(assignment)].sum() for assignment in permutations(sinks, 5)
    )


def test_plan_transfers_minimizes_cost_and_enforces_capacity():
    shards = np.repeat([0, 1], 4)
    sizes = np.full(8, 10)
    rack_local_targets = plan_transfers(
        shards, sizes, [20] * 4, cost=lambda src, dst: 1 if (src + dst) == 3 else 9
    )
    assert rack_local_targets.tolist() == [0, 0, 3, 3, 1, 1, 2, 2]
    with pytest.raises(ValueError, match="can't take"):
        plan_transfers(shards, sizes, [30, 30])


def test_planning_1000_shards_takes_two_shortest_path_searches(monkeypatch):
    search_spy = Mock(wraps=min_cost_flow._cheapest_path)
    monkeypatch.setattr(min_cost_flow, "_cheapest_path", search_spy)
    shards = np.repeat(np.arange(1000), 10)
    targets = plan_transfers(shards, np.full(len(shards), 2**30), [8 * 2**30] * 1250)
    assert (
        set(np.bincount(targets)) == {8} and np.count_nonzero(targets != shards) == 2000
    )
    assert search_spy.call_count == 2


def test_scaling_up_and_down_moves_near_minimum_bytes(spark, medium_data, tmp_path):
    corpus = ShardedCorpus.create(queries.read(spark, medium_data), str(tmp_path), 6)
    texts = dict(sorted(read_fixture_rows(medium_data)))
    before = get_validated_listing(corpus)
    for num_shards in (8, 5):
        resharded = corpus.reshard(num_shards)
        after = get_validated_listing(ShardedCorpus.open(spark, str(tmp_path)))
        assert after["size"].tolist() == [
            len(text.encode()) + 16 for text in texts.values()
        ]
        assert after.text_crc32.tolist() == [
            zlib.crc32(text.encode()) for text in texts.values()
        ]
        assert after.groupby("text_crc32").shard.nunique().max() == 1
        shard_sizes = after.groupby("shard")["size"].sum()
        previous_sizes = before.groupby("shard")["size"].sum()
        assert (
            shard_sizes.index.tolist() == list(range(num_shards))
            and np.ptp(shard_sizes) <= after["size"].max()
        )
        min_bytes_moved = (
            previous_sizes.sum()
            - np.minimum(previous_sizes[:num_shards], shard_sizes.mean()).sum()
        )
        assert after["size"][after.shard != before.shard].sum() == pytest.approx(
            min_bytes_moved, rel=0.05
        )
        assert set(resharded.manifest.file) & set(corpus.manifest.file)
        assert get_validated_listing(corpus).equals(before)
        corpus, before = resharded, after
    assert corpus.read(shard=2).count() == (before.shard == 2).sum()


def test_reshard_splits_hot_group_and_supports_uneven_capacities(spark, tmp_path):
    rows = [
        (doc_id, generate_text(0 if doc_id % 3 == 0 else doc_id, 20))
        for doc_id in range(900)
    ]
    corpus = ShardedCorpus.create(make_documents_df(spark, rows), str(tmp_path), 2)
    tenth = corpus.manifest.bytes.sum() // 10 + 1
    shard_sizes = (
        get_validated_listing(
            corpus.reshard([tenth, 2 * tenth, 2 * tenth, 2 * tenth, 3 * tenth])
        )
        .groupby("shard")["size"]
        .sum()
    )
    assert (shard_sizes / tenth).tolist() == pytest.approx([1, 2, 2, 2, 3], abs=0.05)


def test_file_size_is_bounded_for_large_shards_and_groups(spark, tmp_path, both_paths):
    rows = [
        (doc_id, generate_text(0 if doc_id % 10 == 0 else doc_id, 20))
        for doc_id in range(1500)
    ]
    corpus = ShardedCorpus.create(
        make_documents_df(spark, rows),
        str(tmp_path),
        2,
        blocks_per_shard=2,
        file_bytes=8000,
    )
    assert corpus.manifest.groupby("file").bytes.sum().max() < 2 * 8000
    assert get_validated_listing(corpus.reshard(3)).index.tolist() == list(range(1500))


def test_edge_case_rows_are_preserved_after_failed_reshard(
    spark, odd_docs, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("a failure made up for the test")

    corpus = ShardedCorpus.create(odd_docs, str(tmp_path), 2)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(files, "write_json", fail_write)
        corpus.reshard(5)
    reopened = ShardedCorpus.open(spark, str(tmp_path))
    resharded = reopened.reshard(5)
    assert (
        reopened.shards,
        resharded.generation,
        len(get_validated_listing(resharded)),
    ) == (2, 1, odd_docs.count())
    assert sort_rows(resharded.read().select("document.*").collect()) == sort_rows(
        odd_docs.collect()
    )
    with pytest.raises(FileExistsError):
        ShardedCorpus.create(odd_docs, str(tmp_path), 2)


def test_empty_table_produces_empty_shards(spark, no_docs, tmp_path):
    ShardedCorpus.create(no_docs, str(tmp_path), 3).reshard(4)
    assert queries.shard_listing(ShardedCorpus.open(spark, str(tmp_path))).isEmpty()
