"""Count tokens without materializing them or shuffling document text.

A text's token count is the sum over its pre-tokens, and a given pre-token always has the same length in tokens.
Tasks use a two-tier lookup for these lengths: a broadcast hash table of frequent pre-tokens, then on a miss
a per-worker cache backed by the tokenizer's BPE model.
"""

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, octet_length
from tokenizers import Tokenizer

from sightline.functions.arrow import to_numpy
from sightline.llm.batches import (
    WorkerSingleton,
    TextBatch,
    Tokens,
    map_texts,
    slice_batches,
    segment_sums,
    use_small_batches,
)
from sightline.llm.documents import texts
from sightline.llm.hashing import HashTable
from sightline.llm.tokenizer_file import (
    TokenizerDefinition,
    PreTokenizer,
    split_fragments,
    build_byte_pair_table,
    read_definition,
    bytes_to_token,
)

_KEY_BYTES = 15
# Frequency counters that a task keeps for each candidate pre-token it may emit.
_COUNTERS_PER_ENTRY = 4
# Limits of the per-worker cache for table misses: number of entries and bytes per pre-token.
_PRE_TOKEN_CACHE_SIZE = 1 << 18
_MAX_CACHED_PRE_TOKEN_BYTES = 64


def count_tokens(
    docs: DataFrame, tokenizer_file: str, table_entries: int = 1 << 16
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` for each row, matching the tokenizer library exactly.

    No special tokens are added, but a special token's string in a text counts as that token. Null or empty texts
    have zero tokens. The lookup table holds the top ``table_entries`` pre-tokens by approximate frequency over the
    whole corpus. Its contents only determine which tier serves a lookup and never affect the counts.
    """
    spark, text_df = docs.sparkSession, texts(docs)
    counter = WorkerSingleton(
        spark, CachedTokenCounter, read_definition(tokenizer_file)
    )
    length_table = _build_length_table(text_df, counter, table_entries)
    broadcast_table = WorkerSingleton(
        spark, HashTable, length_table.keys, length_table.values
    )
    with_sizes = text_df.withColumn("n_bytes", octet_length("text").cast("bigint"))
    return map_texts(
        with_sizes,
        lambda batch: [counter.get().count(batch, broadcast_table.get())],
        "n_tokens bigint",
    )


class CachedTokenCounter:
    """Per-worker token counter with an LRU cache for pre-tokens missing from the lookup table."""

    def __init__(self, definition: TokenizerDefinition):
        self._pre_tokenizer = PreTokenizer(definition)
        self._model = Tokenizer.from_str(json.dumps(definition)).model
        self._joined_pairs = build_byte_pair_table(self._pre_tokenizer.special_ids)
        self._remembered = lru_cache(_PRE_TOKEN_CACHE_SIZE)(self._encode)

    def count(self, batch: TextBatch, table: HashTable) -> np.ndarray:
        fragments, pre_tokens = self.pre_tokenize(batch)
        lengths = table.look_up(_pack_keys(pre_tokens.values))
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = list(
            map(self.length, to_numpy(pre_tokens.values.take(misses)))
        )
        return segment_sums(
            segment_sums(lengths, to_numpy(pre_tokens.offsets))[fragments.codes],
            fragments.bounds,
        )

    def length(self, pre_token: bytes) -> int:
        return (
            self._remembered(pre_token)
            if len(pre_token) <= _MAX_CACHED_PRE_TOKEN_BYTES
            else self._encode(pre_token)
        )

    def pre_tokenize(self, batch: TextBatch) -> tuple[Tokens, pa.ListArray]:
        """Return the batch's fragments and the pre-tokens of each distinct fragment."""
        fragments = split_fragments(batch, self._joined_pairs)
        return fragments, self._pre_tokenizer.split_all(fragments.distinct)

    def _encode(self, pre_token: bytes) -> int:
        return (
            1
            if pre_token in self._pre_tokenizer.special_ids
            else len(self._model.tokenize(bytes_to_token(pre_token)))
        )


def _build_length_table(
    text_df: DataFrame, measure: WorkerSingleton, entries: int
) -> HashTable:
    """Merge each partition's most frequent pre-tokens into a length lookup table. Only the table is collected."""
    use_small_batches(text_df.sparkSession)
    find_candidates = partial(_find_heavy_hitters, measure=measure, entries=entries)
    candidates = text_df.select("text").mapInArrow(
        find_candidates, "pre_token binary, uses bigint"
    )
    totals = (
        candidates.groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    top_k = totals.orderBy(desc("uses"), "pre_token").limit(entries).select("pre_token")
    frequent = top_k.mapInArrow(
        partial(_add_lengths, measure=measure), "pre_token binary, length int"
    ).toArrow()
    return HashTable.build(
        _pack_keys(frequent["pre_token"].combine_chunks()),
        to_numpy(frequent["length"]).astype("u1"),
    )


def _find_heavy_hitters(
    batches: Iterable[pa.RecordBatch], measure: WorkerSingleton, entries: int
) -> Iterator[pa.RecordBatch]:
    """Find frequent pre-tokens in bounded memory (Misra and Gries, 1982), decrementing all counters when full."""
    max_counters = _COUNTERS_PER_ENTRY * entries
    summary = pa.schema({"pre_token": pa.binary(), "uses": pa.int64()}).empty_table()
    for batch in slice_batches(batches):
        fragments, pre_tokens = measure.get().pre_tokenize(TextBatch(batch["text"]))
        counts = np.bincount(fragments.codes)[
            to_numpy(pc.list_parent_indices(pre_tokens))
        ]
        batch_counts = pa.table(
            [pre_tokens.values.cast(pa.binary()), counts], schema=summary.schema
        )
        eligible = batch_counts.filter(
            pc.less_equal(pc.binary_length(batch_counts["pre_token"]), _KEY_BYTES)
        )
        grouped = pa.concat_tables([summary, eligible]).group_by(
            "pre_token", use_threads=False
        )
        totals = grouped.aggregate([("uses", "sum")])
        counts = to_numpy(totals["uses_sum"])
        cutoff = (
            np.partition(counts, -max_counters - 1)[-max_counters - 1]
            if len(counts) > max_counters
            else 0
        )
        summary = pa.table(
            [totals["pre_token"], counts - cutoff], schema=summary.schema
        ).filter(counts > cutoff)
    yield from summary.sort_by([("uses", "descending")]).slice(0, entries).to_batches()


def _add_lengths(
    batches: Iterable[pa.RecordBatch], measure: WorkerSingleton
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = map(measure.get().length, batch["pre_token"].to_pylist())
        yield batch.append_column("length", pa.array(lengths, pa.int32()))


def _pack_keys(pre_tokens: pa.Array) -> np.ndarray:
    """Pack each pre-token into two 64-bit words: its first 15 bytes, zero-padded, and its size, capped at 16.

    Only pre-tokens of up to 15 bytes are stored (17 bytes per slot), so a hit is an exact match, never a collision.
    """
    sizes = to_numpy(pc.binary_length(pre_tokens))
    packed = np.zeros((len(sizes), _KEY_BYTES + 1), np.uint8)
    prefix_mask = np.arange(_KEY_BYTES + 1) < np.minimum(sizes, _KEY_BYTES)[:, None]
    prefixes = pc.binary_slice(pre_tokens, 0, _KEY_BYTES).buffers()[2]
    packed[prefix_mask] = np.frombuffer(
        prefixes or b"", np.uint8, np.count_nonzero(prefix_mask)
    )
    packed[:, -1] = np.minimum(sizes, _KEY_BYTES + 1)
    return packed.view(np.uint64).T
