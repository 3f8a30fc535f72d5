"""Byte-pair encoding (BPE) and decoding using guaranteed token boundaries.

Every merge produces a vocabulary token, so two bytes that are not adjacent in any token can never be
merged and always have a token boundary between them. The fragments between these boundaries are encoded
independently and their ids concatenated. Fragments are short and repeat often, so a task deduplicates
them per batch and vectorizes the merges across the distinct fragments.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from sightline.functions.arrow import from_lists, to_lists, to_numpy
from sightline.llm.batches import (
    WorkerSingleton,
    TextBatch,
    map_texts,
    segment_sums,
    use_small_batches,
)
from sightline.llm.documents import texts
from sightline.llm.merges import ABSORBED, MergeRules
from sightline.llm.tokenizer_file import (
    TokenizerDefinition,
    PreTokenizer,
    split_fragments,
    build_byte_pair_table,
    read_definition,
    bytes_to_token,
    token_to_bytes,
)


class BytePairCodec:
    """Encodes and decodes DataFrames using a whitespace-preserving, byte-level BPE tokenizer file."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        definition = read_definition(tokenizer_file)
        unsupported_options = (
            "end_of_word_suffix",
            "continuing_subword_prefix",
            "ignore_merges",
        )
        if definition["normalizer"] or any(
            map(definition["model"].get, unsupported_options)
        ):
            raise ValueError(
                f"{tokenizer_file} is no plain byte-level BPE, so its ids don't give a text back."
            )
        self._encoder = WorkerSingleton(spark, FragmentEncoder, definition)
        self._token_bytes = WorkerSingleton(
            spark, partial(pa.array, type=pa.large_binary()), _bytes_by_id(definition)
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for each row, in one pass without a shuffle.

        No special tokens, truncation or padding are added. Special tokens already in the text are encoded
        as their ids. Null or empty text produces an empty array.
        """
        encoder = self._encoder
        return map_texts(
            texts(docs), lambda batch: [encoder.get().encode(batch)], "ids array<int>"
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode the ``ids`` column into ``text``, including special tokens.

        Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 bytes
        become replacement characters.
        """
        df = encoded_df.drop("text")
        token_bytes = self._token_bytes

        def decode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column("text", _decode(batch["ids"], token_bytes.get()))
                for batch in batches
            )

        use_small_batches(df.sparkSession)
        return df.mapInArrow(
            decode_batches, StructType([*df.schema]).add("text", StringType())
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` with one Python worker per task instead of two."""
        encoder = self._encoder
        token_bytes = self._token_bytes

        def encode_and_decode(batch: TextBatch) -> list[pa.Array]:
            ids = encoder.get().encode(batch)
            return [ids, _decode(ids, token_bytes.get())]

        return map_texts(texts(docs), encode_and_decode, "ids array<int>, text string")


class FragmentEncoder:
    """Worker-side encoder holding the pre-tokenizer, the merge rules and the table of mergeable byte pairs."""

    def __init__(self, definition: TokenizerDefinition):
        vocabulary = definition["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in definition["model"]["merges"]
        )
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeRules(rules)
        self._byte_ids = np.array(
            [vocabulary[bytes_to_token(bytes([byte]))] for byte in range(256)]
        )
        self._pre_tokenizer = PreTokenizer(definition)
        self.joined_pairs = build_byte_pair_table(_bytes_by_id(definition))

    def encode(self, batch: TextBatch) -> pa.Array:
        """Return each text's token ids, splitting at guaranteed boundaries between pre-tokens, then within them."""
        fragments = split_fragments(batch, self.joined_pairs)
        pre_tokens = self._pre_tokenizer.split_all(fragments.distinct)
        ids, counts = self._encode_pre_tokens(pre_tokens.values)
        ids, counts = from_lists(
            to_lists(ids, segment_sums(counts, to_numpy(pre_tokens.offsets))).take(
                fragments.codes
            )
        )
        return to_lists(ids, segment_sums(counts, fragments.bounds))

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids in order, and the number of ids per pre-token."""
        batch = TextBatch(pre_tokens)
        symbols = self._byte_ids[batch.data]
        split_mask = ~self.joined_pairs[np.roll(batch.data, 1), batch.data]
        split_mask[batch.offsets[:-1]] = True
        for token, token_id in self._pre_tokenizer.special_ids.items():
            starts = batch.offsets[:-1][to_numpy(pc.equal(batch.texts, token.decode()))]
            symbols[starts[:, None] + np.arange(len(token))] = [
                token_id,
                *[ABSORBED] * (len(token) - 1),
            ]
        merged = self._merges.apply(symbols, split_mask)
        return merged[merged != ABSORBED].astype(np.int32), segment_sums(
            merged != ABSORBED, batch.offsets
        )


def _bytes_by_id(definition: TokenizerDefinition) -> list[bytes]:
    id_to_bytes = {
        token_id: token_to_bytes(token)
        for token, token_id in definition["model"]["vocab"].items()
    }
    id_to_bytes.update(
        (token["id"], token["content"].encode()) for token in definition["added_tokens"]
    )
    return [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]


def _decode(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids, lengths = from_lists(id_lists)
    is_valid = (ids >= 0) & (ids < len(token_bytes))
    counts = segment_sums(is_valid, np.concatenate([[0], np.cumsum(lengths)]))
    token_lists = to_lists(token_bytes.take(ids[is_valid].astype(np.int32)), counts)
    byte_strings = pc.binary_join(
        token_lists, pa.scalar(b"", pa.large_binary())
    ).to_pylist()
    return pa.array([raw.decode(errors="replace") for raw in byte_strings], pa.string())
