"""Feature extraction for the secret tagger: token shape, neighbouring tokens and file type."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from sightline.functions.arrow import to_numpy
from sightline.llm.batches import (
    DIGIT,
    LOWER,
    MARK,
    UPPER,
    TextBatch,
    Tokens,
    segment_sums,
)

_WORDS = 1 << 16
_SHAPES = 1024
_SPACINGS = 4
_FILE_KINDS = 9
_LENGTH_BIN_EDGES = [2, 4, 8, 12, 16, 24, 32]
_MARK_SHAPES = 768
_IS_HEX = np.isin(np.arange(256), list(b"0123456789abcdefABCDEF"))

# Each feature template is (property name, cardinality, offset of the token it is read from).
_TEMPLATES = (
    *(("word", _WORDS, offset) for offset in (-4, -3, -2, -1, 0, 1)),
    *(("spaced_shape", _SHAPES * _SPACINGS, offset) for offset in (-2, -1, 0, 1, 2)),
    *(("spacing", _SPACINGS, offset) for offset in (-1, 0)),
    ("length", len(_LENGTH_BIN_EDGES) + 1, 0),
    ("mixture", 3, 0),
    ("file_kind", _FILE_KINDS, 0),
    ("shape_in_file", _SHAPES * _FILE_KINDS, 0),
)
FEATURES_PER_TOKEN = len(_TEMPLATES)
# Each template reserves one extra padding value for neighbours outside the text.
FEATURE_COUNT = sum(cardinality + 1 for _, cardinality, _ in _TEMPLATES)


def extract_token_features(batch: TextBatch, tokens: Tokens) -> Iterator[np.ndarray]:
    """Yield the feature index of every token for each template. Features never cross document boundaries."""
    properties = _token_properties(batch, tokens)
    base_index = 0
    starts = tokens.bounds[:-1]
    ends = tokens.bounds[1:]
    for name, cardinality, offset in _TEMPLATES:
        features = np.roll(properties[name], -offset)
        for step in range(abs(offset)):
            boundary_indices = starts + step if offset < 0 else ends - 1 - step
            features[boundary_indices[ends - starts > step]] = cardinality
        yield features + base_index
        base_index += cardinality + 1


def _token_properties(batch: TextBatch, tokens: Tokens) -> dict[str, np.ndarray]:
    distinct_properties = _distinct_token_properties(TextBatch(tokens.distinct))
    properties = {
        name: values.astype(np.intp)[tokens.codes]
        for name, values in distinct_properties.items()
    }
    is_adjacent = np.concatenate(
        [[False], tokens.starts[1:] == tokens.ends[:-1], [False]]
    )[: len(tokens.codes) + 1]
    is_adjacent[tokens.bounds] = False
    spacing = 2 * is_adjacent[:-1] + is_adjacent[1:]
    # Prose, markup and configuration differ in their proportions of assignment and punctuation tokens.
    lengths = np.diff(tokens.bounds)
    first_bytes = batch.data[tokens.starts]
    assign_ratio = segment_sums(
        np.isin(first_bytes, list(b"=:")), tokens.bounds
    ) / np.maximum(lengths, 1)
    punct_ratio = segment_sums(
        properties["shape"] >= _MARK_SHAPES, tokens.bounds
    ) / np.maximum(lengths, 1)
    file_kind = np.repeat(
        3 * np.digitize(assign_ratio, [0.005, 0.05])
        + np.digitize(punct_ratio, [0.25, 0.5]),
        lengths,
    )
    return properties | {
        "spacing": spacing,
        "spaced_shape": properties["shape"] * _SPACINGS + spacing,
        "file_kind": file_kind,
        "shape_in_file": properties["shape"] * _FILE_KINDS + file_kind,
    }


def _distinct_token_properties(tokens: TextBatch) -> dict[str, np.ndarray]:
    """Compute the context-independent properties of each distinct token.

    A word's shape encodes its character classes, length and number of class transitions.
    Each punctuation mark is its own shape.
    """
    data = tokens.data
    classes = tokens.classes
    starts = tokens.offsets[:-1]
    flags = (
        classes == DIGIT,
        classes == LOWER,
        classes == UPPER,
        data >= 0x80,
        ~_IS_HEX[data],
    )
    class_bits = np.bitwise_or.reduceat(
        sum(flag.view(np.uint8) << bit for bit, flag in enumerate(flags)), starts
    )
    transitions = classes != np.roll(classes, 1)
    transitions[starts] = False
    transition_bin = np.digitize(segment_sums(transitions, tokens.offsets), [2, 5])
    length_bin = np.digitize(np.diff(tokens.offsets), _LENGTH_BIN_EDGES)
    word_shape = (
        class_bits.astype(np.intp) * (len(_LENGTH_BIN_EDGES) + 1) + length_bin
    ) * 3 + transition_bin
    punct_shape = _MARK_SHAPES + np.minimum(data[starts], 0x80).astype(np.intp)
    lowercased = to_numpy(pc.ascii_lower(tokens.texts).cast("large_binary"))
    return {
        "word": np.fromiter(map(zlib.crc32, lowercased), np.int64) % _WORDS,
        "shape": np.where(classes[starts] == MARK, punct_shape, word_shape),
        "length": length_bin,
        "mixture": transition_bin,
    }
