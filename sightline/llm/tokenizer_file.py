"""Read tokenizer files in the ``tokenizers`` JSON format and split text at safe pre-token boundaries."""

import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sightline.functions.arrow import to_numpy
from sightline.llm.batches import LOWER, TextBatch, Tokens

TokenizerDefinition = dict[str, Any]

# A byte-level vocabulary maps printable bytes to themselves and all other bytes to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CODE_POINT = {
    byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
}

# Latin-1 and basic Cyrillic letters. Normalization only affects their case, and a run of them is one pre-token.
_PLAIN_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿА-я]+"
# Limits of the per-worker split cache for all other fragments: number of entries and characters per fragment.
_FRAGMENT_CACHE_SIZE = 1 << 16
_MAX_CACHED_FRAGMENT_LENGTH = 32

# The two (normalizer, pre-tokenizer) configurations for which ``split_fragments`` is known to be safe.
_KEEPS_SPACES = (
    None,
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
)
_DROPS_SPACES = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
)


def read_definition(path: str) -> TokenizerDefinition:
    """Read a byte-level BPE tokenizer definition. A relative ``path`` is resolved against ``$TOKENIZER_DIR``, if set.

    Two configurations are supported: one preserves whitespace and case, the other drops whitespace and lowercases.
    """
    definition = json.loads(
        Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")
    )
    model = definition["model"]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (definition["normalizer"], definition["pre_tokenizer"]) in (
        _KEEPS_SPACES,
        _DROPS_SPACES,
    )
    no_token_flags = not any(
        token[flag] for token in definition["added_tokens"] for flag in flags
    )
    if not (
        is_supported
        and no_token_flags
        and model["type"] == "BPE"
        and not model["dropout"]
    ):
        raise ValueError(f"{path} is no byte-level BPE tokenizer of a supported kind.")
    return definition


def bytes_to_token(raw: bytes) -> str:
    """Convert raw bytes to their byte-level vocabulary representation."""
    return raw.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


def token_to_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary entry back to raw bytes."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def build_byte_pair_table(tokens: Iterable[bytes]) -> np.ndarray:
    """Build a 256x256 boolean table marking the adjacent byte pairs that occur in any of the tokens."""
    pairs = {token[i : i + 2] for token in tokens for i in range(len(token) - 1)}
    first_bytes, second_bytes = (
        np.frombuffer(b"".join(pairs), np.uint8).reshape(-1, 2).T
    )
    table = np.zeros((256, 256), bool)
    table[first_bytes, second_bytes] = True
    return table


def split_fragments(batch: TextBatch, protected_pairs: np.ndarray) -> Tokens:
    """Split texts into fragments that can be pre-tokenized independently, keeping ``protected_pairs`` intact.

    Regardless of context, a pre-token ends where ASCII whitespace follows another kind of character, and
    where an ASCII letter is followed by an ASCII non-letter.
    """
    data, classes = batch.data, batch.classes
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    left = data[boundaries - 1]
    right = data[boundaries]
    before_space = (right == 0x20) | ((right >= 0x09) & (right <= 0x0D))
    after_letter = (
        ((left | right) < 0x80)
        & (classes[boundaries - 1] >= LOWER)
        & (classes[boundaries] < LOWER)
    )
    split_mask = np.zeros(len(data), bool)
    split_mask[boundaries] = (before_space | after_letter) & ~protected_pairs[
        left, right
    ]
    return batch.split(split_mask)


class PreTokenizer:
    """Runs the steps before BPE merging through the ``tokenizers`` library, so its Unicode tables apply."""

    def __init__(self, definition: TokenizerDefinition):
        minimal_definition = {
            **definition,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(minimal_definition))
        self._normalize = (
            tokenizer.normalizer.normalize_str if definition["normalizer"] else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._drops_spaces = definition["normalizer"] is not None
        self.special_ids = {
            token["content"].encode(): token["id"]
            for token in definition["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(re.escape(raw.decode()) for raw in longest_first) or '(?!)'})"
        )
        self._remembered = lru_cache(_FRAGMENT_CACHE_SIZE)(self.split)

    def split_all(self, fragments: pa.Array) -> pa.ListArray:
        """Return the pre-tokens of each fragment. Most are plain words, which skip the library call."""
        is_plain = pc.match_substring_regex(
            fragments, f"^{'[ \n]' if self._drops_spaces else ' '}?{_PLAIN_LETTERS}$"
        )
        words = fragments.filter(is_plain)
        others = to_numpy(fragments.filter(pc.invert(is_plain)))
        if self._drops_spaces:
            words = pc.utf8_lower(pc.ascii_ltrim_whitespace(words))
        word_splits = pa.ListArray.from_arrays(
            np.arange(len(words) + 1, dtype=np.int32), words.cast(pa.large_binary())
        )
        other_splits = [
            (
                self._remembered(text)
                if len(text) <= _MAX_CACHED_FRAGMENT_LENGTH
                else self.split(text)
            )
            for text in others
        ]
        indices = (
            np.where(
                is_plain := to_numpy(is_plain),
                np.cumsum(is_plain),
                len(words) + np.cumsum(~is_plain),
            )
            - 1
        )
        return pa.concat_arrays(
            [word_splits, pa.array(other_splits, word_splits.type)]
        ).take(indices)

    def split(self, text: str) -> list[bytes]:
        """Split a text into pre-tokens. Each special token string becomes a separate pre-token."""
        pre_tokens = []
        for i, part in enumerate(self._specials.split(text)):
            if i % 2:
                pre_tokens.append(part.encode())
            else:
                pre_tokens.extend(
                    token_to_bytes(piece)
                    for piece, _ in self._pre_tokenize(self._normalize(part))
                )
        return pre_tokens
