"""Static membership filter for 64-bit keys, about nine bits per key (Graf and Lemire, "Binary Fuse Filters", 2022)."""

import math
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np

from sightline.llm.hashing import mix_bits


@dataclass(frozen=True)
class FuseFilter:
    """A binary fuse filter: each key hashes to slots in three adjacent segments, which XOR to its 8-bit fingerprint.

    There are no false negatives, and the false positive rate is 1/256.
    """

    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a filter deterministically. Key order and duplicates don't affect the result."""
        keys = np.unique(keys)
        # Sizing formulas from the paper for a filter with three slots per key.
        size = max(len(keys), 2)
        segment_length = 2 ** min(18, int(math.log(size, 3.33) + 2.25))
        slots_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(3, math.ceil(size * slots_per_key / segment_length))
        # Construction occasionally fails. Retry with a new seed, adding a segment after every four failures.
        for seed in count():
            candidate = cls(
                seed,
                segment_length,
                np.zeros((num_segments + seed // 4) * segment_length, np.uint8),
            )
            if candidate._fill(keys):
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slot_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.slots[slot_indices], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix_bits(mix_bits(keys) + self.seed)
        length = self.segment_length
        first = (hashes >> 32) * (len(self.slots) - 2 * length) >> 32
        second = (first + length) ^ (hashes >> 18) % length
        third = (first + 2 * length) ^ hashes % length
        return np.column_stack([first, second, third]).astype(np.intp), mix_bits(
            hashes
        ).astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse order. Return False if peeling stalls."""
        slot_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(slot_indices.ravel(), minlength=len(self.slots))
        key_index_sums = np.zeros(len(self.slots), np.int64)
        np.add.at(
            key_index_sums, slot_indices.ravel(), np.repeat(np.arange(len(keys)), 3)
        )
        peel_rounds = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            peel_rounds.append((peeled, singletons[first_indices]))
            affected_slots = slot_indices[peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.repeat(peeled, 3))
            singletons = affected_slots[key_counts[affected_slots] == 1]
        if key_counts.any():
            return False
        for peeled, free_slots in reversed(peel_rounds):
            self.slots[free_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.slots[slot_indices[peeled]], axis=1
            )
        return True
