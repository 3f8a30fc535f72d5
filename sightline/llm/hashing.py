"""Hashing and looking up whole arrays of 64-bit integers inside tasks."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of the bits, as unsigned numbers."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ mixed >> 30) * _MULTIPLIERS[0]
    mixed = (mixed ^ mixed >> 27) * _MULTIPLIERS[1]
    return mixed ^ mixed >> 31


@dataclass(frozen=True)
class HashTable:
    """An open-addressed table in two flat arrays. A key is a column of 64-bit words, and a value is never zero."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> Self:
        """From distinct keys. At least half of the slots stay free."""
        size = 2 ** (2 * len(values) - 1).bit_length()
        table = cls(
            np.zeros((len(keys), size), keys.dtype), np.zeros(size, values.dtype)
        )
        waiting = np.arange(len(values))
        slots = table._home(keys)
        while len(waiting):
            settles = np.zeros(len(waiting), bool)
            settles[np.unique(slots, return_index=True)[1]] = True
            settles &= table.values[slots] == 0
            table.keys[:, slots[settles]] = keys[:, waiting[settles]]
            table.values[slots[settles]] = values[waiting[settles]]
            waiting = waiting[~settles]
            slots = (slots[~settles] + 1) % size
        return table

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Each key's value, or zero if the table doesn't hold it."""
        found = np.zeros(keys.shape[1], np.int64)
        waiting, slots = np.arange(len(found)), self._home(keys)
        while len(waiting):
            values = self.values[slots]
            hit = reduce(
                np.logical_and,
                (
                    stored[slots] == asked[waiting]
                    for stored, asked in zip(self.keys, keys)
                ),
            )
            found[waiting] = values * hit
            goes_on = np.flatnonzero(~hit & (values != 0))
            waiting, slots = waiting[goes_on], (slots[goes_on] + 1) & (
                len(self.values) - 1
            )
        return found

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = reduce(
            lambda mixed, word: mix_bits(mixed ^ word.view(np.uint64)), keys, 0
        )
        return (hashes & (len(self.values) - 1)).view(np.int64)
