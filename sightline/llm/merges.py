"""Apply ranked byte-pair encoding (BPE) merges to many independent fragments."""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from sightline.llm.hashing import HashTable

# Sentinel for a symbol that was merged into its predecessor. Also separates fragments.
ABSORBED = -1

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
# Fragments of up to this many symbols are merged in one vectorized batch.
_SHORT_FRAGMENT_LENGTH = 48


class MergeRules:
    """BPE rules (left, right, merged) in priority order. Within a fragment, ties go to the leftmost pair."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._by_pair = {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(rules)
        }
        left_ids, right_ids = np.array(list(self._by_pair), np.int64).reshape(-1, 2).T
        priorities = np.array(
            [len(rules) - rank for rank, _ in self._by_pair.values()], np.int32
        )
        self._priorities = HashTable.build(
            (left_ids << _POSITION_BITS | right_ids)[None], priorities
        )
        self._merged_by_priority = np.array(
            [ABSORBED, *(merged for _, _, merged in reversed(rules))]
        )

    def apply(self, symbols: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Merge within the fragments delimited by ``start_mask``, storing each token at its first symbol's index."""
        positions = np.arange(len(symbols)) + np.cumsum(start_mask)
        padded = np.full(len(symbols) + np.count_nonzero(start_mask) + 1, ABSORBED)
        padded[positions] = symbols
        starts = positions[start_mask]
        spans = np.column_stack([starts, np.append(starts, len(padded))[1:] - 1])
        lengths = spans[:, 1] - starts
        for start, end in spans[lengths > _SHORT_FRAGMENT_LENGTH]:
            padded[start:end] = self._merge_long(padded[start:end].tolist())
        self._merge_in_step(
            padded, spans[(lengths > 1) & (lengths <= _SHORT_FRAGMENT_LENGTH)]
        )
        return padded[positions]

    def _merge_in_step(self, symbols: np.ndarray, spans: np.ndarray) -> None:
        """Merge in place, applying one merge to every active fragment per iteration.

        Each candidate packs a pair's priority into the high bits and its inverted position into the low bits.
        """

        def pack_candidates(left_pos: np.ndarray, right_pos: np.ndarray) -> np.ndarray:
            priorities = self._priorities.look_up(
                (symbols[left_pos] << _POSITION_BITS | symbols[right_pos])[None]
            )
            return priorities << _POSITION_BITS | _POSITION_MASK - left_pos

        prev_pos = np.arange(len(symbols)) - 1
        next_pos = np.arange(len(symbols)) + 1
        packed = np.append(pack_candidates(prev_pos[1:], next_pos[:-1]), 0)
        while len(spans):
            best = np.maximum.reduceat(packed, spans.ravel())[::2]
            active = np.flatnonzero(best > _POSITION_MASK)
            best = best[active]
            spans = spans.take(active, axis=0)
            pos = _POSITION_MASK - (best & _POSITION_MASK)
            absorbed = next_pos[pos]
            left, right = prev_pos[pos], next_pos[absorbed]
            symbols[pos], symbols[absorbed] = (
                self._merged_by_priority[best >> _POSITION_BITS],
                ABSORBED,
            )
            next_pos[pos], prev_pos[right] = right, pos
            packed[left], packed[pos], packed[absorbed] = (
                pack_candidates(left, pos),
                pack_candidates(pos, right),
                0,
            )

    def _merge_long(self, fragment: list[int]) -> list[int]:
        """Merge a single long fragment, using a heap to avoid rescanning it for each merge."""
        merges = self._by_pair
        symbols = [*fragment, ABSORBED]
        prev_pos = list(range(-1, len(fragment)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = [
            (merges[pair], pos)
            for pos, pair in enumerate(pairwise(symbols))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            absorbed = next_pos[pos]
            if merges.get((symbols[pos], symbols[absorbed])) != merge:
                continue
            left, right = prev_pos[pos], next_pos[absorbed]
            symbols[pos], symbols[absorbed] = merge[1], ABSORBED
            next_pos[pos], prev_pos[right] = right, pos
            for first, second in ((left, pos), (pos, right)):
                if next_merge := merges.get((symbols[first], symbols[second])):
                    heapq.heappush(heap, (next_merge, first))
        return symbols[:-1]
