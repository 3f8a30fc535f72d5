"""Detect license texts and notices in documents, reporting the coverage and offsets of each match.

The templates' word trigrams are winnowed (Schleimer, Wilkerson and Aiken, 2003) into an inverted index. Hits
for one template on nearby diagonals form a candidate, and a banded alignment around those diagonals
yields an aligned fragment of the template. Collinear fragments are chained and scored together.
"""

import heapq
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from sightline.functions.arrow import to_numpy
from sightline.llm.alignment import align
from sightline.llm.batches import WorkerSingleton, TextBatch, Tokens, map_texts
from sightline.llm.documents import texts
from sightline.llm.hashing import mix_bits
from sightline.llm.license_templates import DEFAULT_TEMPLATES, Template

# Every worker holds all templates in memory. This limit is several times the total size of the SPDX license texts.
MAX_TEMPLATE_CHARACTERS = 32 << 20

_MATCHES = "matches array<struct<license string, start bigint, end bigint, matched_words bigint, coverage double>>"

# Aligned fragments in order, each an array of (template position, text position) rows.
Chain = list[np.ndarray]


@dataclass(frozen=True)
class LicenseSettings:
    """A match must contain, in order, at least ``min_coverage`` of its template's words or ``min_words`` of them.

    One n-gram of ``gram_words`` words is indexed per window of ``winnow_window`` n-grams. A candidate must hit
    ``min_hit_share`` of its template's fingerprints, prorated to ``min_words`` words for longer templates. A
    fragment allows insertions or deletions of up to ``band`` words at one position. Fragments of at least
    ``piece_words`` words are chained across gaps of any length.
    """

    min_coverage: float = 0.75
    gram_words: int = 3
    winnow_window: int = 2
    min_hit_share: float = 0.15
    band: int = 16
    min_words: int = 40
    piece_words: int = 8


class Match(NamedTuple):
    """A license match. ``start`` and ``end`` are code point offsets; ``end`` is exclusive."""

    license: str
    start: int
    end: int
    matched_words: int
    coverage: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    settings: LicenseSettings = LicenseSettings(),
) -> DataFrame:
    """Return each row's ``doc_id`` and its license ``matches`` in text order, in one pass without a shuffle.

    Case, punctuation and comment markers are ignored. Overlapping matches are resolved by most matched
    words, then highest coverage, then template order. Null and empty texts have no matches.
    Gaps between the fragments of a match are not part of it and may contain other matches.
    """
    spark = docs.sparkSession
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARACTERS} characters of templates at a time."
        )
    if any(
        len(_tokenize_words(template.text)) < settings.gram_words
        for template in templates
    ):
        raise ValueError(f"A template needs at least {settings.gram_words} words.")
    index = WorkerSingleton(
        spark,
        TemplateIndex,
        [tuple(template) for template in templates],
        astuple(settings),
    )
    return map_texts(texts(docs), lambda batch: [index.get().scan(batch)], _MATCHES)


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


class TemplateIndex:
    """Templates encoded as word ids, with a sorted inverted index from fingerprint to template and position."""

    def __init__(self, templates: Sequence[tuple[str, str]], settings: tuple):
        self._settings = LicenseSettings(*settings)
        self._licenses = [name for name, _ in templates]
        self._words = []
        self._required = []
        vocabulary = {}
        postings = [np.empty((3, 0), np.int64)]
        for template_id, (_, text) in enumerate(templates):
            parts = [_tokenize_words(part) for part in re.split("[{}]", text)]
            words = np.array(
                [
                    vocabulary.setdefault(word, len(vocabulary))
                    for part in parts
                    for word in part
                ]
            )
            part_ends = np.cumsum([len(part) for part in parts])
            self._words.append(words)
            self._required.append(list(zip(part_ends[::2], part_ends[1::2])))
            hashes = self._hash_grams(
                words, np.arange(len(words) - self._settings.gram_words + 1)
            )
            positions = winnow(hashes, self._settings.winnow_window)
            postings.append(
                [hashes[positions], np.full(len(positions), template_id), positions]
            )
        postings = np.concatenate(postings, axis=1)
        self._vocabulary = pa.array(list(vocabulary), pa.large_string())
        self._fingerprints, self._templates, self._places = postings[
            :, postings[0].argsort()
        ]
        length_ratios = np.minimum(
            1,
            self._settings.min_words / np.array([len(words) for words in self._words]),
        )
        self._hits_needed = (
            self._settings.min_hit_share * length_ratios * np.bincount(self._templates)
        )

    def scan(self, batch: TextBatch) -> list[list[Match]]:
        tokens = batch.words()
        words = to_numpy(
            pc.index_in(pc.utf8_lower(tokens.distinct), self._vocabulary).fill_null(-1)
        )[tokens.codes]
        matches: list[list[Match]] = [[] for _ in range(len(batch))]
        for row, candidates in groupby(
            self._candidates(tokens, words), lambda candidate: candidate[0]
        ):
            doc_start, doc_end = tokens.bounds[row : row + 2]
            chains = [
                (template_id, chain)
                for _, template_id, bands in candidates
                for chain in self._align(
                    template_id, words[doc_start:doc_end], bands - doc_start
                )
            ]
            if not (selected := self._settle(chains, doc_end - doc_start)):
                continue
            token_spans = doc_start + np.array(
                [(chain[0][0, 1], chain[-1][-1, 1]) for _, chain in selected]
            )
            offsets = np.column_stack(
                [tokens.starts[token_spans[:, 0]], tokens.ends[token_spans[:, 1]]]
            )
            for (start, end), (template_id, chain) in zip(
                batch.code_point_offsets(row, offsets).tolist(), selected
            ):
                length = _chain_length(chain)
                matches[row].append(
                    Match(
                        self._licenses[template_id],
                        start,
                        end,
                        length,
                        length / len(self._words[template_id]),
                    )
                )
        return matches

    def _candidates(
        self, tokens: Tokens, words: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each (text, template) pair with enough hits, and the min and max diagonal of each hit cluster."""
        in_vocab = [
            np.roll(words >= 0, -offset) for offset in range(self._settings.gram_words)
        ]
        starts = np.flatnonzero(
            reduce(np.logical_and, in_vocab)[: max(len(words) - len(in_vocab) + 1, 0)]
        )
        hashes = self._hash_grams(words, starts)
        posting_starts = np.searchsorted(self._fingerprints, hashes)
        counts = (
            np.searchsorted(self._fingerprints, hashes, side="right") - posting_starts
        )
        counts[tokens.text_of(starts) != tokens.text_of(starts + len(in_vocab) - 1)] = 0
        postings = np.repeat(
            posting_starts + counts - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        starts = np.repeat(starts, counts)
        positions = self._places[postings]
        hits = np.column_stack(
            [
                tokens.text_of(starts),
                self._templates[postings],
                starts - positions,
                positions,
            ]
        )
        for (row, template_id), group in groupby(
            sorted(hits.tolist()), lambda hit: hit[:2]
        ):
            if len(group_hits := list(group)) >= self._hits_needed[template_id]:
                clusters = _cluster_hits(group_hits, self._settings.band)
                yield row, template_id, np.array(
                    [(cluster[0][2], cluster[-1][2]) for cluster in clusters]
                )

    def _align(
        self, template_id: int, text: np.ndarray, bands: np.ndarray
    ) -> list[Chain]:
        words = self._words[template_id]
        margin = min(self._settings.band, len(words) // 2)
        fragments = (
            align(words, text, min_diag - margin, max_diag + margin)
            for min_diag, max_diag in bands
        )
        return _build_chains(_remove_overlaps(fragments), self._settings)

    def _is_match(self, template_id: int, chain: Chain) -> bool:
        """Return whether a chain covers enough of its template's words, with every required span intact."""
        length = len(self._words[template_id])
        if not chain or _chain_length(chain) < min(
            self._settings.min_coverage * length, self._settings.min_words
        ):
            return False
        pairs = np.concatenate(chain)
        diagonals = np.full(length, np.nan)
        diagonals[pairs[:, 0]] = pairs[:, 1] - pairs[:, 0]
        return all(
            np.ptp(diagonals[start:end]) == 0
            for start, end in self._required[template_id]
            if start < end
        )

    def _settle(
        self, chains: list[tuple[int, Chain]], length: int
    ) -> list[tuple[int, Chain]]:
        """Resolve overlaps and return matches in text order. Chains trimmed by a better match are requeued."""

        def make_heap_entry(template_id: int, chain: Chain) -> tuple:
            return (
                -_chain_length(chain),
                len(self._words[template_id]),
                template_id,
                chain[0][0, 1],
                chain,
            )

        heap = sorted(make_heap_entry(*match) for match in chains)
        covered = np.zeros(length, bool)
        selected = []
        while heap:
            _, _, template_id, _, chain = heapq.heappop(heap)
            remaining = [
                fragment
                for fragment in chain
                if not covered[fragment[0, 1] : fragment[-1, 1] + 1].any()
            ]
            if not self._is_match(template_id, remaining):
                continue
            if len(remaining) < len(chain):
                heapq.heappush(heap, make_heap_entry(template_id, remaining))
                continue
            for fragment in chain:
                covered[fragment[0, 1] : fragment[-1, 1] + 1] = True
            selected.append((template_id, chain))
        return sorted(selected, key=lambda match: match[1][0][0, 1])

    def _hash_grams(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.ones(len(starts), np.uint64)
        for offset in range(self._settings.gram_words):
            hashes = mix_bits(hashes + words[starts + offset].astype(np.uint64))
        return hashes.view(np.int64)


def _tokenize_words(text: str) -> list[str]:
    tokens = TextBatch(pa.array([text])).words()
    return pc.utf8_lower(tokens.distinct).take(tokens.codes).to_pylist()


def _cluster_hits(hits: list[list[int]], band: int) -> Iterator[list[list[int]]]:
    """Cluster sorted hits on nearby diagonals. A repeated template position starts the next occurrence."""
    cluster: dict[int, list[int]] = {}
    for previous, hit in zip([None, *hits], hits):
        if previous and (hit[2] - previous[2] > band or hit[3] in cluster):
            yield list(cluster.values())
            cluster = {}
        cluster[hit[3]] = hit
    if cluster:
        yield list(cluster.values())


def _remove_overlaps(fragments: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Return fragments in text order, assigning each overlapping span to the longest fragment."""
    covered, trimmed = set(), []
    for fragment in sorted(filter(len, fragments), key=len, reverse=True):
        for is_covered, pairs in groupby(
            fragment.tolist(), lambda pair: pair[1] in covered
        ):
            if not is_covered:
                trimmed.append(np.array(list(pairs)))
        covered.update(range(fragment[0, 1], fragment[-1, 1] + 1))
    return sorted(trimmed, key=lambda fragment: fragment[0, 1])


def _build_chains(
    fragments: Iterable[np.ndarray], settings: LicenseSettings
) -> list[Chain]:
    """Append each fragment to the chain that gives the longest result (the nearest on ties), or start a new chain.

    A fragment may be overextended by chance matches, so the next may overlap it by up to ``band`` template
    words, which are counted once. A larger overlap indicates a separate occurrence.
    """
    chains, chains_by_end = [], {}
    for fragment in fragments:
        extensions = []
        for chain_end, chain in reversed(chains_by_end.items()):
            suffix = fragment[fragment[:, 0] > chain_end]
            if len(suffix) >= max(settings.piece_words, len(fragment) - settings.band):
                extensions.append(
                    (_chain_length(chain) + len(suffix), chain_end, suffix)
                )
        _, chain_end, suffix = max(
            [(len(fragment), None, fragment), *extensions], key=lambda option: option[0]
        )
        if not (chain := chains_by_end.pop(chain_end, [])):
            chains.append(chain)
        chain.append(suffix)
        if len(suffix) >= settings.piece_words:
            chains_by_end.pop(suffix[-1, 0], None)
            chains_by_end[suffix[-1, 0]] = chain
    return chains


def _chain_length(chain: Chain) -> int:
    return sum(map(len, chain))
