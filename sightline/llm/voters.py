"""Lexicon and regex labeling functions, each of which either flags a text as toxic or abstains.

A term is a lowercase word, or a stem of four to seven characters followed by ``*``, which matches any word
with that prefix. Some stems only indicate toxicity when they recur: with the suffix ``*2`` or ``*3``,
a stem matches only texts containing at least that many distinct words with the prefix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sightline.functions.arrow import to_numpy
from sightline.llm.batches import TextBatch
from sightline.llm.fitting import SparseBinaryMatrix

STEM_LENGTHS = (4, 5, 6, 7)
# Suffix of a stem term, keyed by the minimum number of distinct matching words.
STEM_ENDINGS = {1: "*", 2: "*2", 3: "*3"}


@dataclass(frozen=True)
class LabelingFunction:
    """Flags a text that contains any of the ``terms`` or matches the RE2 ``pattern``."""

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None


# Defaults for English. They don't need to be individually reliable: the label model estimates their accuracy.
DEFAULT_LABELING_FUNCTIONS = (
    LabelingFunction(
        "stupidity",
        (
            "cretin*",
            "dimwit*",
            "dumb",
            "dumbass*",
            "idiot*",
            "imbecil*",
            "moron*",
            "stupid*",
        ),
    ),
    LabelingFunction(
        "name_calling",
        (
            "clown",
            "clowns",
            "creep",
            "freak",
            "jerk",
            "jerks",
            "loser",
            "losers",
            "lowlife*",
        ),
    ),
    LabelingFunction(
        "contempt",
        (
            "despicable",
            "disgust*",
            "pathetic",
            "repulsive",
            "useless",
            "vile",
            "worthless",
        ),
    ),
    LabelingFunction(
        "dehumanising",
        (
            "filth",
            "garbage",
            "parasite",
            "parasites",
            "scum*",
            "subhuman",
            "trash",
            "vermin",
        ),
    ),
    LabelingFunction(
        "profanity",
        ("asshole*", "bastard*", "bitch*", "bullshit", "fuck*", "shit", "shitty"),
    ),
    LabelingFunction(
        "attack",
        pattern=r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|fool|disgrace|waste)",
    ),
    LabelingFunction(
        "dismissal",
        pattern=r"(?i)\b(?:shut up|get lost|go to hell|nobody (?:likes|wants) you|i hate you)\b",
    ),
    LabelingFunction(
        "threat",
        pattern=r"(?i)\b(?:(?:kill|hurt|beat|destroy) (?:you|yourself)|drop dead|hope you die)\b",
    ),
    LabelingFunction(
        "masking",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d[i1]0t|st[u*]p1d|m0r[o0]n)",
    ),
    LabelingFunction("shouting", pattern=r"(?:[A-Z]{3,}[ ,!]+){3}[A-Z]{3,}!"),
)


def extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the terms that each word matches: one array of lowercased words, plus one array per stem length."""
    lowered = pc.utf8_lower(words).cast(pa.string())
    lengths = pc.utf8_length(lowered)
    stems = (
        pc.utf8_replace_slice(lowered, length, 2**31 - 1, "*")
        for length in STEM_LENGTHS
    )
    return [
        lowered,
        *(
            pc.if_else(pc.greater_equal(lengths, n), stem, None)
            for n, stem in zip(STEM_LENGTHS, stems)
        ),
    ]


class FeatureExtractor:
    """Matches labeling functions and extra terms in one pass. ``features`` lists the functions, then all terms."""

    def __init__(
        self,
        labeling_functions: Sequence[LabelingFunction],
        extra_terms: Sequence[str] = (),
    ):
        self.voters = tuple(labeling_functions)
        self.terms = list(
            dict.fromkeys(
                [
                    *extra_terms,
                    *(term for lf in labeling_functions for term in lf.terms),
                ]
            )
        )
        self.features = [*(f"<{lf.name}>" for lf in labeling_functions), *self.terms]
        self._in_lexicon = [np.isin(self.terms, lf.terms) for lf in labeling_functions]
        # Build the lookup keys that words are matched against, and map (distinct word count, key) to a term index.
        parts = [term.partition("*") for term in self.terms]
        self._sought, key_indices = np.unique_inverse(
            np.array([stem + wildcard for stem, wildcard, _ in parts], str)
        )
        self._term_at = np.full((len(STEM_ENDINGS), len(self._sought)), -1)
        self._term_at[
            [int(min_variants or 1) - 1 for _, _, min_variants in parts], key_indices
        ] = np.arange(len(parts))

    def votes(self, batch: TextBatch) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per labeling function."""
        return self._votes(batch, self._term_hits(batch))

    def observe(self, batch: TextBatch) -> SparseBinaryMatrix:
        """Return a sparse binary matrix of texts by ``features``, with entries sorted by text."""
        hits = self._term_hits(batch)
        vote_rows, vote_columns = np.nonzero(self._votes(batch, hits))
        rows = np.append(vote_rows, hits.rows)
        columns = np.append(vote_columns, hits.columns + len(self.voters))
        order = np.lexsort([columns, rows])
        return SparseBinaryMatrix(
            rows[order], columns[order], (len(batch), len(self.features))
        )

    def _votes(self, batch: TextBatch, hits: SparseBinaryMatrix) -> np.ndarray:
        votes = np.zeros((len(batch), len(self.voters)), bool)
        for i, lf in enumerate(self.voters):
            votes[hits.rows[self._in_lexicon[i][hits.columns]], i] = True
            if lf.pattern:
                votes[:, i] |= to_numpy(
                    pc.match_substring_regex(batch.texts, lf.pattern)
                )
        return votes

    def _term_hits(self, batch: TextBatch) -> SparseBinaryMatrix:
        words = batch.words()
        keys = pa.array(self._sought.tolist(), pa.string())
        forms = extract_terms(words.distinct)
        form_key_indices = np.array(
            [to_numpy(pc.index_in(form, keys).fill_null(-1)) for form in forms]
        )
        matches = np.flatnonzero((form_key_indices >= 0).any(axis=0)[words.codes])
        # Deduplicate words within each text, ignoring case.
        lowercase_codes = to_numpy(
            forms[0].take(words.codes[matches]).dictionary_encode().indices
        )
        matches = matches[
            np.unique(
                words.text_of(matches) * len(matches) + lowercase_codes,
                return_index=True,
            )[1]
        ]
        matched_keys = form_key_indices[:, words.codes[matches]]
        pairs, variant_counts = np.unique_counts(
            (words.text_of(matches) * len(keys) + matched_keys)[matched_keys >= 0]
        )
        rows, key_indices = np.divmod(pairs, len(keys))
        term_ids = self._term_at[:, key_indices]
        is_hit = (term_ids >= 0) & (
            variant_counts >= np.array(list(STEM_ENDINGS))[:, None]
        )
        return SparseBinaryMatrix(
            np.broadcast_to(rows, term_ids.shape)[is_hit],
            term_ids[is_hit],
            (len(batch), len(self.terms)),
        )
