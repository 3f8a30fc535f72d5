"""Test the base patterns against reference regexes, and the CRF tagger against brute force and held-out lines.

All credentials in this file are fake test data.
"""

import hashlib
import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from sightline.llm import queries
from sightline.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainCrf, forward_backward
from tests.llm.corpus import make_documents_df

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def base_spans(text, group=0):
    spans = [
        ("assign", *match.span(group))
        for match in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def path_score(tags, emissions, transitions):
    emission_score = sum(
        emissions[tag - 1, position] for position, tag in enumerate(tags) if tag
    )
    return emission_score + sum(
        transitions[tag_pair] for tag_pair in pairwise([OUTSIDE, *tags, OUTSIDE])
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(0, 2, (2, 5))
    transitions = rng.normal(0, 2, (3, 3))
    paths = np.array(list(product(range(3), repeat=5)))
    scores = np.array([path_score(path, emissions, transitions) for path in paths])
    assert (
        ChainCrf(None, transitions).viterbi(emissions)
        == paths[scores.argmax()].tolist()
    )
    log_partition, marginals, transition_counts = forward_backward(
        emissions[:, None], transitions
    )
    assert log_partition == pytest.approx(
        np.logaddexp.reduce(scores)
    ) and transition_counts.sum() == pytest.approx(6)
    for tag in (BEGIN, INSIDE):
        assert marginals[tag - 1, 0] == pytest.approx(
            np.exp(scores - log_partition) @ (paths == tag)
        )


@pytest.mark.parametrize("seed", range(20))
def test_segmented_decoding_matches_full_viterbi_spans(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(-5, 4, (2, 300))
    tagger = ChainCrf(None, rng.normal(0, 2, (3, 3)))
    bounds, expected = [0, 0, 90, 91, 300], []
    for start, end in pairwise(bounds):
        tags = "".join("OBI"[tag] for tag in tagger.viterbi(emissions[:, start:end]))
        expected += [
            (start + match.start(), start + match.end() - 1)
            for match in re.finditer("[BI]I*", tags)
        ]
    assert list(tagger.spans(emissions, np.array(bounds))) == expected
