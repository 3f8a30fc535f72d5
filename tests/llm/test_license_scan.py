"""Tests for winnowing, banded alignment and the license scan. The documents and their edits are synthetic."""

import re
from itertools import product

import numpy as np
import pytest

from sightline.llm import queries
from sightline.llm.alignment import GAP, MATCH, MISMATCH, align
from sightline.llm.license_scan import scan_licenses, winnow
from sightline.llm.license_templates import DEFAULT_TEMPLATES, Template
from tests.llm.corpus import (
    make_documents_df,
    read_fixture_rows,
    sort_rows,
    generate_text,
)

NOTICES = {
    "Apache-2.0": "licensed under the apache license, version 2.0",
    "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
    "GPL-3.0": "licensed under the gnu general public license, version 3",
    "LicenseRef-All-Rights-Reserved": "all rights reserved",
    "MIT": "released under the mit license",
}


def render_template(template):
    return re.sub("[{}]", "", template.text)


def get_full_license_text(name):
    return max(
        (
            render_template(template)
            for template in DEFAULT_TEMPLATES
            if template.license == name
        ),
        key=len,
    )


def find_license_matches(spark, *texts, **options):
    scanned = scan_licenses(make_documents_df(spark, list(enumerate(texts))), **options)
    return [matches for _, matches in sorted(scanned.collect())]


def test_every_window_has_a_fingerprint():
    hashes = np.random.default_rng(0).integers(0, 50, 500)
    positions = winnow(hashes, 4)
    assert np.diff([-1, *positions, 500]).max() <= 4 and len(positions) < 250
    assert winnow(hashes[:2], 4).tolist() == [hashes[:2].argmin()]


@pytest.mark.parametrize("seed", range(25))
def test_wide_band_alignment_matches_full_smith_waterman_score(seed):
    template, text = np.split(np.random.default_rng(seed).integers(0, 4, 45), [15])
    scores = np.zeros((16, 31), int)
    for i, j in product(range(15), range(30)):
        diagonal_score = scores[i, j] + (MATCH if template[i] == text[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    pairs = align(template, text, -15, 30)
    assert (template[pairs[:, 0]] == text[pairs[:, 1]]).all()
    assert (
        MATCH * len(pairs) + GAP * (np.diff(pairs, axis=0).max(axis=1) - 1).sum()
        == scores.max()
    )
    narrow_band_pairs = align(template, text, 3, 5)
    assert set(narrow_band_pairs[:, 1] - narrow_band_pairs[:, 0]) <= {3, 4, 5}


def test_license_query_matches_regex_search(spark, medium_data):
    def find_spans(text):
        matches = (
            (match.span(), name)
            for name in NOTICES
            for match in re.finditer(re.escape(NOTICES[name]), text, re.I)
        )
        return ",".join(
            f"{name}:{start}:{end}" for (start, end), name in sorted(matches)
        )

    expected = {
        doc_id: find_spans(text) for doc_id, text in read_fixture_rows(medium_data)
    }
    assert (
        dict(queries.license_findings(spark, medium_data)["doc_id", "spans"].collect())
        == expected
    )
    assert sum(map(bool, expected.values())) > 10


def test_distinguishes_similar_templates(spark):
    prefix = f"🙂 {generate_text(1, 20)} "
    results = find_license_matches(
        spark,
        *(
            f"{prefix}{render_template(template)} {generate_text(2, 20)}"
            for template in DEFAULT_TEMPLATES
        ),
    )
    assert [
        [(match.license, match.start, match.coverage) for match in matches]
        for matches in results
    ] == [[(template.license, len(prefix), 1.0)] for template in DEFAULT_TEMPLATES]


def test_edited_license_in_comment_block_has_partial_coverage(spark):
    words = max(
        (text for name, text in DEFAULT_TEMPLATES if name == "MIT"), key=len
    ).split()
    edited_words = [
        *words[:30],
        "and",
        "its",
        "manuals",
        *words[30:60],
        *words[70:100],
        "PROGRAM",
        *words[101:],
    ]
    text = " * " + "\n * ".join(edited_words)
    (match,), truncated_matches = find_license_matches(
        spark, text, " ".join(words[:80])
    )
    assert (match.license, match.start, match.end) == (
        "MIT",
        3,
        len(text) - 1,
    ) and 0.9 < match.coverage < 0.96
    assert [
        (partial.license, partial.matched_words, partial.coverage)
        for partial in truncated_matches
    ] == [("MIT", 81, 81 / 163)]


def test_grant_without_disclaimer_reports_coverage_of_full_template(spark):
    grant = get_full_license_text("MIT").partition(" THE SOFTWARE IS")[0]
    results = find_license_matches(spark, grant, " ".join(grant.split()[:20]))
    assert results == [[("MIT", 0, len(grant) - 1, 87, 87 / 163)], []]


def test_finds_short_excerpt_of_long_template(spark):
    words = [f"w{number}" for number in range(2000)]
    ((match,),) = find_license_matches(
        spark, " ".join(words[700:750]), templates=[Template("Long", " ".join(words))]
    )
    assert (match.matched_words, match.coverage) == (50, 50 / 2000)


def test_chains_alignments_across_inserted_clause(spark):
    clauses = [
        *(generate_text(1, num_words) for num_words in (17, 30, 2000)),
        f"{generate_text(1, 30)} All rights reserved. {generate_text(2, 30)}",
    ]
    edited_texts = [
        get_full_license_text("BSD-3-Clause").replace(
            "3. Neither", f"{clause} 3. Neither"
        )
        for clause in clauses
    ]
    results = find_license_matches(spark, *edited_texts)
    assert [matches[0] for matches in results] == [
        ("BSD-3-Clause", 0, len(text) - 1, 217, 1.0) for text in edited_texts
    ]
    extra_licenses = [[match.license for match in matches[1:]] for matches in results]
    assert extra_licenses == [[], [], [], ["LicenseRef-All-Rights-Reserved"]]


def test_separate_occurrences_are_not_chained(spark):
    names = [
        "MIT",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "BSD-3-Clause",
        "BSD-2-Clause",
        "MIT",
    ]
    grant = get_full_license_text("MIT").partition(" THE SOFTWARE IS")[0]
    (matches,) = find_license_matches(
        spark, " ".join([grant, *map(get_full_license_text, names)])
    )
    assert [(match.license, match.coverage) for match in matches] == [
        ("MIT", 87 / 163),
        *((name, 1) for name in names),
    ]


def test_finds_repeats_but_ignores_near_misses_and_notices_split_across_documents(
    spark,
):
    results = find_license_matches(
        spark,
        "Released under the XYZ License. Licensed under the Apache License, Version 1.1",
        "All rights reserved. " * 40,
        "all rights",
        "reserved",
    )
    assert list(map(len, results)) == [0, 40, 0, 0]


def test_handles_edge_case_rows_and_custom_templates(odd_docs, odd_rows, no_docs):
    results = (
        scan_licenses(odd_docs, [Template("Own", generate_text(2, 30))])
        .selectExpr("doc_id", "matches.license")
        .collect()
    )
    assert sort_rows(results) == sort_rows(
        (doc_id, ["Own"] * (text == generate_text(2, 30))) for doc_id, text in odd_rows
    )
    assert scan_licenses(no_docs).isEmpty()
    assert scan_licenses(odd_docs, []).filter("size(matches) = 0").count() == len(
        odd_rows
    )
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(no_docs, [Template("Short", "two words")])
