"""Tests for spaced-seed decontamination against an exhaustive n-gram search. The benchmark items are synthetic."""

import re
from collections import defaultdict
from itertools import combinations

import pytest

from sightline.llm import decontamination, queries
from sightline.llm.decontamination import (
    SeedScheme,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tests.helpers import physical_plan
from tests.llm.corpus import (
    make_documents_df,
    read_fixture_rows,
    sort_rows,
    generate_text,
)

WORDS = [f"w{number}" for number in range(30)]


def make_benchmark_df(spark, *texts):
    return make_documents_df(spark, list(enumerate(texts))).withColumnRenamed(
        "doc_id", "item_id"
    )


def replace_words(words, *positions):
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(words)
    )


def get_ngrams(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return [tokens[start : start + 13] for start in range(len(tokens) - 12)]


def test_contamination_query_matches_reference_search(spark, medium_data):
    # With at most two substitutions, at least one of a window's three segments matches exactly.
    passage_index = defaultdict(list)
    for _, text in read_fixture_rows(medium_data, "benchmark", "item_id", "text"):
        for passage in get_ngrams(text):
            for offset in (0, 4, 8):
                passage_index[offset, *passage[offset : offset + 4]].append(passage)

    def has_overlap(window):
        candidates = (
            passage
            for offset in (0, 4, 8)
            for passage in passage_index.get((offset, *window[offset : offset + 4]), ())
        )
        return any(
            sum(a != b for a, b in zip(window, passage)) <= 2 for passage in candidates
        )

    expected = {
        doc_id: any(map(has_overlap, get_ngrams(text)))
        for doc_id, text in read_fixture_rows(medium_data)
    }
    report = queries.benchmark_contamination(spark, medium_data)
    assert (
        dict(report["doc_id", "contaminated"].collect()) == expected
        and 5 < sum(expected.values()) < 100
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(report))


def test_overlaps_allow_at_most_two_substitutions(spark, both_paths):
    patterns = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs = make_documents_df(
        spark,
        [
            (doc_id, replace_words(WORDS[:13], *positions))
            for doc_id, positions in enumerate(patterns)
        ],
    )
    overlaps = find_overlaps(
        docs, make_benchmark_df(spark, " ".join(WORDS[:13]))
    ).collect()
    expected = [
        (doc_id, len(positions))
        for doc_id, positions in enumerate(patterns)
        if len(positions) < 3
    ]
    assert sorted(overlaps) == [
        (doc_id, 0, 0, 13, substitutions) for doc_id, substitutions in expected
    ]


def test_overlap_spans_with_short_items_and_shared_passages(spark):
    item = " ".join(WORDS)
    short_item = "s1 s2 s3 s4 s5 s6 s7 s8"
    cjk_item = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    items = make_benchmark_df(
        spark, item, item, short_item, "too short to count", None, "", cjk_item
    )
    rows = [
        (
            1,
            f"Before it: {',  '.join(WORDS).upper()}! And again {replace_words(WORDS[5:25], 9)}",
        ),
        (2, f"x {short_item}"),
        (
            3,
            replace_words(short_item.split(), 7)
            + " too short to count "
            + " ".join(WORDS[:10]),
        ),
        (4, " ".join(reversed(WORDS))),
        (5, cjk_item.replace("宇", "山")),
    ]
    overlaps = sorted(find_overlaps(make_documents_df(spark, rows), items).collect())
    assert overlaps == [
        (1, 0, 2, 32, 0),
        (1, 0, 33, 54, 2),
        (2, 2, 1, 9, 0),
        (3, 2, 0, 8, 1),
        (5, 6, 0, 16, 1),
    ]


def test_short_items_allow_at_most_one_substitution(spark, both_paths):
    items = [[f"i{size}{word}" for word in WORDS[:size]] for size in range(8, 13)]
    cases = [
        (item_id, positions, start)
        for item_id, words in enumerate(items)
        for count in range(3)
        for positions in combinations(range(len(words)), count)
        for start in (0, 15)
    ]
    rows = list(
        enumerate(
            "x " * start + replace_words(items[item_id], *positions)
            for item_id, positions, start in cases
        )
    )
    overlaps = find_overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark, *map(" ".join, items))
    ).collect()
    assert sorted(overlaps) == [
        (doc_id, item_id, start, start + len(items[item_id]), len(positions))
        for doc_id, (item_id, positions, start) in enumerate(cases)
        if len(positions) < 2
    ]


def test_items_below_min_length_are_skipped_and_reported(spark):
    short_text = " ".join(WORDS[:7])
    docs = make_documents_df(spark, [(1, short_text)])
    items = make_benchmark_df(spark, short_text, None, " ".join(WORDS[10:18]))
    with pytest.warns(UserWarning, match="2 benchmark items have fewer than 8 tokens"):
        assert find_overlaps(docs, items).isEmpty()
    assert sorted(decontamination.find_skipped_items(items).collect()) == [
        (0, 7),
        (1, 0),
    ]
    relaxed_scheme = SeedScheme(shortest=7, short_masks=("111",))
    assert find_overlaps(
        docs, make_benchmark_df(spark, short_text), relaxed_scheme
    ).collect() == [(1, 0, 0, 7, 0)]


def test_edge_case_rows_are_flagged_and_dropped_by_text(spark, odd_docs, odd_rows):
    leaked_texts = {
        generate_text(1, 30),
        generate_text(2, 30),
        max((text or "" for _, text in odd_rows), key=len),
    }
    items = make_benchmark_df(spark, *(text[-150:] for text in leaked_texts))
    report = contamination_report(odd_docs, items)["doc_id", "contaminated"]
    assert sort_rows(report.collect()) == sort_rows(
        (doc_id, text in leaked_texts) for doc_id, text in odd_rows
    )
    clean_rows = [row for row in odd_docs.collect() if row.text not in leaked_texts]
    assert sort_rows(drop_contaminated(odd_docs, items).collect()) == sort_rows(
        clean_rows
    )


def test_empty_tables(spark, no_docs):
    assert contamination_report(
        no_docs, make_benchmark_df(spark, " ".join(WORDS))
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, " ".join(WORDS))]), make_benchmark_df(spark)
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss substitutions"):
        SeedScheme(masks=("1111111",))
    assert SeedScheme(masks=("1111111",), substitutions=0).placements == [(0, 0)]
