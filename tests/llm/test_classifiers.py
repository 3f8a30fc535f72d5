"""Tests for toxicity and quality scoring on held-out labels and edge-case rows, and for the underlying models.

The offensive sentences in this file are synthetic test data.
"""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from sightline.llm import queries
from sightline.llm.batches import TextBatch
from sightline.llm.fitting import SparseBinaryMatrix, fit_logistic, minimize, sigmoid
from sightline.llm.label_model import LabelModel
from sightline.llm.quality import QualityModel, compute_text_statistics
from sightline.llm.rule_ensemble import RuleEnsemble
from sightline.llm.toxicity import ToxicityModel, ToxicitySettings
from sightline.llm.voters import FeatureExtractor, LabelingFunction
from tests.helpers import physical_plan
from tests.llm.corpus import (
    make_documents_df,
    read_fixture_rows,
    sort_rows,
    generate_text,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(
        [(*row, row[1]) for row in rows], "doc_id long, toxic int, quality int"
    )


def test_lasso_soft_thresholds_coefficients():
    target = np.array([3.0, -2.0, 0.5, -0.9])
    solution = minimize(
        lambda point: (np.sum((point - target) ** 2) / 2, point - target),
        np.zeros(4),
        l1=1.0,
    )
    assert solution[:2] == pytest.approx([2, -1]) and not solution[2:].any()


def test_logistic_regression_recovers_group_rates():
    features = SparseBinaryMatrix(np.array([1]), np.array([0]), (2, 1))
    intercept, weights = fit_logistic(
        features, np.array([1000.0, 8000.0]), np.array([10_000.0, 10_000.0])
    )
    assert sigmoid(intercept + np.array([0, *weights])) == pytest.approx(
        [0.1, 0.8], abs=1e-3
    )


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    toxic = rng.random(40_000) < 0.2
    rates = np.array(
        [[0.01, 0.02, 0.01, 0.03, 0.02, 0.1], [0.7, 0.6, 0.5, 0.6, 0.5, 0.1]]
    )
    votes = rng.random((len(toxic), 6)) < rates[toxic.astype(int)]
    # The sixth labeling function is uninformative, and the seventh is highly correlated with it.
    votes = np.column_stack([votes, votes[:, 5] & (rng.random(len(toxic)) < 0.9)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.accuracies == pytest.approx(
        [toxic[fired].mean() for fired in votes.T], abs=0.08
    )
    assert np.unravel_index(model.correlations.argmax(), (7, 7)) == (5, 6)
    assert np.mean((model.posterior(votes) > 0.5) == toxic) > np.mean(
        (votes.sum(axis=1) >= 2) == toxic
    )


def test_extracts_words_stems_and_repeated_stems_case_insensitively():
    extractor = FeatureExtractor(
        [
            LabelingFunction("twice", ("zorb*2",)),
            LabelingFunction("loud", pattern="!!"),
        ],
        ["zorb", "zorb*", "zorb*3", "ölba*"],
    )
    matrix = extractor.observe(
        TextBatch(
            pa.array(["Zorbag zorbag, ZORBAG", "", "zorb zorbed!!", "azorb Ölbaum"])
        )
    )
    assert [
        (row, extractor.features[column])
        for row, column in zip(matrix.rows, matrix.columns)
    ] == [
        (0, "zorb*"),
        *((2, feature) for feature in ("<twice>", "<loud>", "zorb", "zorb*", "zorb*2")),
        (3, "ölba*"),
    ]


def test_rule_ensemble_is_sparse_and_spark_scores_match_numpy(spark):
    statistics = dict(zip("abcd", np.random.default_rng(0).random((4, 4000))))
    labels = (
        (statistics["a"] > 0.5) & (statistics["b"] <= 0.3) | (statistics["c"] > 0.9)
    ).astype(float)
    ensemble = RuleEnsemble.fit(
        {name: values[:3000] for name, values in statistics.items()}, labels[:3000]
    )
    rule_masks = [
        np.all(
            [condition.holds(statistics[condition.statistic]) for condition in rule],
            axis=0,
        )
        for rule in ensemble.rules
    ]
    expected = sigmoid(
        ensemble.intercept + np.array(list(ensemble.rules.values())) @ rule_masks
    )
    actual = (
        spark.createDataFrame(pa.table(statistics))
        .select(ensemble.score())
        .toArrow()
        .column(0)
        .to_numpy()
    )
    assert (
        actual == pytest.approx(expected)
        and np.mean((actual[3000:] > 0.5) == labels[3000:]) > 0.99
    )
    assert len(ensemble.describe()) < 30 and max(map(len, ensemble.rules)) > 1


def test_text_statistics_match_known_values(spark):
    docs = make_documents_df(spark, [(1, "Go go go!\n\nA #12"), (2, "")])
    text_stats, empty_stats = (
        compute_text_statistics(docs, "doc_id").orderBy("doc_id").collect()
    )
    assert text_stats[1:] == pytest.approx(
        (5, 16 / 5, 2.5, 1, 0, 1, 0.5, 2 / 16, 4 / 16, 2 / 16, 0, 1 / 16, 1 / 16)
    )
    assert not any(empty_stats[1:])


@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out", "threshold", "least_recall"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7, 0.7),
        (queries.quality_scores, "quality", 5, 0, 0.3, 0.95),
    ],
    ids=["toxicity", "quality"],
)
def test_predicts_held_out_labels(
    spark, medium_data, query, label, folds, held_out, threshold, least_recall
):
    scored = query(spark, medium_data).toPandas().set_index("doc_id")
    assert sorted(scored.index) == sorted(
        doc_id for doc_id, _ in read_fixture_rows(medium_data)
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % folds == held_out for doc_id in scored.index
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= threshold)).all()
    )
    labels = dict(read_fixture_rows(medium_data, "labels", "doc_id", label))
    test_set = scored.assign(label=scored.index.map(labels)).dropna().query("held_out")
    assert test_set.predicted[test_set.label == 1].mean() > least_recall
    assert test_set.predicted[test_set.label == 0].mean() < 0.1


@pytest.mark.parametrize(
    "evaluation",
    [queries.TOXICITY_EVALUATION, queries.QUALITY_EVALUATION],
    ids=["toxicity", "quality"],
)
def test_training_labels_exclude_held_out_fold(spark, small_data, evaluation):
    ids = [doc_id for (doc_id,) in read_fixture_rows(small_data, "labels", "doc_id")]
    folds = {
        doc_id: zlib.crc32(str(doc_id).encode()) % evaluation.folds for doc_id in ids
    }
    training_ids = [
        doc_id for doc_id in ids if folds[doc_id] != evaluation.held_out_fold
    ]
    assert sorted(
        row.doc_id for row in evaluation.training_labels(spark, small_data).collect()
    ) == sorted(training_ids)


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    insults = ["you are an idiot", "pathetic loser", "worthless scum", "stupid clown"]
    rows = [
        (n, generate_text(n, 30) + (f" {insults[n % 4]} zorbag" if n % 5 == 0 else ""))
        for n in range(400)
    ]
    model = ToxicityModel.fit(make_documents_df(spark, rows), make_labels_df(spark, []))
    scores = dict(
        model.score(
            make_documents_df(
                spark, [(1, "Worthless SCUM!"), (2, "a zorbag"), (3, "a teabag")]
            )
        ).collect()
    )
    assert scores[1] > 0.5 and scores[2] > 3 * scores[3] and scores[3] < 0.1


def make_toxic_duplicates(first_id, exact, near):
    toxic_text = (
        " ".join(f"{i:04d}rant" for i in range(1000))
        + " you are an idiot, pathetic loser"
    )
    return list(
        enumerate(
            [toxic_text] * exact + [f"{toxic_text} reply{i}" for i in range(near)],
            first_id,
        )
    )


def test_long_toxic_duplicates_do_not_mask_insults_learned_from_labels(spark):
    insults = ["zorbag", "quenchix", "flurbo"]
    rows = [
        (n, generate_text(n, 30) + (f" {insults[n % 3]}" if n % 5 == 0 else ""))
        for n in range(400)
    ]
    rows += make_toxic_duplicates(400, exact=100, near=100)
    labels = make_labels_df(spark, [(n, int(n % 5 == 0 or n >= 400)) for n, _ in rows])
    unseen = [
        (n, f"{generate_text(1000 + n, 30)} {word}")
        for n, word in enumerate([*insults, "teabag"])
    ]
    non_toxic = ToxicityModel.fit(make_documents_df(spark, rows), labels).drop_toxic(
        make_documents_df(spark, [*unseen, rows[-1]]), 0.7
    )
    assert [row.doc_id for row in non_toxic.collect()] == [3]


def test_near_duplicates_do_not_displace_vocabulary_terms(spark):
    rows = [
        (n, generate_text(n, 30) + (" worthless scum zorbag" if n % 5 == 0 else ""))
        for n in range(400)
    ]
    rows += make_toxic_duplicates(400, exact=0, near=200)
    model = ToxicityModel.fit(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(n, int(n % 5 == 0 or n >= 400)) for n, _ in rows]),
    )
    assert "zorbag" in model.panel.terms


def test_exact_duplicates_do_not_affect_sampling_or_vocabulary(spark):
    rows = [
        (n, generate_text(n, 30) + (" zorbag" if n % 5 == 0 else ""))
        for n in range(200)
    ]
    duplicates = [(n, rows[0][1]) for n in range(200, 1000)]
    labels = make_labels_df(
        spark, [(n, int("zorbag" in text)) for n, text in rows + duplicates]
    )
    settings = ToxicitySettings(max_examples=150)
    baseline, with_duplicates = (
        ToxicityModel.fit(make_documents_df(spark, dataset), labels, settings)
        for dataset in (rows, rows + duplicates)
    )
    assert "zorbag" in baseline.panel.terms and set(with_duplicates.panel.terms) == set(
        baseline.panel.terms
    )


@pytest.mark.parametrize("kind", [ToxicityModel, QualityModel])
def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(
    spark, odd_docs, odd_rows, kind
):
    labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (4, 7),
        (50, 1),
        (50, 0),
        (51, 0),
        (999, 1),
        (-(2**63), 0),
    ]
    model = kind.fit(odd_docs, make_labels_df(spark, labels))
    scores = model.score(odd_docs).collect()
    assert sort_rows(row[:1] for row in scores) == sort_rows(
        row[:1] for row in odd_rows
    )
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[0] == dict(scores)[1]
    )
    same_id_scores = model.score(odd_docs.withColumn("doc_id", lit(3))).collect()
    assert sorted(score for _, score in same_id_scores) == sorted(
        score for _, score in scores
    )
    if kind is ToxicityModel:
        assert sort_rows(model.drop_toxic(odd_docs, 1.1).collect()) == sort_rows(
            odd_docs.collect()
        )
    else:
        assert not any(
            node in physical_plan(model.score(odd_docs))
            for node in ("Python", "Arrow", "Exchange")
        )


@pytest.mark.parametrize("kind", [ToxicityModel, QualityModel])
def test_model_fit_on_empty_input_returns_neutral_score(spark, no_docs, kind):
    model = kind.fit(no_docs, make_labels_df(spark, [(1, 1)]))
    assert model.score(no_docs).isEmpty()
    assert model.score(
        make_documents_df(spark, [(1, "any text")])
    ).first().score == pytest.approx(0.5)
