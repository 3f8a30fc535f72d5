"""Toxicity scoring trained with weak supervision.

1. Start from lexicon and regex labeling functions, and mine more lexicons from any available labels.
2. Aggregate their votes over the whole corpus, and fit a generative label model to the counts to estimate
   the accuracy of each labeling function and the correlations between them.
3. Train a linear classifier over votes, words and stems on the label model's posteriors. This lets it learn
   from unlabeled documents too, and pick up terms that no labeling function covers.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, log

from sightline.functions.arrow import from_lists, to_lists, to_numpy
from sightline.llm.batches import TextBatch, map_texts, score_text, slice_batches
from sightline.llm.documents import (
    sample_distinct_labelled,
    sample_distinct_texts,
    texts,
    sanitized_text,
)
from sightline.llm.fitting import SparseBinaryMatrix, fit_logistic, sigmoid
from sightline.llm.label_model import LabelModel
from sightline.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    STEM_ENDINGS,
    FeatureExtractor,
    LabelingFunction,
    extract_terms,
)
from sightline.sources.schemas import to_ddl
from sightline.workspace import scratch_scope, stage

# Vote pattern counts are collected to the driver, and n labeling functions produce up to 2**n patterns.
MAX_LABELING_FUNCTIONS = 20

# Minimum log-likelihood ratio for a term to count as discriminative.
_MIN_LOG_LIKELIHOOD_RATIO = 8.0
# A mined term must cover this many toxic documents for each non-toxic document that contains it.
_FALSE_POSITIVE_COST = 3
_WEIGHT_PENALTY = 0.05
_TERM_COUNT_SCHEMA = {
    "term": "string",
    "documents": "double",
    "toxic": "double",
    "variants": "double",
}


@dataclass(frozen=True)
class ToxicitySettings:
    """``max_examples`` caps both the labeled sample for lexicon mining and the classifier's training sample.

    Both samples are deduplicated by text, and all their discriminative terms are considered. Mined
    terms are distributed round-robin across ``mined_voters`` lexicons.
    """

    voters: tuple[LabelingFunction, ...] = DEFAULT_LABELING_FUNCTIONS
    mined_voters: int = 8
    max_examples: int = 20_000

    def __post_init__(self) -> None:
        if (
            not self.voters
            or len(self.voters) + self.mined_voters > MAX_LABELING_FUNCTIONS
        ):
            raise ValueError(
                f"Give at least one voter, and at most {MAX_LABELING_FUNCTIONS} with the mined ones."
            )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression with one weight per ``panel`` feature, fitted to the posteriors of ``label_model``."""

    panel: FeatureExtractor
    label_model: LabelModel
    intercept: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> Self:
        """Fit on the texts in ``docs`` and on ``labels`` (``doc_id``, ``toxic``), which may be sparse or empty.

        Null labels are ignored, and an id or text with conflicting labels counts as toxic. If there are no
        documents, the model scores every text as 0.5.
        """
        with scratch_scope(docs.sparkSession):
            labeled = stage(
                sample_distinct_labelled(docs, labels, "toxic", settings.max_examples),
                "labelled",
            )
            vote_extractor = FeatureExtractor(
                [*settings.voters, *_mine_lexicons(labeled, settings)]
            )
            label_model = _fit_label_model(vote_extractor, texts(docs), labeled)
            posterior = score_text(
                col("text"),
                lambda batch: label_model.posterior(vote_extractor.votes(batch)),
            )
            sample = sample_distinct_texts(docs, settings.max_examples)
            examples = stage(sample.withColumn("label", posterior), "examples")
            extractor = FeatureExtractor(
                vote_extractor.voters, _find_discriminative_terms(examples)
            )
            features, targets = _collect_features(examples, extractor)
        return cls(
            extractor,
            label_model,
            *fit_logistic(features, targets, np.ones(len(targets)), l2=_WEIGHT_PENALTY),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` in [0, 1] based only on its text. Empty text is non-toxic."""
        return texts(docs).select("doc_id", self._score(col("text")).alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Keep rows that score below the threshold, with all columns. Requires no shuffle."""
        return docs.filter(self._score(sanitized_text()) < threshold)

    def _score(self, text: Column) -> Column:
        extractor = self.panel
        intercept = self.intercept
        weights = self.weights
        return score_text(
            text,
            lambda batch: sigmoid(
                intercept + extractor.observe(batch).row_sums(weights)
            ),
        )


def _fit_label_model(
    extractor: FeatureExtractor, corpus: DataFrame, labeled: DataFrame
) -> LabelModel:
    """Fit the label model on the votes for all documents, collecting only the document count per vote pattern."""
    bits = 1 << np.arange(len(extractor.voters))
    combined = corpus.select("text").unionByName(
        labeled.select("text", "label"), allowMissingColumns=True
    )
    patterns = map_texts(
        combined, lambda batch: [extractor.votes(batch) @ bits], "pattern bigint"
    )
    counts_df = patterns.groupBy("pattern", "label").count()
    counts = counts_df.toArrow().sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    votes = to_numpy(counts["pattern"])[:, None] & bits > 0
    return LabelModel.fit(votes, to_numpy(counts["count"]), to_numpy(counts["label"]))


def _mine_lexicons(
    labeled: DataFrame, settings: ToxicitySettings
) -> list[LabelingFunction]:
    """Build lexicons by greedily selecting the discriminative term that best covers the remaining toxic examples.

    This excludes incidental words from a toxic text that happens to have many near-duplicates.
    """
    candidates = _find_discriminative_terms(labeled)
    if not candidates:
        return []
    term_matrix, labels = _collect_features(labeled, FeatureExtractor([], candidates))
    example_weights = np.where(labels == 1, 1.0, -_FALSE_POSITIVE_COST)
    mined_terms = []
    while (gains := term_matrix.column_sums(example_weights)).max() >= 2:
        mined_terms.append(candidates[gains.argmax()])
        example_weights[term_matrix.rows[term_matrix.columns == gains.argmax()]] = 0
    lexicons = (
        tuple(mined_terms[offset :: settings.mined_voters])
        for offset in range(settings.mined_voters)
    )
    return [
        LabelingFunction(f"mined_{i}", terms)
        for i, terms in enumerate(lexicons)
        if terms
    ]


def _find_discriminative_terms(examples: DataFrame) -> list[str]:
    """Return terms found mostly in toxic examples, sorted by log-likelihood ratio and then length, descending."""
    num_examples, num_toxic = examples.agg(count("*"), F.sum("label")).first()
    base_rate = ((num_toxic or 0) + 1) / (num_examples + 2)
    partial_counts = examples.select("text", "label").mapInArrow(
        _count_terms, to_ddl(_TERM_COUNT_SCHEMA)
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )
    precision = (col("toxic") + base_rate) / (col("documents") + 1)
    non_toxic_llr = (col("documents") - col("toxic")) * log(
        (1 - precision) / (1 - base_rate)
    )
    scored = counts.withColumn(
        "evidence",
        F.round(col("variants") * log(precision / base_rate) + non_toxic_llr, 6),
    )
    discriminative = scored.filter(
        (precision > max(0.5, base_rate))
        & (col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    term_table = discriminative.select(
        "evidence", length("term").alias("length"), "term"
    ).toArrow()
    ranked = term_table.sort_by(
        [("evidence", "descending"), ("length", "descending"), ("term", "ascending")]
    )
    return ranked["term"].to_pylist()


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document count, label sum, and label sum weighted by distinct matching words, per slice."""
    for batch in slice_batches(batches):
        words = TextBatch(pc.utf8_lower(batch["text"])).words()
        labels = to_numpy(batch["label"])
        word_rows = np.repeat(np.arange(len(labels)), np.diff(words.bounds))
        codes, word_rows = np.divmod(
            np.unique_counts(words.codes * len(labels) + word_rows).values, len(labels)
        )
        for form in extract_terms(words.distinct):
            encoded = form.dictionary_encode()
            term_ids = to_numpy(encoded.indices.fill_null(-1)).astype(np.int64)[codes]
            pairs, variant_counts = np.unique_counts(
                (term_ids * len(labels) + word_rows)[term_ids >= 0]
            )
            term_ids, rows = np.divmod(pairs, len(labels))
            weights = (
                np.ones(len(pairs)),
                labels[rows],
                labels[rows] * variant_counts.clip(max=max(STEM_ENDINGS)),
            )
            for min_variants, suffix in STEM_ENDINGS.items():
                mask = variant_counts >= min_variants
                sums = np.array(
                    [np.bincount(term_ids[mask], weight[mask]) for weight in weights],
                    float,
                )
                observed_ids = np.flatnonzero(sums[0])
                terms = pc.replace_substring(
                    encoded.dictionary.take(observed_ids), "*", suffix
                )
                yield pa.record_batch(
                    [terms, *sums.take(observed_ids, axis=1)], list(_TERM_COUNT_SCHEMA)
                )


def _collect_features(
    examples: DataFrame, extractor: FeatureExtractor
) -> tuple[SparseBinaryMatrix, np.ndarray]:
    """Collect the sparse feature matrix and labels of a bounded sample to the driver."""

    def extract_feature_indices(batch: TextBatch) -> Sequence[pa.Array]:
        features = extractor.observe(batch)
        return [
            to_lists(
                features.columns.astype(np.int32),
                np.bincount(features.rows, minlength=len(batch)),
            )
        ]

    table = (
        map_texts(examples, extract_feature_indices, "features array<int>")
        .toArrow()
        .sort_by("text_hash")
    )
    columns, lengths = from_lists(table["features"])
    rows = np.repeat(np.arange(table.num_rows), lengths)
    return SparseBinaryMatrix(
        rows, columns.astype(np.intp), (table.num_rows, len(extractor.features))
    ), to_numpy(table["label"])
