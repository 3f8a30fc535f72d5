"""Quality scoring with a few interpretable rules over text statistics. Scoring uses only native Spark expressions."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
)

from sightline.functions.arrow import to_numpy
from sightline.llm.documents import sample_labelled, texts
from sightline.llm.rule_ensemble import RuleEnsemble, RuleSettings


@dataclass(frozen=True)
class QualityModel:
    """A rule ensemble over the ``compute_text_statistics`` columns. ``ensemble.describe()`` lists the rules."""

    ensemble: RuleEnsemble

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: RuleSettings = RuleSettings(),
        max_examples: int = 20_000,
    ) -> Self:
        """Train on at most ``max_examples`` of the documents in ``labels`` (``doc_id``, ``quality``).

        Null labels are ignored, and an id with conflicting labels counts as good. With no labels, all texts score 0.5.
        """
        sample = sample_labelled(docs, labels, "quality", max_examples)
        examples = (
            compute_text_statistics(sample, "doc_id", "label")
            .toArrow()
            .sort_by("doc_id")
        )
        statistics = {
            name: to_numpy(examples[name]) for name in examples.column_names[2:]
        }
        return cls(RuleEnsemble.fit(statistics, to_numpy(examples["label"]), settings))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its text.

        Runs in a single pass without a shuffle, and Spark prunes the statistics that no rule uses.
        """
        return compute_text_statistics(texts(docs), "doc_id").select(
            "doc_id", self.ensemble.score().alias("score")
        )


def compute_text_statistics(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` plus language-agnostic statistics of ``text``, which are all zero for an empty text."""
    tokenized = df.select(
        *keep_cols,
        "text",
        regexp_extract_all("text", lit(r"\S+"), 0).alias("words"),
        array_remove(split("text", "\n"), "").alias("lines"),
        regexp_replace("text", r"[\p{L}\p{M}\s]+", "").alias("non_letters"),
        length("text").alias("characters"),
    )
    word_count = size("words")
    line_count = size("lines")
    char_count = col("characters")
    repeated_words = F.filter("words", lambda word, i: word == get("words", i - 1))
    punctuated_lines = F.filter(
        "lines", lambda line: right(line, lit(1)).isin(*'.!?"。')
    )

    def char_class_ratio(column: str, char_class: str) -> Column:
        return _ratio(
            length(regexp_replace(column, f"[^{char_class}]+", "")), char_count
        )

    statistics = {
        "word_count": word_count,
        "characters_per_word": _ratio(char_count, word_count),
        "words_per_line": _ratio(word_count, line_count),
        # Unlike the plain type-token ratio, the ratio of the logarithms barely decreases with text length.
        "word_variety": _ratio(
            log2(size(array_distinct("words")) + 1), log2(word_count + 1)
        ),
        "echoed_word_share": _ratio(size(repeated_words), word_count),
        "distinct_line_share": _ratio(size(array_distinct("lines")), line_count),
        "finished_line_share": _ratio(size(punctuated_lines), line_count),
        "capital_share": char_class_ratio("text", r"\p{Lu}"),
        "non_letter_share": _ratio(length("non_letters"), char_count),
        "digit_share": char_class_ratio("non_letters", r"\p{N}"),
        "pause_share": char_class_ratio("non_letters", ".,;:"),
        "exclamation_share": char_class_ratio("non_letters", "!?"),
        "symbol_share": char_class_ratio("non_letters", r"\p{S}#%&*@_\\"),
    }
    return tokenized.select(
        *keep_cols,
        *(value.cast("double").alias(name) for name, value in statistics.items()),
    )


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / greatest(denominator, lit(1))
