"""Predefined queries that take ``(spark, data_dir)`` and read the ``documents``, ``labels`` and ``benchmark`` tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from sightline.llm.bpe import BytePairCodec
from sightline.llm.decontamination import contamination_report
from sightline.llm.documents import sanitized_text
from sightline.llm.exact_dedup import find_exact_duplicates
from sightline.llm.license_scan import scan_licenses
from sightline.llm.quality import QualityModel
from sightline.llm.resharding import ShardedCorpus
from sightline.llm.simhash import find_near_duplicates
from sightline.llm.token_counts import count_tokens
from sightline.llm.toxicity import ToxicityModel
from sightline.sources.tables import table_path

# Tokenizer files in the directory set by the TOKENIZER_DIR environment variable.
COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048


@dataclass(frozen=True)
class EvaluationConfig:
    """A classifier's holdout split and the minimum score at which it predicts label 1."""

    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read(spark, data_dir, "labels").filter(~self.held_out())

    def report(self, scored: DataFrame) -> DataFrame:
        predicted = (col("score") >= self.threshold).cast("int")
        return scored.select(
            "doc_id",
            self.held_out().alias("held_out"),
            "score",
            predicted.alias("predicted"),
        )


TOXICITY_EVALUATION = EvaluationConfig(folds=3, held_out_fold=1, threshold=0.7)
QUALITY_EVALUATION = EvaluationConfig(folds=5, held_out_fold=0, threshold=0.3)


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document matches a 13-gram of a benchmark item with at most two mismatched tokens."""
    return contamination_report(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context window."""
    counts = count_tokens(read(spark, data_dir), COUNTING_TOKENIZER)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training."""
    docs = read(spark, data_dir)
    return TOXICITY_EVALUATION.report(
        ToxicityModel.fit(
            docs, TOXICITY_EVALUATION.training_labels(spark, data_dir)
        ).score(docs)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    return encode_with_digests(read(spark, data_dir)).drop("ids")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, highest template coverage, and all matches as ``license:start:end``."""
    return scan_licenses(read(spark, data_dir)).select(
        "doc_id",
        size("matches").cast("bigint").alias("n_matches"),
        array_join(sort_array(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
        _format_spans(col("matches"), "license").alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    docs = read(spark, data_dir)
    return QUALITY_EVALUATION.report(
        QualityModel.fit(
            docs, QUALITY_EVALUATION.training_labels(spark, data_dir)
        ).score(docs)
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component.

    Two documents are linked when their fingerprints have a Hamming distance of at most three.
    """
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(read(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    return (
        BytePairCodec(docs.sparkSession, ENCODING_TOKENIZER)
        .round_trip(docs)
        .select(
            "doc_id",
            size("ids").cast("bigint").alias("n_tokens"),
            sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
                "ids_sha256"
            ),
            sha2("text", 256).alias("decoded_sha256"),
            "ids",
        )
    )


def shard_listing(corpus: ShardedCorpus) -> DataFrame:
    """List each document's shard and slot in a byte-balanced corpus, with a checksum of the stored text."""
    return (
        corpus.read()
        .select("shard", "slot", "size", "document.doc_id", "document.text")
        .select(
            "doc_id",
            "size",
            crc32(sanitized_text()).alias("text_crc32"),
            lit("bytes").alias("law"),
            "shard",
            "slot",
            lit(None).cast("int").alias("grown_shard"),
        )
    )


def _format_spans(spans: Column, field: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[field], span["start"], span["end"])
        ),
        ",",
    )
