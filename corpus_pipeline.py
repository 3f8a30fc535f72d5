"""Corpus pipeline: filter toxic text, remove exact and near duplicates, decontaminate, then encode as token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing the ``labels`` and
``benchmark`` tables. The first four stages filter rows and preserve all columns. Null text is treated as
empty, so null, empty and blank texts deduplicate to a single row, as do identical rows. Empty input
produces empty output.

To run as a resumable job: ``spark-submit corpus_pipeline.py DATA_FOLDER WORK_FOLDER``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sightline.llm.decontamination import drop_contaminated
from sightline.llm.exact_dedup import drop_exact_duplicates
from sightline.llm.queries import TOXICITY_EVALUATION, encode_with_digests, read
from sightline.llm.simhash import drop_near_duplicates
from sightline.llm.stages import resume_stages, write_stage
from sightline.llm.toxicity import ToxicityModel
from sightline.session import build_session
from sightline.workspace import new_scratch_path, scratch_scope


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the documents and training labels, then drop the documents it flags as toxic."""
    return ToxicityModel.fit(
        docs, TOXICITY_EVALUATION.training_labels(spark, sf_dir)
    ).drop_toxic(docs, TOXICITY_EVALUATION.threshold)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and of the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet for the next stage.

    The final output is kept until the application exits. Intermediate outputs are deleted when this call returns.
    """
    docs = read(spark, sf_dir)
    output_path = new_scratch_path(spark, "corpus")
    with scratch_scope(spark):
        paths = [
            *(new_scratch_path(spark, name) for name, _ in STAGES[:-1]),
            output_path,
        ]
        for (_, stage_fn), path in zip(STAGES, paths):
            docs = write_stage(stage_fn, docs, sf_dir, path)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run any incomplete stages and print each stage's document counts and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_folder", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "work_folder",
        help="takes every stage's result; give the same one again to resume",
    )
    args = parser.parse_args(arguments)
    for stage_result in resume_stages(
        build_session("corpus-pipeline"), STAGES, args.data_folder, args.work_folder
    ):
        print(
            f"{stage_result.stage}: {stage_result.rows_out} of {stage_result.rows_in} documents in {stage_result.output}"
        )


if __name__ == "__main__":
    main()
