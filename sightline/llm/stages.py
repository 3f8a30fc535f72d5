"""Run corpus stages with checkpoints, so an interrupted run resumes after the last completed stage."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from sightline.sources import files
from sightline.sources.tables import table_path
from sightline.workspace import scratch_scope

log = logging.getLogger(__name__)

Step = Callable[[SparkSession, DataFrame, str], DataFrame]

_SIDE_TABLES = ("labels", "benchmark")


@dataclass(frozen=True)
class StageCheckpoint:
    """Metadata for a completed stage: ``output`` directory, row counts, and input and output file fingerprints."""

    stage: str
    output: str
    rows_in: int
    rows_out: int
    read: str
    written: str


def write_stage(step: Step, docs: DataFrame, data_dir: str, path: str) -> DataFrame:
    """Write a stage's result to a new directory, clean up its intermediate tables, and return the written rows."""
    spark = docs.sparkSession
    with scratch_scope(spark):
        step(spark, docs, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def resume_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Step]],
    data_dir: str,
    work_dir: str,
) -> list[StageCheckpoint]:
    """Run the ``documents`` table through the stages not yet completed in ``work_dir`` and return all checkpoints.

    A stage is skipped only if its input, the labels, the benchmark and its output still match the fingerprints
    in its checkpoint. Otherwise it reruns, along with all downstream stages. Each attempt writes to a new
    directory and nothing is deleted, so readers of earlier results are unaffected. Checkpoints don't track
    stage code or the tokenizer file: use a new work directory after changing either.
    """
    input_path = table_path(data_dir, "documents")
    checkpoints = []
    side_tables = [table_path(data_dir, name) for name in _SIDE_TABLES]
    for name, step in stages:
        path = f"{work_dir}/receipts/{name}.json"
        input_fingerprint = files.fingerprint(spark, input_path, *side_tables)
        checkpoint = _load_valid_checkpoint(spark, path, input_fingerprint)
        if checkpoint:
            log.info("Skipping the finished stage %s.", name)
        else:
            docs = spark.read.parquet(input_path)
            output = f"{work_dir}/{name}-{uuid.uuid4().hex}"
            rows_out = write_stage(step, docs, data_dir, output).count()
            checkpoint = StageCheckpoint(
                name,
                output,
                docs.count(),
                rows_out,
                input_fingerprint,
                files.fingerprint(spark, output),
            )
            files.write_json(spark, path, asdict(checkpoint))
        checkpoints.append(checkpoint)
        input_path = checkpoint.output
    return checkpoints


def _load_valid_checkpoint(
    spark: SparkSession, path: str, input_fingerprint: str
) -> StageCheckpoint | None:
    stored = files.read_json(spark, path)
    is_valid = (
        stored
        and stored["read"] == input_fingerprint
        and stored["written"] == files.fingerprint(spark, stored["output"])
    )
    return StageCheckpoint(**stored) if is_valid else None
