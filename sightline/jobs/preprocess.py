"""Preprocessing jobs: transform the cleaned master CSV into the processed master CSV, in full or per batch."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from sightline.jobs.reports import publish
from sightline.models.preprocessor import KNOWN_FLAGS, Preprocessor
from sightline.operators.cleaning import KEY_FIELDS, all_not_null
from sightline.session import run_concurrently
from sightline.sources import files
from sightline.sources.csv_files import read_csv, write_csv
from sightline.sources.schemas import CLEANED_MASTER
from sightline.sources.tables import require_columns
from sightline.workspace import scratch_scope, stage

PROCESSED = "processed_master"
STATE = "preprocessing_state"
UNSEEN_LABELS = "unseen_labels"


@dataclass(frozen=True)
class PreprocessingResult:
    """The processed rows, the ``path`` of their CSV files, and a ``report``."""

    processed: DataFrame
    path: str
    report: dict[str, Any]


def preprocess_master(
    spark: SparkSession, master_csv: str, output_folder: str
) -> PreprocessingResult:
    """Impute, enrich, encode and scale the cleaned master. Write the result as CSV and save the fitted state."""
    observation = Observation()
    count_exprs = count("*").alias("loaded"), count_if(all_not_null(KEY_FIELDS)).alias(
        "saved"
    )
    master_df = stage(
        _read_master(spark, master_csv).observe(observation, *count_exprs), "master"
    )
    processed_df = (
        fit_state(master_df, f"{output_folder}/{STATE}")
        .apply(master_df)
        .drop(*KNOWN_FLAGS)
    )
    path = write_csv(processed_df, output_folder, PROCESSED)
    report = {
        "loaded": {
            "rows": observation.get["loaded"],
            "columns": len(master_df.columns),
        },
        "saved": {
            "rows": observation.get["saved"],
            "columns": len(processed_df.columns),
        },
    }
    # Read the output back so the caller doesn't recompute the join with the per-user aggregates.
    saved_df = read_csv(spark, path, dict(processed_df.dtypes))
    return PreprocessingResult(
        saved_df, path, publish(spark, output_folder, "preprocessing_report", report)
    )


def preprocess_batch(
    spark: SparkSession, state_folder: str, batch_csv: str, output_folder: str
) -> PreprocessingResult:
    """Transform a new batch of cleaned master rows with a saved preprocessor, without refitting."""
    return apply_state(
        state_folder, stage(_read_master(spark, batch_csv), "batch"), output_folder
    )


def fit_state(master_df: DataFrame, state_folder: str) -> Preprocessor:
    """Fit a preprocessor on staged master rows, overwrite any saved state, and return the reloaded preprocessor."""
    with scratch_scope(master_df.sparkSession):
        Preprocessor.fit(master_df).save(state_folder)
    return Preprocessor.load(master_df.sparkSession, state_folder)


def apply_state(
    state_folder: str, batch_df: DataFrame, output_folder: str
) -> PreprocessingResult:
    """Apply the saved preprocessor to staged master rows, then write the result and any unseen labels."""
    spark = batch_df.sparkSession
    preprocessor = Preprocessor.load(spark, state_folder)
    processed_df = preprocessor.apply(batch_df)
    with scratch_scope(spark):
        path, unseen_df = run_concurrently(
            spark,
            lambda: write_csv(processed_df, output_folder, PROCESSED),
            lambda: files.write_table(
                preprocessor.unseen_labels(batch_df), output_folder, UNSEEN_LABELS
            ),
        )
    unseen_counts = sorted(
        unseen_df.groupBy("column_name").agg(count("*"), F.sum("visits")).collect()
    )
    report = {
        UNSEEN_LABELS: {
            column: {"labels": label_count, "visits": visit_count}
            for column, label_count, visit_count in unseen_counts
        }
    }
    return PreprocessingResult(
        processed_df,
        path,
        publish(spark, output_folder, "preprocessing_report", report),
    )


def _read_master(spark: SparkSession, master_csv: str) -> DataFrame:
    master_df = read_csv(spark, master_csv, CLEANED_MASTER)
    require_columns(master_df, "The cleaned master", (*KEY_FIELDS, "visit_year"))
    return master_df
