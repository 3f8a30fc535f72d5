"""Incremental jobs: update a materialized result from a file stream or from yearly batches."""

from pyspark.sql import DataFrame, SparkSession

from sightline.jobs.recommend import load_recommender
from sightline.sources.schemas import LOOKUPS
from sightline.sources.tables import read_table, read_tables, stream_table
from sightline.sources.workbooks import stream_upload_folder
from sightline.streaming.maintained import MaintainedResult
from sightline.streaming.serving import RatingPredictions, RequestDesk
from sightline.streaming.uploads import UploadFolderIngest
from sightline.streaming.visits import (
    StoredAttractionFeatures,
    StoredMaster,
    StoredMonthlyRatings,
    StoredUserFeatures,
)

_AGGREGATES = {
    "users": StoredUserFeatures,
    "attractions": StoredAttractionFeatures,
    "months": StoredMonthlyRatings,
}

VISIT_RESULTS = ("master", *_AGGREGATES)
RESULTS = (*VISIT_RESULTS, "workbooks", "answers", "predictions")


def run_incremental_merge(
    spark: SparkSession,
    result: str,
    input_folder: str,
    store_folder: str,
    bundle_folder: str | None = None,
    every: str | None = None,
    compact_every: int | None = None,
) -> MaintainedResult:
    """Merge new input into a materialized result, resuming where the last run stopped.

    ``input_folder`` contains the input tables, or the uploaded files for 'workbooks'. If ``every`` sets a
    trigger interval, the query runs until stopped. Otherwise it processes all available input and returns.
    """
    result_store, stream_df = _open_result_and_source(
        spark, result, input_folder, store_folder, bundle_folder
    )
    result_store.follow(stream_df, every, compact_every).awaitTermination()
    return result_store


def merge_years(
    spark: SparkSession, result: str, input_folder: str, store_folder: str
) -> MaintainedResult:
    """Merge the visit log into a materialized result by arrival year, skipping years already merged."""
    result_store = _create_visit_result(spark, result, input_folder, store_folder)
    result_store.merge_by_year(read_table(spark, input_folder, "visits"))
    return result_store


def _create_visit_result(
    spark: SparkSession, result: str, input_folder: str, store_folder: str
) -> MaintainedResult:
    if result == "master":
        return StoredMaster(
            spark, store_folder, read_tables(spark, input_folder, LOOKUPS)
        )
    return _AGGREGATES[result](spark, store_folder)


def _open_result_and_source(
    spark: SparkSession,
    result: str,
    input_folder: str,
    store_folder: str,
    bundle_folder: str | None,
) -> tuple[MaintainedResult, DataFrame]:
    if result not in RESULTS:
        raise ValueError(
            f"Unknown result {result!r}; choose one of {', '.join(RESULTS)}."
        )
    if result in ("answers", "predictions") and bundle_folder is None:
        raise ValueError(
            f"Keeping {result} current needs the folder of a saved bundle."
        )
    if result == "workbooks":
        return UploadFolderIngest(
            spark, store_folder, input_folder
        ), stream_upload_folder(spark, input_folder)
    if result == "answers":
        request_handler = RequestDesk(
            spark, store_folder, *load_recommender(spark, bundle_folder)
        )
        return request_handler, stream_table(spark, input_folder, "rec_requests")
    visits_df = stream_table(spark, input_folder, "visits")
    if result == "predictions":
        return (
            RatingPredictions(
                spark,
                store_folder,
                bundle_folder,
                read_tables(spark, input_folder, LOOKUPS),
            ),
            visits_df,
        )
    return _create_visit_result(spark, result, input_folder, store_folder), visits_df
