"""Refresh job: applies updated lookup workbooks to a stored master."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sightline.jobs.load import load_lookup_snapshot
from sightline.sources import files, lookup_sheets
from sightline.sources.schemas import LOOKUPS
from sightline.streaming.visits import StoredMaster


def refresh_from_files(
    spark: SparkSession,
    store_folder: str,
    workbook_paths: Mapping[str, str],
    output_folder: str,
) -> DataFrame:
    """Refresh a stored master from a workbook file or folder for each of the eight lookups."""
    files.require_paths(spark, {name: workbook_paths.get(name) for name in LOOKUPS})
    return refresh_lookups(
        store_folder, lookup_sheets.read_uploads(spark, workbook_paths), output_folder
    )


def refresh_lookups(
    store_folder: str, uploads_df: DataFrame, output_folder: str
) -> DataFrame:
    """Replace all eight lookups with the uploaded ones and return the refreshed master with ``changed_columns``.

    The raw log isn't read. The lookup snapshot and the file and row quarantine tables are written to ``output_folder``.
    """
    stored_master = StoredMaster(
        uploads_df.sparkSession,
        store_folder,
        load_lookup_snapshot(uploads_df, output_folder),
    )
    stored_master.refresh()
    return stored_master.read_with_changes()
