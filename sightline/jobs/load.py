"""Ingestion jobs: load workbooks into Parquet tables."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from sightline.operators.ordering import with_row_number
from sightline.session import run_concurrently
from sightline.sources import files, lookup_sheets, workbooks
from sightline.sources.schemas import INPUT_SCHEMAS, LOOKUPS
from sightline.sources.tables import conform_to_schema
from sightline.workspace import new_scratch_path, scratch_scope, stage

log = logging.getLogger(__name__)

RAW_TRANSACTIONS = "raw_transactions"
QUARANTINED_FILES = "quarantined_files"
LOOKUP_SHEETS = "lookup_sheets"
LOOKUP_SNAPSHOT = "lookups"
QUARANTINED_LOOKUP_FILES = "quarantined_lookup_files"
QUARANTINED_LOOKUP_ROWS = "quarantined_lookup_rows"


def load_upload_folder(
    spark: SparkSession, upload_folder: str, output_folder: str
) -> DataFrame:
    """Load transactions from a folder of workbooks into one raw table, recording any skipped files."""
    return load_transactions(
        workbooks.read_upload_folder(spark, upload_folder), output_folder
    )


def load_transactions(uploads_df: DataFrame, output_folder: str) -> DataFrame:
    """Write and return the uploaded transactions with their file name, upload time and sheet row.

    Files that are unreadable or missing a column are recorded in a quarantine table without failing the job.
    """
    with scratch_scope(uploads_df.sparkSession):
        decoded_df = stage(
            workbooks.decode(uploads_df.select("file_name", "uploaded_at", "content")),
            "decoded",
        )
        transactions_df, _ = run_concurrently(
            uploads_df.sparkSession,
            lambda: files.write_table(
                workbooks.parse_sheet_rows(decoded_df), output_folder, RAW_TRANSACTIONS
            ),
            lambda: _write_quarantined_files(
                workbooks.get_skipped_files(decoded_df),
                output_folder,
                QUARANTINED_FILES,
            ),
        )
    return transactions_df


def load_lookup_files(
    spark: SparkSession, workbook_paths: Mapping[str, str], output_folder: str
) -> DataFrame:
    """Load each lookup from its workbook file or folder into a typed table, recording any skipped files."""
    files.require_paths(spark, workbook_paths)
    return load_lookups(
        lookup_sheets.read_uploads(spark, workbook_paths), output_folder
    )


def load_lookups(uploads_df: DataFrame, output_folder: str) -> DataFrame:
    """Write each lookup with its own columns plus file name, upload time and sheet row, and return all rows.

    Duplicate ids and rows are preserved. Files that are unreadable, are missing a column or belong to an
    unknown lookup are quarantined without failing the job.
    """
    spark = uploads_df.sparkSession
    result_path = new_scratch_path(spark, "lookups")
    with scratch_scope(spark):
        lookups_df = files.write_table(
            _load_lookup_rows(uploads_df, output_folder), result_path, "sheet_rows"
        )
    _write_lookups(
        lookups_df, f"{output_folder}/{LOOKUP_SHEETS}", *workbooks.UPLOAD_ORDER
    )
    return lookups_df


def load_lookup_snapshot(
    uploads_df: DataFrame, output_folder: str
) -> dict[str, DataFrame]:
    """Write and return the eight lookups in the data folder layout, keeping the first row per id in upload order.

    Rows with a missing or duplicate id are written to a quarantine table.
    """
    with scratch_scope(uploads_df.sparkSession):
        flagged_df = stage(
            lookup_sheets.flag_invalid_ids(
                stage(_load_lookup_rows(uploads_df, output_folder), "sheet_rows")
            ),
            "checked",
        )
        files.write_table(
            flagged_df.filter(isnotnull("problem")),
            output_folder,
            QUARANTINED_LOOKUP_ROWS,
        )
        return _write_lookups(
            flagged_df.filter(isnull("problem")), f"{output_folder}/{LOOKUP_SNAPSHOT}"
        )


def load_sheets(
    spark: SparkSession, table: str, workbook_path: str, data_folder: str
) -> DataFrame:
    """Read a workbook file or folder as the input ``table`` and write it to the data folder.

    Visits are numbered by file name and sheet row, and that number is the tiebreaker for deduplication.
    The job fails if any file yields no rows.
    """
    schema = INPUT_SCHEMAS[table]
    uploads_df = workbooks.read_upload_folder(spark, workbook_path)
    df = workbooks.read_sheet_table(uploads_df, schema)
    if (
        file_without_rows := uploads_df.select("file_name")
        .subtract(df.select("file_name").distinct())
        .first()
    ):
        raise ValueError(
            f"{file_without_rows.file_name} is unreadable or has no rows, so {table} would be incomplete."
        )
    if "source_row" in schema and "source_row" not in df.columns:
        df = with_row_number(df, "source_row", ["file_name", "sheet_row"])
    return files.write_table(
        conform_to_schema(df.drop("file_name", "sheet_row"), table),
        data_folder,
        f"{table}.parquet",
    )


def _load_lookup_rows(uploads_df: DataFrame, output_folder: str) -> DataFrame:
    decoded_df = stage(lookup_sheets.decode(uploads_df), "decoded")
    _write_quarantined_files(
        workbooks.get_skipped_files(decoded_df, "table_name"),
        output_folder,
        QUARANTINED_LOOKUP_FILES,
    )
    return lookup_sheets.parse_lookup_rows(decoded_df)


def _write_lookups(
    lookups_df: DataFrame, folder: str, *passthrough_cols: str
) -> dict[str, DataFrame]:
    def write_lookup(name: str) -> DataFrame:
        return files.write_table(
            lookup_sheets.select_lookup(lookups_df, name, *passthrough_cols),
            folder,
            f"{name}.parquet",
        )

    return dict(
        zip(
            LOOKUPS,
            run_concurrently(
                lookups_df.sparkSession,
                *(partial(write_lookup, name) for name in LOOKUPS),
            ),
        )
    )


def _write_quarantined_files(
    skipped_df: DataFrame, output_folder: str, name: str
) -> None:
    if count := files.write_table(skipped_df, output_folder, name).count():
        log.warning(
            "Skipped %d workbooks; they are listed in %s/%s.",
            count,
            output_folder,
            name,
        )
