"""Queries over the workbooks that local offices upload."""

from pyspark.sql import DataFrame, SparkSession

from sightline.jobs.clean import clean_all_workbooks, clean_workbooks
from sightline.jobs.load import load_lookups, load_transactions
from sightline.plans import inputs
from sightline.sources import workbooks
from sightline.sources.schemas import LOOKUPS
from sightline.sources.tables import read_table, read_tables
from sightline.workspace import new_scratch_path


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job and return the raw transactions from all workbooks, with source file and row number."""
    uploads = read_table(spark, data_dir, "visit_workbooks")
    return load_transactions(uploads, new_scratch_path(spark, "workbooks")).drop(
        "uploaded_at"
    )


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty cell with its position, header and type, regardless of sheet layout."""
    return workbooks.extract_cells(read_table(spark, data_dir, "visit_workbooks"))


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's status, missing columns, row count and the earlier file it duplicates, if any."""
    return workbooks.audit_uploads(read_table(spark, data_dir, "visit_workbooks"))


def workbooks_to_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the transaction workbooks and return the master table."""
    tables = read_tables(spark, data_dir, ["visit_workbooks", *LOOKUPS])
    return clean_workbooks(
        tables.pop("visit_workbooks"), tables, new_scratch_path(spark, "cleaning")
    ).master


def load_lookup_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lookup load job and return the rows of all eight lookup tables, with source file and row number."""
    return load_lookups(
        inputs.lookup_uploads(spark, data_dir), new_scratch_path(spark, "lookups")
    ).drop("uploaded_at")


def nine_workbooks_to_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the workbooks for transactions and all eight lookups, and return the master table."""
    uploads = read_table(spark, data_dir, "visit_workbooks"), inputs.lookup_uploads(
        spark, data_dir
    )
    return clean_all_workbooks(*uploads, new_scratch_path(spark, "cleaning")).master
