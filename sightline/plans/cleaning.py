"""Queries that clean the visit log and join it to its lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from sightline.jobs.clean import clean_tables, quarantine_rejected
from sightline.operators.cleaning import summarize_duplicate_transactions
from sightline.operators.master import (
    CATALOG_LINKS,
    build_catalog,
    standardize_lookup_names,
)
from sightline.plans import inputs
from sightline.sources.csv_files import (
    infer_column_types,
    read_csv_as_strings,
    read_csv,
)
from sightline.sources.schemas import CLEANED_MASTER, NAMED_LOOKUPS
from sightline.sources.tables import read_table, read_tables
from sightline.workspace import new_scratch_path


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's first row if it is rated 1 to 5, with a numeric rating and a visit date."""
    return inputs.load_valid_visits(spark, data_dir)


def rejected_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table: every raw row dropped during cleaning, with its rejection reason."""
    return quarantine_rejected(spark, data_dir, new_scratch_path(spark, "quarantine"))


def conflicting_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated transactions, showing whether the duplicates conflict and whether the transaction is dropped."""
    return summarize_duplicate_transactions(read_table(spark, data_dir, "visits"))


def standardized_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed, lowercased name of every row in the seven named lookup tables."""
    return standardize_lookup_names(read_tables(spark, data_dir, NAMED_LOOKUPS))


def attraction_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attraction with its type, location and display name."""
    return build_catalog(
        read_tables(
            spark, data_dir, ["attractions", *(link.table for link in CATALOG_LINKS)]
        )
    )


def cleaned_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return one denormalized row per visit."""
    return clean_tables(spark, data_dir, new_scratch_path(spark, "cleaning")).master


def master_csv_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master table after a CSV round trip, unchanged except that missing-value markers become null."""
    return read_csv(spark, inputs.master_csv(spark, data_dir), CLEANED_MASTER)


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type and missing values from the raw text of the master CSV alone."""
    return infer_column_types(
        read_csv_as_strings(spark, inputs.master_csv(spark, data_dir))
    )
