"""Derived input tables shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from sightline.operators.cleaning import clean, drop_missing_keys
from sightline.operators.master import build_master
from sightline.operators.splits import split_complete_rows, get_train_rows
from sightline.sources.csv_files import markers_to_nulls, write_csv
from sightline.sources.tables import read_table, read_tables
from sightline.workspace import new_scratch_path, stage


def load_valid_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load visits, deduplicated by transaction and filtered to valid ratings."""
    return clean(read_table(spark, data_dir, "visits"))


def load_keyed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid visits with non-null user and attraction IDs."""
    return drop_missing_keys(load_valid_visits(spark, data_dir))


def lookup_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded workbooks for all eight lookup tables."""
    return read_table(spark, data_dir, "lookup_workbooks").unionByName(
        read_table(spark, data_dir, "traveler_workbooks"), allowMissingColumns=True
    )


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_master(read_tables(spark, data_dir))


def master_csv(spark: SparkSession, data_dir: str) -> str:
    """Write the master table as CSV to a scratch directory and return its path."""
    return write_csv(
        master(spark, data_dir), new_scratch_path(spark, "csv"), "cleaned_master"
    )


def simulate_master_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master table as a downstream job would read it from CSV, without the cost of writing and parsing."""
    return markers_to_nulls(master(spark, data_dir))


def load_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete master rows with a train/test ``split`` column."""
    return split_complete_rows(simulate_master_csv_round_trip(spark, data_dir))


def stage_split(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the complete rows with ``split`` and the given columns (all columns by default)."""
    split_df = load_split(spark, data_dir)
    return stage(split_df.select(*columns, "split") if columns else split_df, "split")


def stage_train_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the given columns of the training set."""
    return stage(
        get_train_rows(load_split(spark, data_dir)).select(*columns), "training"
    )
