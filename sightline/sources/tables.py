"""Readers for the input tables in a data folder, with schema validation."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sightline.functions.columns import select_and_cast
from sightline.session import run_concurrently
from sightline.sources import files
from sightline.sources.schemas import INPUT_SCHEMAS, LOOKUPS, OPTIONAL_COLUMNS, to_ddl

# Column added to streaming reads to record each row's source file path.
SOURCE_FILE = "_source_file"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, name: str, required_columns: Iterable[str]) -> None:
    actual_columns = df.columns
    missing_columns = [
        column for column in required_columns if column not in actual_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{name} lacks the required columns: {', '.join(missing_columns)}"
        )


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of Parquet files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, casting declared columns to their schema types and passing other columns through."""
    return conform_to_schema(spark.read.parquet(table_path(folder, name)), name)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate the required columns of input table ``name``, then cast the declared columns and order them first."""
    declared = INPUT_SCHEMAS[name]
    actual = dict(df.dtypes)
    require_columns(
        df, name, (column for column in declared if column not in OPTIONAL_COLUMNS)
    )
    target = {
        column: declared.get(column, actual[column])
        for column in {**declared, **actual}
        if column in actual
    }
    return (
        df
        if list(target.items()) == list(actual.items())
        else select_and_cast(df, target)
    )


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = ("visits", *LOOKUPS)
) -> dict[str, DataFrame]:
    """Read several input tables by name. Defaults to the visit log and its eight lookup tables."""
    names = list(names)
    return dict(
        zip(
            names,
            run_concurrently(
                spark, *(partial(read_table, spark, folder, name) for name in names)
            ),
        )
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that picks up new files, adding the ``SOURCE_FILE`` column."""
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source rejects a single-file path, so use a glob that matches only this table.
    stream_df = reader.parquet(table_path(folder, "{" + name + "}"))
    return stream_df.withColumn(
        SOURCE_FILE, files.unquote_uri(col("_metadata.file_path"))
    )
