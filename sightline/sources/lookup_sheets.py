"""Ingestion of the eight lookup tables from workbooks.

Each upload is tagged with a ``table_name``. All uploads are decoded in one pass into a common schema: ``id``,
``name``, ``parent_id``, ``type_id`` and ``budget``. Each lookup table uses a subset of these fields.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from sightline.functions.numbers import finite_or_null
from sightline.functions.text import marker_to_null
from sightline.operators.joins import join_lookup
from sightline.sources import workbooks
from sightline.sources.schemas import INPUT_SCHEMAS, column_to_header
from sightline.workspace import stage

FIELDS = {
    "id": "bigint",
    "name": "string",
    "parent_id": "bigint",
    "type_id": "bigint",
    "budget": "double",
}

# The common-schema field for each column of a lookup table, in column order.
_FIELDS_BY_TABLE = {
    "travelers": ("id", "parent_id", "name", "budget"),
    "attractions": ("id", "parent_id", "type_id", "name"),
    "attraction_types": ("id", "name"),
    "cities": ("id", "name", "parent_id"),
    "countries": ("id", "name", "parent_id"),
    "regions": ("id", "name", "parent_id"),
    "continents": ("id", "name"),
    "visit_modes": ("id", "name"),
}


def read_uploads(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each lookup table's workbook file or folder and union the uploads, tagged with ``table_name``."""
    dfs = (
        workbooks.read_upload_folder(spark, paths[name]).withColumn(
            "table_name", lit(name)
        )
        for name in paths
    )
    return reduce(DataFrame.unionByName, dfs)


def decode(uploads: DataFrame) -> DataFrame:
    """Decode like ``workbooks.decode``, using each lookup's headers. Unknown lookups get status 'unknown_table'."""
    layouts = {
        table: dict(zip(fields, map(column_to_header, INPUT_SCHEMAS[table])))
        for table, fields in _FIELDS_BY_TABLE.items()
    }
    selected_df = uploads.select("file_name", "table_name", "uploaded_at", "content")
    return workbooks.decode_with_layout(
        selected_df, list(FIELDS), lambda upload: layouts.get(upload["table_name"])
    )


def parse_lookup_rows(decoded_df: DataFrame) -> DataFrame:
    """Return typed rows for all lookups. Names that are missing-value markers become null; others are unchanged."""
    typed_df = workbooks.parse_sheet_rows(decoded_df, FIELDS)
    cleaned_df = typed_df.withColumns(
        {"name": marker_to_null("name"), "budget": finite_or_null(col("budget"))}
    )
    return cleaned_df.select(
        "table_name", "file_name", "sheet_row", *FIELDS, "uploaded_at"
    )


def select_lookup(df: DataFrame, table_name: str, *extra_columns: str) -> DataFrame:
    """Select one lookup table's rows, renaming the common fields to its declared column names."""
    aliased = (
        col(field).alias(column)
        for field, column in zip(
            _FIELDS_BY_TABLE[table_name], INPUT_SCHEMAS[table_name]
        )
    )
    return df.filter(col("table_name") == table_name).select(*aliased, *extra_columns)


def flag_invalid_ids(df: DataFrame) -> DataFrame:
    """Add ``problem``: 'no_id' for null ids, 'repeated_id' for duplicates later in upload order, otherwise null."""
    sort_key = struct(*workbooks.UPLOAD_ORDER)
    key_columns = ["table_name", "id"]
    duplicates_df = (
        df.groupBy(*key_columns)
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    reordered_df = df.select("sheet_row", *df.drop("sheet_row").columns)
    problem = when(isnull("id"), "no_id").when(sort_key > col("first"), "repeated_id")
    return join_lookup(
        reordered_df, stage(duplicates_df, "repeated_ids"), key_columns
    ).select(*df.columns, problem.alias("problem"))
