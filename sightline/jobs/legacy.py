"""Import job: converts a legacy master CSV from single-machine scripts to the schema the other jobs expect.

Legacy exports have CamelCase headers, and id columns that contain nulls are written as floats, such as ``12.0``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from sightline.functions.columns import quote_column_name
from sightline.functions.numbers import finite_or_null
from sightline.functions.text import parse_decimal, parse_integer
from sightline.jobs.clean import CleaningResult, deliver
from sightline.sources.csv_files import read_csv_as_strings
from sightline.sources.schemas import CLEANED_MASTER, RATING_COLUMNS, column_to_header
from sightline.sources.tables import require_columns


def import_master(
    spark: SparkSession, export_csv: str, output_folder: str
) -> CleaningResult:
    """Read an exported master from a CSV file or folder and write it as the cleaned master."""
    return deliver(read_export(spark, export_csv), output_folder)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read every record of an export, with typed master columns first and any extra columns as strings.

    Ids are never cast through a float, so they keep full 64-bit precision. Values that can't be cast become null.
    """
    raw_df = read_csv_as_strings(spark, path)
    require_columns(
        raw_df, f"The export in {path}", map(column_to_header, RATING_COLUMNS)
    )
    columns_by_header = {
        column_to_header(name): name
        for name in CLEANED_MASTER
        if column_to_header(name) in raw_df.columns
    }
    typed_cols = (
        _parse_cell(col(quote_column_name(header)), CLEANED_MASTER[name]).alias(name)
        for header, name in columns_by_header.items()
    )
    return raw_df.select(
        *typed_cols,
        *(
            quote_column_name(header)
            for header in raw_df.columns
            if header not in columns_by_header
        ),
    )


def _parse_cell(cell: Column, data_type: str) -> Column:
    if data_type in ("int", "bigint"):
        return parse_integer(cell, data_type)
    return (
        finite_or_null(parse_decimal(cell))
        if data_type == "double"
        else cell.try_cast(data_type)
    )
