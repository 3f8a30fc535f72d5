"""Helpers for selecting columns and quoting column names."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType


def quote_column_name(name: str) -> str:
    """Backtick-quote a column name so Spark resolves it even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def select_and_cast(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select the given columns in order and cast each to its specified type."""
    return df.selectExpr(
        *(
            f"CAST({quote_column_name(name)} AS {data_type}) AS {quote_column_name(name)}"
            for name, data_type in column_types.items()
        )
    )


def columns_of_type(
    df: DataFrame, *types: type[DataType], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of columns matching any of the given types, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in exclude
    ]


def text_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, StringType)


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return columns_of_type(df, NumericType, exclude=exclude)


def floating_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, DoubleType, FloatType)
