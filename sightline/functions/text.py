"""Expressions for text normalization and numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    when,
)

from sightline.functions.columns import quote_column_name

# Strings that represent missing values in CSV files.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

BLANK_PATTERN = r"\A\s*+\z"
INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

_INTEGER_PART_PATTERN = r"\A\s*+([+-]?\d++)(?:\.\d*+)?\s*+\z"
_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def normalize_text(text: Column) -> Column:
    """Trim Unicode whitespace and lowercase the text, independent of the system locale."""
    stripped = regexp_replace(text, _TRIM_PATTERN, "")
    return lower(collate(stripped, "UNICODE")).cast("string")


def marker_to_null(column: str) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return expr(
        f"CASE WHEN {quote_column_name(column)} NOT IN ({markers}) THEN {quote_column_name(column)} END"
    )


def parse_decimal(text: Column) -> Column:
    """Parse text as a double, returning null if invalid. A plain cast would accept '4d' and 'NaN'."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse the integer part of a decimal string, exact to 64 bits. Return null on invalid input or overflow."""
    integer_part = regexp_extract(text, _INTEGER_PART_PATTERN, 1).try_cast(integer_type)
    magnitude = F.abs(parse_decimal(text))
    scientific_value = when(magnitude < 1, 0).when(
        magnitude < 1e19, text.try_cast("decimal(38,19)")
    )
    return coalesce(integer_part, scientific_value.try_cast(integer_type))


def display_name(name: Column, attraction_id: Column) -> Column:
    """Return the attraction name, falling back to 'Attraction <id>' if it is null or empty."""
    return when(name != "", name).otherwise(
        concat(lit("Attraction "), attraction_id.cast("string"))
    )
