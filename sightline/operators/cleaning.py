"""Clean the raw visit log to one validly rated row per transaction, and report rejected rows.

Deduplication keeps the first occurrence of each transaction. If its rating is invalid, the
transaction is dropped even when a later duplicate is valid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    format_string,
    isnotnull,
    min_by,
    raise_error,
    when,
)

from sightline.functions.columns import quote_column_name
from sightline.functions.dates import month_start
from sightline.functions.text import BLANK_PATTERN, parse_decimal
from sightline.operators.joins import join_lookup
from sightline.operators.ordering import first_per_key
from sightline.workspace import stage

MIN_RATING = 1
MAX_RATING = 5

VISIT_FIELDS = (
    "user_id",
    "visit_year",
    "visit_month",
    "visit_mode",
    "attraction_id",
    "rating",
)
KEY_FIELDS = ("user_id", "attraction_id", "rating")


def parse_rating(text: Column) -> Column:
    """Parse a rating string, returning null unless it is a decimal number from 1 to 5."""
    rating = parse_decimal(text)
    return when(rating.between(MIN_RATING, MAX_RATING), rating)


def deduplicate_transactions(
    visits: DataFrame, *aggregates: Column, order_by: Sequence[str] = ("source_row",)
) -> DataFrame:
    """Keep the first row per transaction, with its rating parsed to a number or null if invalid."""
    parsed = visits.drop("loaded_at").withColumn("rating", parse_rating(col("rating")))
    return first_per_key(parsed, "transaction_id", order_by, *aggregates)


def require_year_and_month(visits: DataFrame) -> DataFrame:
    """Fail the job if a validly rated row has no year or month. Uses a filter so the check can't be pruned."""
    is_missing_date = expr(
        "rating IS NOT NULL AND (visit_year IS NULL OR visit_month IS NULL)"
    )
    message = format_string(
        "Transaction %s has no visit year or month.", "transaction_id"
    )
    return visits.filter(when(is_missing_date, raise_error(message)).otherwise(True))


def with_visit_date(visits: DataFrame) -> DataFrame:
    return visits.withColumn(
        "visit_date", month_start(col("visit_year"), col("visit_month"))
    )


def clean(visits: DataFrame) -> DataFrame:
    """Deduplicate transactions, drop invalid ratings and add ``visit_date`` as the first day of the month."""
    return with_visit_date(
        require_year_and_month(deduplicate_transactions(visits)).filter(
            "rating IS NOT NULL"
        )
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Build a predicate with a separate not-null check per column, so Catalyst can push each below joins."""
    return expr(
        " AND ".join(f"{quote_column_name(name)} IS NOT NULL" for name in columns)
    )


def drop_missing_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id``, ``attraction_id`` or ``rating``."""
    return df.filter(all_not_null(KEY_FIELDS))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column."""
    return df.filter(all_not_null(df.columns))


def get_rejected_rows(visits: DataFrame) -> DataFrame:
    """Return every raw row that ``clean`` drops, with its raw rating and the first matching rejection reason."""
    duplicates = (
        visits.groupBy("transaction_id")
        .agg(F.min("source_row").alias("first_source_row"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    raw_ratings = visits.select("source_row", "transaction_id", "rating")
    rating = col("rating")
    reason = (
        when(col("source_row") > col("first_source_row"), "repeat")
        .when(rating.isNull() | rating.rlike(BLANK_PATTERN), "rating_missing")
        .when(parse_decimal(rating).isNull(), "rating_not_number")
        .when(parse_rating(rating).isNull(), "rating_out_of_range")
    )
    first_source_row = coalesce("first_source_row", "source_row").alias(
        "first_source_row"
    )
    return (
        join_lookup(
            raw_ratings, stage(duplicates, "repeated_transactions"), "transaction_id"
        )
        .select(*raw_ratings.columns, reason.alias("reason"), first_source_row)
        .filter(isnotnull("reason"))
    )


def summarize_duplicate_transactions(visits: DataFrame) -> DataFrame:
    """Count the copies and distinct variants of each duplicated transaction.

    ``lost`` is true if the first copy has an invalid rating but another copy has a valid one.
    """
    variants = visits.groupBy("transaction_id", *VISIT_FIELDS).agg(
        count("*").alias("copies"), F.min("source_row").alias("source_row")
    )
    is_valid = parse_rating(col("rating")).isNotNull()
    return (
        variants.withColumn("valid", is_valid)
        .groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            F.min("source_row").alias("first_source_row"),
            (bool_or("valid") & ~min_by("valid", "source_row")).alias("lost"),
        )
        .filter("copies > 1")
    )
