"""Test edge cases of the column expressions and NumPy helpers."""

from datetime import UTC, date, datetime
from math import inf, nan

import numpy as np
import pytest
from hypothesis import given
from pyspark.sql.functions import col, lit, sqrt

from sightline.functions import dates, numbers, text, vectors
from tests.helpers import session_settings


def assert_expression_results(spark, expression, data_type, cases):
    """Assert that ``expression`` returns the expected value for each ``(input, expected)`` pair in ``cases``."""
    df = spark.createDataFrame(
        [(value,) for value, _ in cases], f"x {data_type}"
    ).coalesce(1)
    assert [row[0] for row in df.select(expression(col("x"))).collect()] == [
        expected for _, expected in cases
    ]


def test_normalize_text_trims_unicode_whitespace_and_preserves_inner_whitespace(spark):
    cases = [
        ("\t PARIS\n", "paris"),
        ("\u00a0\u3000A  B\u2003\u0085", "a  b"),
        ("CAFE\u0301 ŁÓDŹ", "cafe\u0301 łódź"),
        ("A\nB\r\n", "a\nb"),
        ("\u200bA", "\u200ba"),
        (" \u00a0", ""),
        ("a" + " " * 200_000 + "B ", "a" + " " * 200_000 + "b"),
        (None, None),
    ]
    assert_expression_results(spark, text.normalize_text, "string", cases)
    assert_expression_results(
        spark, lambda x: text.normalize_text(text.normalize_text(x)), "string", cases
    )


def test_parse_decimal_accepts_only_ascii_decimals(spark):
    valid = [
        ("4", 4.0),
        (" 4.5\t", 4.5),
        ("+4", 4.0),
        ("04", 4.0),
        ("4e0", 4.0),
        (".5E1", 5.0),
        ("4.\n", 4.0),
    ]
    invalid = [
        "",
        " ",
        ".",
        "4d",
        "3f",
        "4,5",
        "0x4",
        "NaN",
        "inf",
        "４",
        "4 4",
        "4e",
        "\u00a04",
        None,
    ]
    assert_expression_results(
        spark,
        text.parse_decimal,
        "string",
        valid + [(value, None) for value in invalid],
    )


def test_parse_integer_preserves_precision_and_truncates_fractions(spark):
    cases = [
        ("9007199254740993", 2**53 + 1),
        ("9.007199254740993E15", 2**53 + 1),
        ("-9223372036854775808.9", -(2**63)),
        ("9223372036854775808", None),
        ("2.99999999999999999999999", 2),
        (" -7.9 ", -7),
        (".5", 0),
        ("1e-999999999", 0),
        ("1e999999999", None),
        ("TRUE", None),
    ]
    assert_expression_results(
        spark, lambda x: text.parse_integer(x, "bigint"), "string", cases
    )
    int32_cases = [("2018.0", 2018), ("3e9", None), ("3000000000", None)]
    assert_expression_results(
        spark, lambda x: text.parse_integer(x, "int"), "string", int32_cases
    )


def test_format_two_decimals_rounds_near_ties_to_even(spark):
    cases = [
        (0.125, "0.12"),
        (0.135, "0.14"),
        (2.675, "2.68"),
        (2.665 + 5e-10, "2.66"),
        (2.665 + 5e-9, "2.67"),
    ]
    assert_expression_results(
        spark,
        numbers.format_two_decimals,
        "double",
        [*cases, (5.0, "5.00"), (-1.005, "-1.00"), (12345.678, "12345.68")],
    )


def test_month_start_is_null_for_invalid_year_or_month(spark):
    cases = [
        ([2020, 3], date(2020, 3, 1)),
        ([1000, 1], date(1000, 1, 1)),
        ([2020, 13], None),
        ([20, 1], None),
    ]
    assert_expression_results(
        spark, lambda x: dates.month_start(x[0], x[1]), "array<int>", cases
    )


def test_utc_year_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2020, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2021, 1, 1, tzinfo=UTC),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_expression_results(
            spark, dates.utc_year, "timestamp", list(zip(timestamps, [2020, 2021]))
        )
        assert_expression_results(
            spark,
            lambda x: dates.in_utc_year(x, 2020),
            "timestamp",
            list(zip(timestamps, [True, False])),
        )


def test_sanitize_replaces_only_non_finite_values(spark):
    cases = [([nan, inf, -inf, 0.5, -3e300], [1e-8, 1e8, -1e8, 0.5, -3e300])]
    assert_expression_results(spark, vectors.sanitize, "array<double>", cases)
    assert_expression_results(
        spark, lambda x: vectors.sanitize(vectors.sanitize(x)), "array<double>", cases
    )


def test_exact_mean_of_constant_column_has_no_rounding_error(spark):
    constant_df = spark.range(1000).select(
        (sqrt("id")).cast("int").alias("group"), lit(3.3).alias("x")
    )
    assert {
        mean
        for _, mean in constant_df.groupBy("group")
        .agg(numbers.exact_mean(col("x")))
        .collect()
    } == {3.3}
