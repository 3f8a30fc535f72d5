"""Test helpers for comparing tables and temporarily overriding session settings."""

import math
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa

from sightline import limits
from sightline.sources.schemas import INPUT_SCHEMAS

SMALL_LIMITS = {
    limits.BROADCAST_BYTES.setting: 0,
    limits.SINGLE_TASK_BYTES.setting: 0,
    limits.MODEL_BYTES.setting: 4000,
    limits.HOT_KEY_ROWS.setting: 40,
    limits.BLOCK_ROWS.setting: 60,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(folder, sql, **views):
    """Run DuckDB SQL over a data folder and any Arrow tables passed as ``views``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS.keys() - views.keys():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        for name, table in views.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(table):
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    sort_indices = sorted(
        range(arrow_table.num_columns),
        key=lambda i: pa.types.is_floating(arrow_table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def factors_to_dict(table):
    """Convert a factor table to a dict that maps its first column to its last."""
    return {row[0]: np.array(row[-1]) for row in to_sorted_tuples(table)}


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
