"""Test loading lookup workbooks, cleaning with workbooks as the only source, and refreshing a stored master table.

All workbooks here, including the corrupt ones, are synthetic test data.
"""

import os

import duckdb
import pytest
from pyspark.sql.functions import col, expr, when
from sightline.jobs import load
from sightline.jobs.refresh import refresh_lookups
from sightline.limits import BROADCAST_BYTES
from sightline.plans import inputs, workbooks
from sightline.plans.sql.cleaning import CLEANED_MASTER
from sightline.plans.sql.workbooks import WORKBOOK_LOOKUP_QUERIES
from sightline.sources import files
from sightline.sources.schemas import LOOKUPS
from sightline.sources.tables import read_table, read_tables
from sightline.streaming.visits import StoredMaster
from tests.helpers import (
    assert_same_table,
    physical_plan,
    to_sorted_tuples,
    run_sql,
    session_settings,
)
from tests.made_up import (
    BASE_TIMESTAMP,
    make_arrow_table,
    make_skewed_tables,
    make_workbook,
)


def get_expected_lookup_snapshot(spark, folder):
    """Return the expected lookup tables, using DuckDB to select the first parsed row for each ID."""
    with duckdb.connect() as connection:
        connection.register(
            "lookup_rows", workbooks.load_lookup_sheets(spark, folder).toArrow()
        )
        connection.register(
            "lookup_uploads",
            inputs.lookup_uploads(spark, folder).drop("content").toArrow(),
        )
        return {
            name: connection.sql(sql).to_arrow_table()
            for name, sql in WORKBOOK_LOOKUP_QUERIES.items()
        }


def test_load_lookups_casts_types_and_quarantines_invalid_files(spark, tmp_path):
    user_rows = [
        ["Budget", "Segment", "CityId", "UserId"],
        ["1e999", " Na", "3.9", 2**53 + 1],
        [" 2.5 ", "NA", None, "x"],
    ]
    uploads = [
        (
            "User.xlsx",
            "travelers",
            BASE_TIMESTAMP,
            make_workbook(*user_rows, [], [None, "None"]),
        ),
        (
            "City.xlsx",
            "cities",
            BASE_TIMESTAMP,
            make_workbook(["CityId", "CityName", "CountryId"], [1, "a", 2]),
        ),
        (
            "Mode.xlsx",
            "Visit_Modes",
            BASE_TIMESTAMP,
            make_workbook(["VisitModeId", "VisitModeName"], [1, "a"]),
        ),
        ("Type.xlsx", "attraction_types", BASE_TIMESTAMP, b"no workbook"),
    ]
    loaded_df = load.load_lookups(
        spark.createDataFrame(make_arrow_table("lookup_workbooks", uploads)),
        str(tmp_path),
    )
    assert to_sorted_tuples(loaded_df.drop("uploaded_at")) == [
        ("travelers", "User.xlsx", 2, 2**53 + 1, " Na", 3, None, None),
        ("travelers", "User.xlsx", 3, None, None, None, None, 2.5),
        ("travelers", "User.xlsx", 5, None, None, None, None, None),
    ]
    output_tables = read_tables(spark, str(tmp_path / load.LOOKUP_SHEETS), LOOKUPS)
    assert (
        to_sorted_tuples(output_tables["travelers"]["city_id", "segment"].na.drop())
        == [(3, " Na")]
        and output_tables["cities"].isEmpty()
    )
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / load.QUARANTINED_LOOKUP_FILES)).drop(
            "table_name"
        )
    ) == [
        ("City.xlsx", "missing_columns", "City"),
        ("Mode.xlsx", "unknown_table", None),
        ("Type.xlsx", "unreadable", None),
    ]


def test_refresh_is_atomic_and_idempotent(spark, odd_data, tmp_path, monkeypatch):
    def fail_at_commit(*_):
        raise OSError("a stop made up for the test")

    def run_refresh():
        return refresh_lookups(
            str(tmp_path / "store"),
            inputs.lookup_uploads(spark, odd_data),
            str(tmp_path),
        ).toArrow()

    stored = StoredMaster(
        spark, str(tmp_path / "store"), read_tables(spark, odd_data, LOOKUPS)
    )
    stored.merge(read_table(spark, odd_data, "visits"), "log")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(files, "create_marker", fail_at_commit)
        run_refresh()
    assert_same_table(stored.read(), run_sql(odd_data, CLEANED_MASTER))
    first_result = run_refresh()
    assert 0 < first_result["changed_columns"].null_count < first_result.num_rows
    stored.compact()
    assert_same_table(run_refresh(), first_result)


def test_master_read_avoids_shuffle_regardless_of_refresh_size(
    spark, odd_data, tmp_path
):
    lookups = read_tables(spark, odd_data, ["travelers"])
    revised_lookups = {
        "travelers": lookups["travelers"].withColumn(
            "segment", expr("if(user_id % 2 = 0, 'new', segment)")
        )
    }
    stored = StoredMaster(spark, str(tmp_path), lookups)
    stored.merge(read_table(spark, odd_data, "visits"), "log")
    revised_user_ids = [
        user_id
        for (user_id,) in to_sorted_tuples(lookups["travelers"].select("user_id"))
        if user_id % 2 == 0
    ]
    is_revised = col("user_id").isin(revised_user_ids)
    expected_df = stored.read().withColumn(
        "segment", when(is_revised, "new").otherwise(col("segment"))
    )
    with session_settings(spark, {BROADCAST_BYTES.setting: 0}):
        StoredMaster(spark, str(tmp_path), revised_lookups).refresh()
        assert "Exchange" not in physical_plan(stored.read_with_changes())
    assert_same_table(
        stored.read_with_changes(),
        expected_df.withColumn("changed_columns", when(is_revised, "segment")),
    )
