"""Test incremental merges with duplicate, out-of-order and interrupted batches, and stream recovery."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sightline.jobs.follow import run_incremental_merge
from sightline.limits import BROADCAST_BYTES
from sightline.plans.sql.cleaning import CLEANED_MASTER
from sightline.plans.sql.incremental import MONTHLY_ATTRACTION_RATINGS
from sightline.plans.sql.preprocessing import ATTRACTION_FEATURES, USER_FEATURES
from sightline.plans.workbooks import read_workbooks
from sightline.sources import files
from sightline.sources.schemas import LOOKUPS
from sightline.sources.tables import read_tables
from sightline.streaming.visits import (
    StoredAttractionFeatures,
    StoredMaster,
    StoredUserFeatures,
)
from sightline.workspace import stage
from tests.helpers import assert_same_table, physical_plan, to_sorted_tuples, run_sql
from tests.made_up import make_arrow_table, make_skewed_tables, make_visit_row

EXPECTED_OUTPUTS = {
    "master": CLEANED_MASTER,
    "users": USER_FEATURES,
    "attractions": ATTRACTION_FEATURES,
    "months": MONTHLY_ATTRACTION_RATINGS,
}


def make_visits_df(spark, *rows):
    return spark.createDataFrame(make_arrow_table("visits", rows))


def test_late_rows_upsert_or_delete_only_when_source_row_is_lower(
    spark, odd_data, tmp_path
):
    stored = StoredMaster(spark, str(tmp_path), read_tables(spark, odd_data, LOOKUPS))
    stored.merge(
        make_visits_df(
            spark,
            make_visit_row(10, 1, "3"),
            make_visit_row(11, 2, "3"),
            make_visit_row(12, 3, "bad"),
            make_visit_row(13, 4, "bad"),
        ),
        "a",
    )
    stored.merge(
        make_visits_df(
            spark,
            make_visit_row(1, 1, "5"),
            make_visit_row(2, 2, "bad"),
            make_visit_row(20, 3, "4"),
            make_visit_row(3, 4, "2"),
        ),
        "b/2.x",
    )
    assert to_sorted_tuples(stored.read()["transaction_id", "rating"]) == [
        (1, 5.0),
        (4, 2.0),
    ]
    assert stored.store.batches() == ["a", "b/2.x"]
    assert "hashpartitioning" not in physical_plan(stored.read())


def test_visits_are_range_partitioned_before_lookup_joins(spark, odd_data, tmp_path):
    stored = StoredMaster(spark, str(tmp_path), read_tables(spark, odd_data, LOOKUPS))
    ((table, changes_df),) = stored.changes(
        make_visits_df(spark, make_visit_row(1, 1), make_visit_row(2, 2))
    ).items()
    plan_nodes = re.findall(
        "BroadcastHashJoin|rangepartitioning", physical_plan(changes_df)
    )
    assert (
        plan_nodes == [*["BroadcastHashJoin"] * len(LOOKUPS), "rangepartitioning"]
        and table.comes_in_ranges
    )


def test_superseded_visit_is_retracted_from_user_features(spark, tmp_path):
    stored = StoredUserFeatures(spark, str(tmp_path))
    stored.merge(
        make_visits_df(
            spark,
            make_visit_row(10, 1, user=1),
            make_visit_row(11, 2, "2", user=2),
            make_visit_row(12, 3, user=2, year=2021),
        ),
        "a",
    )
    stored.merge(
        make_visits_df(
            spark, make_visit_row(1, 1, "5", user=3), make_visit_row(2, 3, "0")
        ),
        "b",
    )
    assert to_sorted_tuples(stored.read()) == [(2, 2.0, 1, 1, 1), (3, 5.0, 1, 1, 1)]


def test_merge_is_idempotent_and_compaction_preserves_results(spark, tmp_path):
    stored = StoredAttractionFeatures(spark, str(tmp_path))
    first_batch_df = make_visits_df(
        spark,
        make_visit_row(5, 1, "4", attraction=1),
        make_visit_row(6, 2, "2", attraction=2),
    )
    for batch_name in ("a", "a", "a under another name"):
        stored.merge(first_batch_df, batch_name)
    stored.compact()
    assert to_sorted_tuples(stored.read()) == [(1, 4.0, 1), (2, 2.0, 1)]
    stored.merge(make_visits_df(spark, make_visit_row(1, 1, "5", attraction=2)), "b")
    assert to_sorted_tuples(stored.read()) == [(2, 3.5, 2)]
    assert stored.store.batches() == ["a", "a under another name", "b"]


@pytest.mark.parametrize(
    ("result", "committed"),
    [("master", False), ("users", True), ("attractions", False), ("months", True)],
)
def test_stream_recovers_from_failure_before_or_after_commit(
    spark, odd_data, tmp_path, monkeypatch, result, committed
):
    shutil.copytree(
        odd_data, tmp_path / "in", ignore=shutil.ignore_patterns("visits.parquet")
    )
    (tmp_path / "in/visits.parquet").mkdir()
    visits_descending = sorted(make_skewed_tables()["visits"], key=lambda row: -row[0])

    def ingest_batch(batch_index):
        rows = visits_descending[300 * batch_index : 300 * (batch_index + 1)]
        pq.write_table(
            make_arrow_table("visits", rows),
            tmp_path / f"in/visits.parquet/{batch_index}.parquet",
        )
        return run_incremental_merge(
            spark,
            result,
            str(tmp_path / "in"),
            str(tmp_path / "store"),
            compact_every=2,
        )

    def fail_at_commit(session, path, create_marker=files.create_marker):
        if committed:
            create_marker(session, path)
        raise OSError("a stop made up for the test")

    ingest_batch(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_marker", fail_at_commit)
        ingest_batch(1)
    ingest_batch(2)
    stored = run_incremental_merge(
        spark, result, str(tmp_path / "in"), str(tmp_path / "store")
    )
    assert_same_table(stored.read(), run_sql(odd_data, EXPECTED_OUTPUTS[result]))
    assert stored.store.batches() == ["stream-0", "stream-1", "stream-2"]


@pytest.mark.parametrize(
    "intact_name",
    ["sent again.parquet", "50% a+b.parquet"],
    ids=["new name", "in place"],
)
def test_file_with_missing_column_is_quarantined_and_corrected_file_is_ingested(
    spark, odd_data, tmp_path, intact_name
):
    def ingest_file(table, file_name):
        pq.write_table(table, tmp_path / "visits.parquet" / file_name)
        return run_incremental_merge(
            spark, "attractions", str(tmp_path), str(tmp_path / "store")
        )

    (tmp_path / "visits.parquet").mkdir()
    visits = make_arrow_table("visits", make_skewed_tables()["visits"])
    pq.write_table(
        make_arrow_table("visits", [make_visit_row(9000, 9000, rating=None)]),
        tmp_path / "visits.parquet/unrated.parquet",
    )
    missing_columns_by_file = ingest_file(
        visits.drop_columns("rating"), "50% a+b.parquet"
    ).set_aside_files.listed()
    assert {
        Path(path).name: columns for path, columns in missing_columns_by_file.items()
    } == {"50% a+b.parquet": ["rating"]}
    stored = ingest_file(visits, intact_name)
    assert_same_table(stored.read(), run_sql(odd_data, ATTRACTION_FEATURES))
    assert bool(stored.set_aside_files.listed()) == (
        intact_name == "sent again.parquet"
    )


def test_uploads_are_ingested_once_and_bad_files_are_quarantined(
    spark, odd_data, tmp_path
):
    (tmp_path / "in").mkdir()
    uploads = make_skewed_tables()["visit_workbooks"]
    for batch in (uploads[::2], uploads[1::2]):
        for file_name, _, content in batch:
            (tmp_path / "in" / file_name).write_bytes(content)
        stored = run_incremental_merge(
            spark, "workbooks", str(tmp_path / "in"), str(tmp_path / "store")
        )
    stored.merge(
        spark.createDataFrame(make_arrow_table("visit_workbooks", uploads)),
        "delivered again",
    )
    assert_same_table(stored.read(), read_workbooks(spark, odd_data))
    assert [row[0] for row in to_sorted_tuples(stored.quarantine())] == [
        "cut.xlsx",
        "empty.xlsx",
        "short.xlsx",
    ]
