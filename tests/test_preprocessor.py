"""Test preprocessing from saved state and importing a master table exported by other tools."""

import shutil

import pytest
from pyspark.sql.functions import col, lit

from sightline.jobs.legacy import import_master, read_export
from sightline.jobs.preprocess import STATE, preprocess_batch, preprocess_master
from sightline.models.preprocessor import KNOWN_FLAGS, Preprocessor, preprocess
from sightline.plans import inputs
from sightline.sources.csv_files import markers_to_nulls, write_csv
from sightline.sources.tables import MissingColumnsError
from sightline.workspace import stage
from tests.helpers import assert_same_table, physical_plan, to_sorted_tuples


@pytest.fixture(scope="module")
def master(spark, odd_data):
    return stage(inputs.master(spark, odd_data), "master")


@pytest.fixture(scope="module")
def first_run(spark, master, tmp_path_factory):
    folder = tmp_path_factory.mktemp("preprocessed")
    return (
        preprocess_master(spark, write_csv(master, str(folder), "master"), str(folder)),
        folder / STATE,
    )


def test_processed_rows_are_returned_without_recomputing_joins(master, first_run):
    result, _ = first_run
    assert "Join" not in physical_plan(result.processed)
    assert_same_table(result.processed, preprocess(markers_to_nulls(master)))


def test_preprocess_batch_uses_only_saved_state(spark, master, first_run, tmp_path):
    first_result, state_path = first_run
    known_df = master.filter("transaction_id % 5 = 0")
    unseen_values = {
        "transaction_id": -99,
        "user_id": 5555,
        "visit_mode": 42,
        "country_name": "atlantis",
    }
    unseen_df = (
        master.na.drop()
        .limit(1)
        .withColumns({name: lit(value) for name, value in unseen_values.items()})
    )
    batch_csv = write_csv(known_df.union(unseen_df), str(tmp_path), "batch")
    result = preprocess_batch(spark, str(state_path), batch_csv, str(tmp_path))
    expected_df = first_result.processed.filter("transaction_id % 5 = 0")
    assert_same_table(
        result.processed.filter("user_known").drop(*KNOWN_FLAGS), expected_df
    )
    (unseen_row,) = result.processed.filter("NOT user_known").collect()
    mean, scale = Preprocessor.load(spark, str(state_path)).moments["user_total_visits"]
    assert (
        unseen_row.visit_mode,
        unseen_row.country_name,
        unseen_row.attraction_known,
    ) == (None, None, True)
    assert unseen_row.user_total_visits == pytest.approx((1 - mean) / scale)
    assert result.report["unseen_labels"] == dict.fromkeys(
        ["country_name", "visit_mode"], {"labels": 1, "visits": 1}
    )


def test_fit_on_empty_data_yields_null_features_and_skips_imputation(master):
    processed_df = Preprocessor.fit(master.limit(0)).apply(master)
    features_df = processed_df[
        "rating", "visit_mode", "user_total_visits", "user_known"
    ]
    assert to_sorted_tuples(features_df.distinct()) == [(None, None, None, False)]
    assert 0 < processed_df.filter("budget IS NULL").count() < processed_df.count()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_import_master_maps_columns_by_header_without_precision_loss(
    spark, tmp_path, line_end
):
    lines = [
        "Rating,City,Note,UserId,AttractionId,VisitDate,VisitYear,TransactionId,Segment",
        f'4.5,"a, ""b""\\\r\nc",007,{2**63 - 1}.0,12.0,2020-03-01,2020,1," x,"',
        "3.0,NA,,,12,,2021,2, Solo ",
        "1.0,Na,x,5.0,12,,2021,3,None",
    ]
    (tmp_path / "export.csv").write_bytes(
        "".join(line + line_end for line in lines).encode()
    )
    imported = import_master(spark, str(tmp_path / "export.csv"), str(tmp_path))
    assert to_sorted_tuples(
        imported.master.withColumn("visit_date", col("visit_date").cast("string"))
    ) == [
        (1, 2**63 - 1, 2020, 12, 4.5, "2020-03-01", " x,", 'a, "b"\\\r\nc', "007"),
        (2, None, 2021, 12, 3.0, None, " Solo ", None, None),
        (3, 5, 2021, 12, 1.0, None, None, "Na", "x"),
    ]
    if line_end == "\n":
        assert preprocess_master(spark, imported.path, str(tmp_path)).report[
            "saved"
        ] == {"rows": 2, "columns": 15}


def test_read_export_raises_on_missing_required_columns(spark, tmp_path):
    (tmp_path / "export.csv").write_text("TransactionId,AttractionId\n1,2\n")
    with pytest.raises(MissingColumnsError, match="UserId, Rating"):
        read_export(spark, str(tmp_path / "export.csv"))
