"""Test that every query expressible in SQL matches its reference SQL on typical, edge-case and empty data."""

import pytest

from sightline.plans import (
    features,
    inputs,
    workbooks,
)
from sightline.plans.sql.workbooks import WORKBOOK_MASTER
from sightline.workspace import stage
from tests.helpers import assert_same_table, run_sql


@pytest.fixture(scope="module")
def odd_master(spark, odd_data):
    return stage(inputs.master(spark, odd_data), "master")


def test_workbook_master_matches_reference_sql(spark, any_data):
    expected = run_sql(
        any_data,
        WORKBOOK_MASTER,
        sheet_rows=workbooks.read_workbooks(spark, any_data).toArrow(),
    )
    assert_same_table(workbooks.workbooks_to_master(spark, any_data), expected)
