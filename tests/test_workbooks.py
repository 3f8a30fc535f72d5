"""Decoding, auditing and loading workbooks. All files here, the damaged ones too, are made up for the tests."""

import io
import os
import re
import zipfile

import pyarrow.parquet as pq
import pytest
from sightline.jobs.load import load_sheets
from sightline.plans.workbooks import (
    read_workbooks,
    workbook_audit,
    workbook_cells,
    workbooks_to_master,
)
from sightline.sources import workbooks
from sightline.sources.xlsx import UnreadableWorkbookError, read_first_sheet
from tests.helpers import to_sorted_tuples
from tests.made_up import (
    HEADERS,
    BASE_TIMESTAMP,
    make_arrow_table,
    make_skewed_tables,
    make_workbook,
    make_workbook_from_xml,
)


def make_workbooks_df(spark, **contents):
    rows = [
        (file_name, BASE_TIMESTAMP, content) for file_name, content in contents.items()
    ]
    return spark.createDataFrame(make_arrow_table("visit_workbooks", rows))


def test_extract_cells_handles_all_cell_types(spark):
    shared_strings_xml = "<si><r><t>Re</t></r><r><t>marks</t></r><rPh><t>x</t></rPh></si><si><t>007</t></si><si><t/></si>"
    sheet_xml = """
        <row r="1"><c r="B1" t="s"><v>0</v></c><c r="C1"><v>12</v></c></row>
        <row r="4">
            <c r="A4"><v>1.50</v></c><c r="B4" t="s"><v>1</v></c><c t="b"><v>0</v></c>
            <c r="E4" t="e"><v>#DIV/0!</v></c><c r="F4" t="s"><v>2</v></c><c r="G4" s="3"/>
            <c r="AB4" t="str"><f>A1</f><v> a_x000D_b</v></c>
        </row>
        <row><c><f>1+1</f><v>2</v></c><c><f>1+2</f></c></row>
    """
    assert to_sorted_tuples(
        workbooks.extract_cells(
            make_workbooks_df(
                spark, f=make_workbook_from_xml(sheet_xml, shared_strings_xml)
            )
        )
    ) == [
        ("f", 4, 1, None, "number", "1.50"),
        ("f", 4, 2, "Remarks", "text", "007"),
        ("f", 4, 3, "12", "boolean", "FALSE"),
        ("f", 4, 28, None, "text", " a\rb"),
        ("f", 5, 1, None, "number", "2"),
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"plain text",
        make_workbook(HEADERS)[:-30],
        make_workbook_from_xml("<row><c>"),
        make_workbook_from_xml('<row r="x"/>'),
    ],
    ids=["empty", "other format", "cut off", "broken xml", "broken address"],
)
def test_corrupt_files_raise_unreadable_workbook_error(content):
    with pytest.raises(UnreadableWorkbookError):
        list(read_first_sheet(content))


def test_corruption_at_end_of_large_sheet_drops_all_its_rows(spark):
    rows_xml = "<row><c><v>1</v></c></row>" * 25_000
    workbooks_df = make_workbooks_df(
        spark,
        whole=make_workbook_from_xml(rows_xml),
        damaged=make_workbook_from_xml(rows_xml + "<row><c>"),
    )
    assert to_sorted_tuples(
        workbooks.extract_cells(workbooks_df).groupBy("file_name").count()
    ) == [("whole", 24_999)]
    assert to_sorted_tuples(
        workbooks.audit_uploads(workbooks_df)["file_name", "status"]
    ) == [
        ("damaged", "unreadable"),
        ("whole", "missing_columns"),
    ]


def test_missing_header_row_yields_cells_with_null_headers(spark):
    workbooks_df = make_workbooks_df(
        spark,
        late=make_workbook_from_xml('<row r="3"><c><v>1</v></c></row>'),
        blank=make_workbook(),
    )
    assert to_sorted_tuples(workbooks.extract_cells(workbooks_df)) == [
        ("late", 3, 1, None, "number", "1")
    ]


def test_audit_tolerates_single_byte_corruption_at_any_offset(spark):
    content = make_workbook(HEADERS, (1, 2, 2020, 1, 1, 3, "4"))
    corrupt_files = {
        str(offset): content[:offset] + bytes([byte ^ 0x55]) + content[offset + 1 :]
        for offset, byte in enumerate(content)
    }
    assert workbooks.audit_uploads(
        make_workbooks_df(spark, **corrupt_files)
    ).count() == len(content)


def test_transaction_columns_resolve_to_leftmost_matching_header(spark):
    content = make_workbook(
        ["Note", *HEADERS[::-1], "Rating"],
        ["x", " 4 ", "30", 2.9, "3", 2020.0, "tbd", 2**53 + 1, "1"],
        ["only a note"],
        [None, None, None, None, None, 3_000_000_000],
    )
    assert to_sorted_tuples(
        workbooks.parse_sheet_rows(
            workbooks.decode(make_workbooks_df(spark, f=content))
        ).drop("uploaded_at")
    ) == [
        ("f", 2, 2**53 + 1, None, 2020, 3, 2, 30, " 4 "),
        ("f", 4, None, None, None, None, None, None, None),
    ]


def test_audit_reports_status_row_counts_and_duplicates(spark, odd_data, both_paths):
    assert to_sorted_tuples(workbook_audit(spark, odd_data)) == [
        ("B.xlsx", "ok", None, 52, None),
        ("a.xlsx", "ok", None, 60, None),
        ("b.xlsx", "ok", None, 52, "B.xlsx"),
        ("cut.xlsx", "unreadable", None, 0, None),
        ("empty.xlsx", "unreadable", None, 0, None),
        ("short.xlsx", "missing_columns", "TransactionId,Rating", 0, None),
    ]


def test_numeric_cells_match_regex_extraction_from_raw_xml(spark, medium_data):
    expected = []
    for upload in pq.read_table(f"{medium_data}/visit_workbooks.parquet").to_pylist():
        if zipfile.is_zipfile(io.BytesIO(upload["content"])):
            archive = zipfile.ZipFile(io.BytesIO(upload["content"]))
            parts = {name: archive.read(name).decode() for name in archive.namelist()}
            link = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
            sheet_path = re.search(
                f'Id="{link}"[^>]*(worksheets/[^"]+)',
                parts["xl/_rels/workbook.xml.rels"],
            )[1]
            numeric_cells = re.findall(
                r'<c r="([A-Z])(\d+)">(?:<f>[^<]*</f>)?<v>([^<]+)',
                parts[f"xl/{sheet_path}"],
            )
            expected += [
                (upload["file_name"], int(row), ord(column_letter) - 64, text)
                for column_letter, row, text in numeric_cells
            ]
    cells_df = (
        workbook_cells(spark, medium_data)
        .filter("kind = 'number'")
        .drop("header", "kind")
    )
    assert to_sorted_tuples(cells_df) == sorted(expected)


def test_rows_cells_and_audit_are_consistent_on_sample_workbooks(spark, medium_data):
    audit_df = workbook_audit(spark, medium_data)
    rows_df = read_workbooks(spark, medium_data)
    assert to_sorted_tuples(rows_df.groupBy("file_name").count()) == to_sorted_tuples(
        audit_df.filter("data_rows > 0")["file_name", "data_rows"]
    )
    cells_df = workbook_cells(spark, medium_data).join(
        audit_df.filter("status = 'ok'"), "file_name", "left_semi"
    )
    ratings_df = cells_df.filter("header = 'Rating'")[
        "file_name", "sheet_row", "cell_text"
    ]
    assert to_sorted_tuples(
        rows_df["file_name", "sheet_row", "rating"].na.drop()
    ) == to_sorted_tuples(ratings_df)


def test_lookup_and_visit_sheets_load_as_input_tables(spark, tmp_path):
    sheets = {
        "cities": make_workbook(
            ["Floor Area", "CountryId", "City", "CityId"],
            [1.5, 3, " Ölby", 1],
            [2, None, "N/A", 2.0],
        ),
        "visits": make_workbook(
            HEADERS, [7, 1, 2020, 3, 1, 10, "bad"], [7, 1, 2020, 3, 1, 10, 4]
        ),
    }
    loaded_tables = {}
    for table, content in sheets.items():
        (tmp_path / f"{table}.xlsx").write_bytes(content)
        loaded_tables[table] = load_sheets(
            spark, table, str(tmp_path / f"{table}.xlsx"), str(tmp_path / "data")
        )
    assert loaded_tables["cities"].columns == [
        "city_id",
        "city_name",
        "country_id",
        "floor_area",
    ]
    assert to_sorted_tuples(loaded_tables["cities"]) == [
        (1, " Ölby", 3, 1.5),
        (2, None, None, 2.0),
    ]
    assert to_sorted_tuples(loaded_tables["visits"]) == [
        (0, 7, 1, 2020, 3, 1, 10, "bad"),
        (1, 7, 1, 2020, 3, 1, 10, "4"),
    ]


def test_table_load_fails_if_any_file_is_unreadable(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(
        make_workbook(["ContinentId", "Continent"], [1, "One"])
    )
    (tmp_path / "b.xlsx").write_bytes(b"no workbook")
    with pytest.raises(ValueError, match="b.xlsx"):
        load_sheets(spark, "continents", str(tmp_path), str(tmp_path / "data"))
