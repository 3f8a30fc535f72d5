"""Tables and workbooks that are made up for the tests, damage and all."""

import io
import random
import zipfile
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from sightline.sources.schemas import INPUT_SCHEMAS, LOOKUPS, column_to_header
from sightline.sources.workbooks import TRANSACTION_HEADERS

HEADERS = list(TRANSACTION_HEADERS)
BASE_TIMESTAMP = datetime(2021, 12, 31, 23, 30, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_arrow_table(table_name, rows):
    """Build an Arrow table from ``rows`` using the schema of the named input table."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in INPUT_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder, tables):
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{folder}/{name}.parquet")
    return str(folder)


def make_visit_row(
    source_row,
    transaction_id,
    rating="4",
    user=1,
    attraction=10,
    year=2020,
    month=3,
    mode=1,
):
    return (
        source_row,
        transaction_id,
        user,
        year,
        month,
        mode,
        attraction,
        rating,
        BASE_TIMESTAMP,
    )


def make_workbook_from_xml(sheet_data, shared_strings=""):
    """Build a workbook with ``sheet_data`` in its first tab, which is stored as the second sheet in the archive."""
    relationships = {
        "tab": ("worksheet", "/xl/worksheets/sheet2.xml"),
        "other": ("worksheet", "worksheets/sheet1.xml"),
    }
    relationships["strings"] = ("sharedStrings", "strings.xml")
    rel_elements = (
        f'<Relationship Id="{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    members = {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>'
        '<sheet name="Visits" sheetId="2" r:id="tab"/><sheet name="Notes" sheetId="1" r:id="other"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(rel_elements)}</Relationships>',
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_workbook(*rows):
    """Build a workbook from rows of numbers, strings and None."""

    def cell_to_xml(value):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return make_workbook_from_xml(
        "".join(f"<row>{''.join(map(cell_to_xml, row))}</row>" for row in rows)
    )


def make_skewed_tables():
    """Build skewed input tables: about a third of visits share a transaction ID, and a third of the rest a user or attraction."""
    rng = random.Random(7)
    user_ids = [-5, 0, 2**40 + 1, *range(100, 130)]
    attraction_ids = [-33, 2**41, *range(200, 222)]
    names = [
        ' The "Old" Keep, East\\Gate\u00a0',
        "\u3000CAFE\u0301 🏞\t",
        "Two\r\nLines",
        "N/A",
        " ",
        None,
        "Ж" * 5000,
    ]
    names += [f"Sight {i}" for i in range(len(attraction_ids) - len(names))]
    city_overrides = {215: 4, 216: 5, 217: 99, 218: None}
    type_overrides = {219: 9, 220: None}
    segments = ["Parent", "parent", "Parent ", "Ｚone", "🙂", "unknown"] * 3 + [
        "None",
        "",
        None,
    ]
    ratings = [*"1234512345", "4.5", " 3\t", "+2", "04", "3.3", "0.5e1", "5."] * 4
    ratings += [
        None,
        "",
        " ",
        "4d",
        "4,5",
        "0x4",
        "NaN",
        "inf",
        "５",
        "0",
        "5.01",
        "1e999",
        "4\u00a0",
    ]

    def sample_skewed_key(keys, hot_key, unmatched_keys):
        return hot_key if rng.random() < 0.35 else rng.choice([*keys, *unmatched_keys])

    def make_random_visit(source_row):
        return (
            source_row,
            -1 if rng.random() < 0.33 else rng.randrange(-50, 2500),
            sample_skewed_key(user_ids[:-2], 100, [None, 999]),
            rng.choice([2019, 2020, 2021] * 10 + [0, 21, 1000, 9999]),
            rng.choice([1, 6, 12] * 10 + [0, 13]),
            rng.choice([1, 2, 2, 10] * 6 + [3, None, 77]),
            sample_skewed_key(attraction_ids[:-1], 210, [None, 888]),
            rng.choice(ratings),
            BASE_TIMESTAMP + timedelta(hours=rng.choice([0, 1, 18_000])),
        )

    visits = [
        make_random_visit(source_row)
        for source_row in rng.sample(range(-10, 5000), 900)
    ]
    sheet_rows = [row[1:8] for row in visits[:90]]
    sheet_rows += [(None, 100, 2020, 1, 1, 210, "4"), (3000, 100, None, 1, 1, 210, 5)]
    first_upload = make_workbook(HEADERS, *sheet_rows[40:])
    requests = [
        (
            request_id,
            sample_skewed_key(user_ids, 100, [None, 999]),
            rng.choice([None, 3, 5, 15, 15, 2, 16]),
            rng.choice([None, 0.0, 1.0, 0.25, 0.7, 0.5, float("nan"), -0.1]),
            BASE_TIMESTAMP,
        )
        for request_id in range(150)
    ]
    tables = {
        "visits": visits,
        "travelers": [
            (100, 1, "Parent", 900.0),
            *(
                (
                    user_id,
                    rng.choice([1, 2, 3] * 3 + [4, 0, None]),
                    rng.choice(segments),
                    rng.choice(
                        [rng.random() * 1e9] * 12
                        + [0.0, -1.0, None, float("nan"), float("-inf")]
                    ),
                )
                for user_id in user_ids
                if user_id != 100
            ),
        ],
        "attractions": [
            (
                key,
                city_overrides.get(key, key % 3 + 1),
                type_overrides.get(key, key % 4),
                name,
            )
            for key, name in zip(attraction_ids, names)
        ],
        "attraction_types": [
            (0, "Hill Forts"),
            (1, "hill forts "),
            (2, "CAVES, MINES"),
            (3, "-"),
        ],
        "cities": [
            (1, "Ölby", 1),
            (2, " NA", 2),
            (3, "Twin", 3),
            (4, "NULL", 4),
            (5, "Lost", 99),
        ],
        "countries": [
            (1, "Same", 1),
            (2, "SAME\n", 2),
            (3, "Åland", 1),
            (4, None, None),
        ],
        "regions": [(1, "North", 1), (2, "South", 2), (3, "Nowhere", None)],
        "continents": [(1, "One"), (2, "Two")],
        "visit_modes": [(1, "Alone"), (2, " Pair"), (3, None), (10, "GROUP")],
        "rec_requests": requests + requests[:20],
        "visit_workbooks": [
            ("b.xlsx", BASE_TIMESTAMP, first_upload),
            (
                "a.xlsx",
                BASE_TIMESTAMP + timedelta(days=1),
                make_workbook(HEADERS[::-1], *(row[::-1] for row in sheet_rows[:60])),
            ),
            ("B.xlsx", BASE_TIMESTAMP, first_upload),
            ("cut.xlsx", BASE_TIMESTAMP, first_upload[:200]),
            ("empty.xlsx", BASE_TIMESTAMP, b""),
            (
                "short.xlsx",
                BASE_TIMESTAMP,
                make_workbook(HEADERS[1:-1], (1, 2, 3, 4, 5)),
            ),
        ],
    }
    return tables | _make_revised_lookup_workbooks(tables)


def _make_revised_lookup_workbooks(tables):
    """Build lookup workbooks with a reassigned region, a deleted visit mode, a new city and a duplicate city ID."""
    revised_tables = tables | {
        "regions": [(1, "North", 1), (2, "South", 1)],
        "visit_modes": tables["visit_modes"][1:],
    }
    headers = {
        name: list(map(column_to_header, INPUT_SCHEMAS[name])) for name in LOOKUPS
    }
    traveler_upload, *other_uploads = [
        (
            f"{name}.xlsx",
            name,
            BASE_TIMESTAMP,
            make_workbook(headers[name], *revised_tables[name]),
        )
        for name in LOOKUPS
    ]
    cities_update = make_workbook(
        headers["cities"], (1, "Renamed", 2), (99.0, "Found", "1"), (None, "No id", 1)
    )
    other_uploads += [
        ("a later.xlsx", "cities", BASE_TIMESTAMP + timedelta(days=1), cities_update)
    ]
    other_uploads += [("100% empty + lost.xlsx", "cities", BASE_TIMESTAMP, b"")]
    return {"traveler_workbooks": [traveler_upload], "lookup_workbooks": other_uploads}
