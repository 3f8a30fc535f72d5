"""Ingestion of uploaded workbooks.

An upload is a row with ``file_name``, ``uploaded_at`` and ``content``. Tasks parse the files into
cell text; casting, validation and all later steps run in Spark SQL. Workbooks are not splittable, so
parallelism depends on the number of files, and each task holds one sheet in memory at a time.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    trim,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sightline.functions.columns import quote_column_name
from sightline.functions.text import parse_decimal, parse_integer
from sightline.operators.joins import join_lookup, repartition_if_small
from sightline.sources import files
from sightline.sources.csv_files import resolve_column_types, markers_to_nulls
from sightline.sources.schemas import INPUT_SCHEMAS, to_ddl
from sightline.sources.xlsx import Cells, UnreadableWorkbookError, read_first_sheet
from sightline.workspace import stage

# Required headers of a transaction sheet, mapped to their column names.
TRANSACTION_HEADERS = {
    "TransactionId": "transaction_id",
    "UserId": "user_id",
    "VisitYear": "visit_year",
    "VisitMonth": "visit_month",
    "VisitMode": "visit_mode",
    "AttractionId": "attraction_id",
    "Rating": "rating",
}

HEADER_ROW = 1

# Sort key for ordering sheet rows across uploads.
UPLOAD_ORDER = ("uploaded_at", "file_name", "sheet_row")

Upload = dict[str, Any]
Headers = dict[int, str]
SheetRows = Iterable[tuple[int, Cells]]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ROWS_PER_BATCH = 10_000


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder as uploads, using each file's modification time as its upload time."""
    return _as_uploads(spark.read.format("binaryFile").load(folder)).unionByName(
        list_empty_uploads(spark, folder)
    )


def stream_upload_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the non-empty files in a folder as a stream of uploads."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _as_uploads(
        reader.option("maxFilesPerTrigger", files_per_batch).load(folder)
    )


def list_empty_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the folder's zero-byte files as uploads. Spark lists these files but silently skips them in scans."""
    scanned_df = spark.read.format("binaryFile").load(folder)
    listed_df = files.input_files(scanned_df).select(
        substring_index("path", "/", -1).alias("file_name")
    )
    return listed_df.join(
        _as_uploads(scanned_df).hint("merge"), "file_name", "left_anti"
    ).selectExpr(
        "file_name", "CAST(NULL AS timestamp) AS uploaded_at", "X'' AS content"
    )


def extract_cells(uploads: DataFrame) -> DataFrame:
    """Return one row per non-empty cell with its column header, regardless of sheet layout."""

    def iter_cells(_: Upload, headers: Headers, sheet: SheetRows) -> Iterator[tuple]:
        for row_no, row in sheet:
            for column_no, (kind, text) in row.items():
                yield row_no, column_no, headers.get(column_no), kind, text

    row_ddl = (
        "sheet_row int, column_no int, header string, kind string, cell_text string"
    )
    return _parse_uploads(uploads.select("file_name", "content"), iter_cells, row_ddl)


def decode(uploads: DataFrame) -> DataFrame:
    """Decode each file once, producing the input for both ``parse_sheet_rows`` and ``get_file_statuses``.

    Each file yields one row of cell text per sheet row with a value in any of the seven required columns,
    plus one ``status`` row. Files that are corrupt or missing a required header yield only the status row.
    """
    layout = {column: header for header, column in TRANSACTION_HEADERS.items()}
    return decode_with_layout(uploads, list(layout), lambda _: layout)


def decode_with_layout(
    uploads: DataFrame,
    columns: Sequence[str],
    get_layout: Callable[[Upload], Mapping[str, str] | None],
) -> DataFrame:
    """Decode sheets of any layout, as in ``decode``. ``get_layout`` maps an upload's required columns to headers."""
    null_padding = (None,) * (1 + len(columns))

    def decode_sheet(
        upload: Upload, headers: Headers, sheet: SheetRows
    ) -> Iterator[tuple]:
        if (layout := get_layout(upload)) is None:
            yield "unknown_table", None, 0, *null_padding
            return
        first_column_by_header = {
            text: column_no for column_no, text in sorted(headers.items(), reverse=True)
        }
        if missing_headers := [
            header for header in layout.values() if header not in first_column_by_header
        ]:
            yield "missing_columns", ",".join(missing_headers), 0, *null_padding
            return
        positions = [
            first_column_by_header.get(layout.get(column)) for column in columns
        ]
        row_count = 0
        for row_no, row in sheet:
            values = [
                row[position][1] if position in row else None for position in positions
            ]
            if any(values):
                row_count += 1
                yield None, None, None, row_no, *values
        yield "ok", None, row_count, *null_padding

    values_ddl = to_ddl(dict.fromkeys(columns, "string"))
    row_ddl = f"status string, missing_columns string, data_rows bigint, sheet_row int, {values_ddl}"
    return _parse_uploads(
        uploads,
        decode_sheet,
        row_ddl,
        if_unreadable=[("unreadable", None, 0, *null_padding)],
    )


def parse_sheet_rows(
    decoded_df: DataFrame, column_types: Mapping[str, str] = INPUT_SCHEMAS["visits"]
) -> DataFrame:
    """Return the data rows with numeric columns cast. Ratings remain strings for the cleaning job to validate."""
    return _cast_numeric_columns(
        decoded_df.where(isnull("status")).drop(
            "status", "missing_columns", "data_rows"
        ),
        column_types,
    )


def read_sheet_table(
    uploads: DataFrame, declared_types: Mapping[str, str]
) -> DataFrame:
    """Read the workbooks for one table, such as a lookup, into a DataFrame with ``file_name`` and ``sheet_row``.

    Headers are converted to snake case, so 'AttractionCityId' becomes ``attraction_city_id``, and
    'City' becomes ``city_name`` if that column is declared. Types of undeclared columns are inferred.
    As with CSV files, missing-value markers become null.
    """
    snake_case = lower(
        regexp_replace(trim("header"), r"(?<=[a-z0-9])(?=[A-Z])|\s+", "_")
    )
    suffixed = concat(snake_case, lit("_name"))
    renamed_df = extract_cells(uploads).withColumn(
        "header", when(suffixed.isin(*declared_types), suffixed).otherwise(snake_case)
    )
    cells_df = stage(renamed_df.where("header <> ''"), "cells")
    pivoted_df = (
        cells_df.groupBy("file_name", "sheet_row")
        .pivot("header")
        .agg(min_by("cell_text", "column_no"))
    )
    columns = sorted(
        pivoted_df.columns[2:], key=lambda name: [*declared_types, name].index(name)
    )
    staged_df = stage(
        markers_to_nulls(pivoted_df).select(
            "file_name", "sheet_row", *map(quote_column_name, columns)
        ),
        "sheets",
    )
    return _cast_numeric_columns(
        staged_df,
        resolve_column_types(staged_df.drop("file_name", "sheet_row"), declared_types),
    )


def get_file_statuses(decoded_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per file with its status (e.g. 'ok', 'unreadable', 'missing_columns') and data row count."""
    return decoded_df.where(isnotnull("status")).select(
        "file_name", "status", "missing_columns", "data_rows", *extra_columns
    )


def get_skipped_files(decoded_df: DataFrame, *extra_columns: str) -> DataFrame:
    return (
        get_file_statuses(decoded_df, *extra_columns)
        .where("status <> 'ok'")
        .drop("data_rows")
    )


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Return each file's status. For duplicates, ``copy_of`` names the earliest upload with identical content."""
    hashed_df = uploads.withColumn("digest", sha2("content", 256))
    statuses_df = stage(
        get_file_statuses(decode(hashed_df), "uploaded_at", "digest"), "file_outcomes"
    )
    originals_df = (
        statuses_df.groupBy("digest")
        .agg(
            F.min(struct("uploaded_at", "file_name"))["file_name"].alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    return join_lookup(
        statuses_df, stage(originals_df, "repeated_files"), "digest"
    ).selectExpr(
        "file_name",
        "status",
        "missing_columns",
        "data_rows",
        "nullif(original, file_name) AS copy_of",
    )


def _cast_numeric_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Parse numeric columns from strings. Values that are non-numeric or don't fit the target type become null."""
    integer_columns = [
        name for name in df.columns if column_types.get(name) in ("int", "bigint")
    ]
    double_columns = [name for name in df.columns if column_types.get(name) == "double"]
    return df.withColumns(
        {
            name: parse_integer(col(quote_column_name(name)), column_types[name])
            for name in integer_columns
        }
        | {name: parse_decimal(col(quote_column_name(name))) for name in double_columns}
    )


def _as_uploads(binary_files: DataFrame) -> DataFrame:
    return binary_files.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("uploaded_at"),
        "content",
    )


def _parse_uploads(
    uploads: DataFrame,
    parse_sheet: Callable[[Upload, Headers, SheetRows], Iterable[tuple]],
    row_ddl: str,
    if_unreadable: Sequence[tuple] = (),
) -> DataFrame:
    """Replace each upload's content with the rows that ``parse_sheet`` yields for its first sheet.

    A file's rows are buffered as compact Arrow batches and emitted only after the whole sheet parses successfully.
    """
    row_schema = StructType.fromDDL(row_ddl)
    row_type = pa.struct(to_arrow_schema(row_schema))

    def to_arrow_chunks(rows: Iterable[tuple]) -> list[pa.StructArray]:
        return [pa.array(chunk, row_type) for chunk in batched(rows, _ROWS_PER_BATCH)]

    def parse_file(upload: Upload, content: bytes) -> list[pa.StructArray]:
        try:
            sheet = read_first_sheet(content)
            chunks = to_arrow_chunks(parse_sheet(upload, *_split_header(sheet)))
            # Consume the sheet even if header validation failed: corruption takes precedence over missing columns.
            deque(sheet, maxlen=0)
            return chunks
        except UnreadableWorkbookError:
            return to_arrow_chunks(if_unreadable)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("content")
            for file_index, (upload, content) in enumerate(
                zip(metadata.to_pylist(), batch["content"])
            ):
                for chunk in parse_file(upload, content.as_py() or b""):
                    row_metadata = metadata.take(pa.repeat(file_index, len(chunk)))
                    yield pa.record_batch(
                        [*row_metadata.columns, *chunk.flatten()],
                        names=output_schema.names,
                    )

    output_schema = StructType([*uploads.drop("content").schema, *row_schema])
    return repartition_if_small(uploads, "file_name").mapInArrow(
        parse_batches, output_schema
    )


def _split_header(sheet: Iterator[tuple[int, Cells]]) -> tuple[Headers, SheetRows]:
    first_row_no, first_row = next(sheet, (HEADER_ROW, {}))
    if first_row_no != HEADER_ROW:
        return {}, chain([(first_row_no, first_row)], sheet)
    return {column_no: text for column_no, (_, text) in first_row.items()}, sheet
