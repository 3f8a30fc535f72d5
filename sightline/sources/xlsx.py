"""The cell values of a workbook's first sheet. Runs inside tasks, one file at a time."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

# Column number, from 1, to the (kind, text) of each cell of a row that holds a value.
Cells = dict[int, tuple[str, str]]

_PARSE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_MAX_CELL_INDEX = 2**31 - 1
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class UnreadableWorkbookError(Exception):
    """The bytes are empty, cut off, damaged or of another format."""


def read_first_sheet(content: bytes) -> Iterator[tuple[int, Cells]]:
    """The number and cells of each row of the first sheet in tab order. Damage may show only at the end."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            book = _read_relationships(archive, "").get(
                "officeDocument", "xl/workbook.xml"
            )
            parts = _read_relationships(archive, book)
            tab = ElementTree.fromstring(archive.read(book)).findall(
                "{*}sheets/{*}sheet"
            )[0]
            link = [
                value for name, value in tab.attrib.items() if name.endswith("}id")
            ][0]
            shared = (
                ElementTree.fromstring(archive.read(parts["sharedStrings"]))
                if "sharedStrings" in parts
                else ()
            )
            with archive.open(parts[link]) as sheet:
                yield from _read_rows(sheet, [_join_text_runs(item) for item in shared])
    except _PARSE_ERRORS as damage:
        raise UnreadableWorkbookError from damage


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """The archive members that a part refers to, under both the id and the kind of each link."""
    folder, name = posixpath.split(part)
    listing = posixpath.join(folder, "_rels", f"{name}.rels")
    members = {}
    for link in (
        ElementTree.fromstring(archive.read(listing))
        if listing in archive.namelist()
        else ()
    ):
        member = posixpath.normpath(
            posixpath.join(folder, link.attrib["Target"])
        ).lstrip("/")
        members[link.attrib["Id"]] = members[
            posixpath.basename(link.attrib["Type"])
        ] = member
    return members


def _read_rows(
    stream: io.BufferedIOBase, shared_strings: list[str]
) -> Iterator[tuple[int, Cells]]:
    row_no = 0
    for _, row in ElementTree.iterparse(stream):
        if not row.tag.endswith("}row"):
            continue
        namespace = row.tag.removesuffix("row")
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        cells = {}
        for cell in row.findall(f"{namespace}c"):
            column_no = _column_number(cell.get("r", "")) or column_no + 1
            kind, text = _cell_value(
                cell, cell.findtext(f"{namespace}v"), shared_strings
            )
            if text:
                cells[column_no] = kind, text
        if not 0 < row_no <= _MAX_CELL_INDEX or max(cells, default=0) > _MAX_CELL_INDEX:
            raise ValueError(f"Row {row_no} has an impossible address.")
        row.clear()
        yield row_no, cells


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + int(letter, 36) - 9
    return number


def _cell_value(
    cell: ElementTree.Element, stored: str | None, shared_strings: list[str]
) -> tuple[str, str | None]:
    match cell.get("t", "n"):
        case "n":
            return "number", stored
        case "s":
            return "text", stored and shared_strings[int(stored)]
        case "inlineStr":
            return "text", "".join(
                _join_text_runs(item) for item in cell.findall("{*}is")
            )
        case "b":
            return "boolean", stored and (
                "TRUE" if stored in ("1", "true") else "FALSE"
            )
        case "e":
            return "error", None
        case _:
            return "text", stored and _unescape(stored)


def _join_text_runs(item: ElementTree.Element) -> str:
    """A string's text without its formatting and phonetic hints."""
    return _unescape(
        "".join(
            run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
        )
    )


def _unescape(text: str) -> str:
    """Restore the control characters that a workbook stores as '_x000D_' and the like."""
    return _ESCAPED_CHARACTER.sub(lambda escape: chr(int(escape[1], 16)), text)
