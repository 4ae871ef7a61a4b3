"""Read ``.xlsx`` workbooks. Spark distributes the files, and each one is parsed within a single task."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.expressions import quoted

# Errors raised by the zip and XML readers for truncated, encrypted or non-xlsx files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def _extract_text(element: ElementTree.Element) -> str:
    """Extract a plain or rich text string, skipping phonetic hints and unescaping control characters."""
    text = "".join(
        node.text or ""
        for node in element.findall("{*}t") + element.findall("{*}r/{*}t")
    )
    return re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _cell_value(cell: ElementTree.Element, shared_strings: Sequence[str]) -> str | None:
    inline_string = cell.find("{*}is")
    raw_value = cell.findtext("{*}v")
    if inline_string is not None:
        return _extract_text(inline_string) or None
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else raw_value
    ) or None


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _first_sheet_rows(
    content: bytes, n_columns: int
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the row number and first ``n_columns`` cell values for each row of the workbook's first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def read_part(name: str) -> ElementTree.Element:
            return ElementTree.fromstring(
                archive.read(posixpath.normpath(posixpath.join("/xl", name))[1:])
            )

        rels = {
            rel.attrib["Id"]: rel.attrib for rel in read_part("_rels/workbook.xml.rels")
        }
        sheet_entry = read_part("workbook.xml").findall("{*}sheets/{*}sheet")[0]
        [sheet_rel_id] = [
            value for name, value in sheet_entry.attrib.items() if name.endswith("}id")
        ]
        sheet = read_part(rels[sheet_rel_id]["Target"])
        string_tables = [
            read_part(rel["Target"])
            for rel in rels.values()
            if rel["Type"].endswith("/sharedStrings")
        ]
    shared_strings = [
        _extract_text(item)
        for table in string_tables
        for item in table.findall("{*}si")
    ]
    row_number = 0
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        row_number = int(row.get("r", row_number + 1))
        column = 0
        values = [None] * n_columns
        for cell in row.iterfind("{*}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            if column <= n_columns:
                values[column - 1] = _cell_value(cell, shared_strings)
        yield row_number, values


def parse_workbooks(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``file_name, content`` rows into ``file_name, sheet_row, status`` and string ``columns`` by position.

    The header row and empty rows are skipped, and numbers keep their stored text representation. An
    unreadable workbook produces a single row with status 'unreadable' and ``sheet_row`` 0.
    """
    fields = {
        "file_name": pa.string(),
        "sheet_row": pa.int32(),
        **dict.fromkeys(["status", *columns], pa.string()),
    }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                try:
                    sheet = _first_sheet_rows(content.as_py(), len(columns))
                    rows = [
                        (name, row_number, "ok", *cells)
                        for row_number, cells in sheet
                        if row_number > 1 and any(cells)
                    ]
                except _CORRUPT_FILE_ERRORS:
                    rows = [(name, 0, "unreadable", *[None] * len(columns))]
                if rows:
                    yield pa.record_batch(
                        list(map(list, zip(*rows))), schema=pa.schema(fields)
                    )

    schema = "file_name string, sheet_row int, status string, " + ", ".join(
        f"{quoted(c)} string" for c in columns
    )
    return files.select("file_name", "content").mapInArrow(parse_batches, schema)


def read_workbooks(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the ``.xlsx`` files in a folder and parse them with ``parse_workbooks``."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    )
    return parse_workbooks(
        files.selectExpr("substring_index(path, '/', -1) AS file_name", "content"),
        columns,
    )
