"""Parse a table of .xlsx files into a table of sheet rows or cells, decoding the files in parallel.

An unreadable file produces a single row with an ``error``, so it neither fails the job nor loads partially.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lotledger.operators.relational import repartition_across_cores

# A sheet's values indexed by row number, then by column. Row 1 is always present.
Grid = dict[int, list[str | None]]

_SOURCE_TYPES = {
    "path": pa.string(),
    "modified_at": pa.timestamp("us"),
    "error": pa.string(),
    "sheet_no": pa.int32(),
    "sheet": pa.string(),
    "row_no": pa.int64(),
}
_BATCH_ROWS = 10_000
_CELL_ADDRESS = re.compile(r"([A-Z]{1,3})([0-9]{1,9})")
# OOXML escapes for characters that XML can't represent, such as _x000D_. Surrogates are not unescaped.
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def read_sheet_rows(
    workbooks_df: DataFrame, get_headers: Callable[[str, int, str], Sequence[str]]
) -> DataFrame:
    """Read every sheet's full header row (row 1) and the requested ``cells`` of its non-empty data rows.

    ``get_headers`` returns the headers to read for a path, sheet number and sheet name; duplicate headers resolve
    to the leftmost column. If none are requested, or any is missing, only the sheet's header row is returned.
    """

    def extract_rows(
        path: str, sheet_no: int, sheet: str, grid: Grid
    ) -> Iterator[dict]:
        header = grid.pop(1)
        requested_headers = get_headers(path, sheet_no, sheet)
        yield {"row_no": 1, "cells": header}
        if requested_headers and set(requested_headers) <= set(header):
            indices = [header.index(name) for name in requested_headers]
            for row_no, cells in grid.items():
                yield {
                    "row_no": row_no,
                    "cells": [
                        cells[index] if index < len(cells) else None
                        for index in indices
                    ],
                }

    return _decode_workbooks(
        workbooks_df, extract_rows, {"cells": pa.list_(pa.string())}
    )


def read_sheet_cells(workbooks_df: DataFrame) -> DataFrame:
    """Read the non-empty cells below every sheet's header row, each with its column header."""

    def extract_cells(
        path: str, sheet_no: int, sheet: str, grid: Grid
    ) -> Iterator[dict]:
        headers = dict(enumerate(grid.pop(1), 1))
        for row_no, cells in grid.items():
            for col_no, value in enumerate(cells, 1):
                if value:
                    yield {
                        "row_no": row_no,
                        "col_no": col_no,
                        "header": headers.get(col_no),
                        "cell_value": value,
                    }

    return _decode_workbooks(
        workbooks_df,
        extract_cells,
        {"col_no": pa.int32(), "header": pa.string(), "cell_value": pa.string()},
    )


def _decode_workbooks(
    workbooks_df: DataFrame,
    extract_rows: Callable[[str, int, str, Grid], Iterator[dict]],
    column_types: dict[str, pa.DataType],
) -> DataFrame:
    schema = pa.schema(_SOURCE_TYPES | column_types)

    def decode_file(file_metadata: dict, content: bytes) -> list[dict]:
        try:
            return [
                {**file_metadata, "sheet_no": sheet_no, "sheet": sheet, **row}
                for sheet_no, (sheet, grid) in enumerate(_iter_sheets(content), 1)
                for row in extract_rows(file_metadata["path"], sheet_no, sheet, grid)
            ]
        except MemoryError:
            raise
        except Exception as error:
            # Catch broadly: each zip compression method and the XML parser raise different exception types.
            return [file_metadata | {"error": f"{type(error).__name__}: {error}"}]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_buffer = []
        for batch in batches:
            for path, modified_at, content in zip(*batch.columns):
                row_buffer += decode_file(
                    {"path": path.as_py(), "modified_at": modified_at.value},
                    content.as_py(),
                )
                if len(row_buffer) >= _BATCH_ROWS:
                    yield from pa.Table.from_pylist(row_buffer, schema).to_batches(
                        _BATCH_ROWS
                    )
                    row_buffer = []
        yield pa.RecordBatch.from_pylist(row_buffer, schema)

    files_df = repartition_across_cores(
        workbooks_df.select("path", "modified_at", "content"), ["path"]
    )
    return files_df.mapInArrow(
        decode_batches, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def _iter_sheets(content: bytes) -> Iterator[tuple[str, Grid]]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_part = _read_relationships(archive, "").get(
        "officeDocument", "xl/workbook.xml"
    )
    relationships = _read_relationships(archive, workbook_part)
    strings_part = relationships.get("sharedStrings", "xl/sharedStrings.xml")
    has_shared_strings = strings_part in archive.namelist()
    shared_strings = (
        [_text(item) for item in _iter_elements(archive, strings_part, "si")]
        if has_shared_strings
        else []
    )
    sheets = [
        {_strip_namespace(key): value for key, value in sheet.items()}
        for sheet in _iter_elements(archive, workbook_part, "sheet")
    ]
    if not sheets:
        raise ValueError("the workbook has no sheets")
    for sheet in sheets:
        yield sheet["name"], _parse_grid(
            archive, relationships[sheet["id"]], shared_strings
        )


def _parse_grid(archive: zipfile.ZipFile, part: str, shared_strings: list[str]) -> Grid:
    """Parse a worksheet into a grid. A row or cell without an address follows the previous one."""
    grid, row_no = {1: []}, 0
    for row in _iter_elements(archive, part, "row"):
        row_no = _parse_cell_address(f"A{row.get('r', row_no + 1)}")[0]
        col_no = 0
        for cell in row:
            row_no, col_no = (
                _parse_cell_address(cell.get("r"))
                if cell.get("r")
                else (row_no, col_no + 1)
            )
            if value := _parse_cell_value(cell, shared_strings):
                cells = grid.setdefault(row_no, [])
                cells += [None] * (col_no - len(cells))
                cells[col_no - 1] = value
    return grid


def _parse_cell_address(address: str) -> tuple[int, int]:
    match = _CELL_ADDRESS.fullmatch(address.upper())
    if not match:
        raise ValueError(f"bad cell address {address!r}")
    col_no = 0
    for letter in match[1]:
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    return int(match[2]), col_no


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    for child in cell:
        tag = _strip_namespace(child.tag)
        if tag == "is":
            return _text(child)
        if tag == "v" and child.text:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
    return None


def _text(element: ElementTree.Element) -> str:
    """Extract plain text or concatenated rich text runs, excluding phonetic hints."""
    if len(element) == 1 and _strip_namespace(element[0].tag) == "t":
        text = element[0].text or ""
    else:
        runs = [
            element,
            *(child for child in element if _strip_namespace(child.tag) == "r"),
        ]
        text = "".join(
            node.text or ""
            for run in runs
            for node in run
            if _strip_namespace(node.tag) == "t"
        )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive members that a part references, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    targets = {}
    if rels_path in archive.namelist():
        for relationship in _iter_elements(archive, rels_path, "Relationship"):
            member = posixpath.normpath(
                posixpath.join("/", folder, relationship.attrib["Target"])
            ).lstrip("/")
            targets[relationship.attrib["Id"]] = targets[
                posixpath.basename(relationship.attrib["Type"])
            ] = member
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream a part's elements with the given tag, clearing each after use to free memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag) and _strip_namespace(element.tag) == tag:
                yield element
                element.clear()


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]
