"""Write many .xlsx files from one DataFrame. Spark sorts the rows, and each task streams its files to storage."""

import math
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.relational import (
    SortOrder,
    repartition_across_cores,
    union_all,
)
from lotledger.storage.files import to_uri

# Maximum number of rows per sheet, including the header.
SHEET_ROWS = 1 << 20
# Namespaces and the media type of Office Open XML (ECMA-376).
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-"
# Characters that XML forbids or would normalise, and underscores that would be parsed as starting an escape sequence.
_ESCAPE_PATTERN = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")


def write_workbooks(
    rows: DataFrame,
    files_df: DataFrame,
    folder: str,
    sheets: Mapping[str, Mapping[str, str]],
    order: SortOrder,
) -> None:
    """Write a workbook for each ``file`` in ``files_df``, a path relative to ``folder``.

    ``sheets`` maps each sheet name to a header-to-column mapping. ``rows`` must have those columns, plus ``file``
    and a 1-based ``sheet_no``. Nulls become empty cells and text is never interpreted as a formula. An empty sheet
    still gets its header row, and exceeding the row limit raises an error.
    """
    root_uri = to_uri(rows.sparkSession, folder)
    max_rows = SHEET_ROWS
    columns = list(
        dict.fromkeys(
            column for headers in sheets.values() for column in headers.values()
        )
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(root_uri)
        for file, file_rows in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("file"),
        ):
            parent = f"{base_path}/{file}".rpartition("/")[0]
            filesystem.create_dir(parent)
            # Each task attempt writes its own hidden temp file, so concurrent attempts can't corrupt the workbook.
            temp_path = f"{parent}/.{uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as stream, zipfile.ZipFile(
                stream, "w", zipfile.ZIP_DEFLATED
            ) as archive:
                for part, xml in _build_package_parts(list(sheets)).items():
                    archive.writestr(part, xml)
                for (sheet_no, sheet_rows), headers in zip(
                    groupby(file_rows, itemgetter("sheet_no")), sheets.values()
                ):
                    with archive.open(
                        f"xl/worksheets/sheet{sheet_no}.xml", "w"
                    ) as sheet_stream:
                        sheet_stream.writelines(
                            xml.encode()
                            for xml in _render_sheet_xml(headers, sheet_rows, max_rows)
                        )
            filesystem.move(temp_path, f"{base_path}/{file}")
            yield pa.record_batch({"file": [file]})

    header_rows_df = files_df.select(
        "file", F.explode(F.sequence(F.lit(1), F.lit(len(sheets)))).alias("sheet_no")
    )
    partitioned_df = repartition_across_cores(
        union_all(
            [rows.withColumn("is_data", F.isnotnull("sheet_no")), header_rows_df]
        ),
        ["file"],
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "file", "sheet_no", "is_data", *order
    ).select("file", "sheet_no", *columns)
    sorted_df.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()


def _render_sheet_xml(
    headers: Mapping[str, str], rows: Iterable[dict], max_rows: int
) -> Iterator[str]:
    """Yield a worksheet's XML in fragments. The first item in ``rows`` is a placeholder for the header row."""
    letters = [_column_letters(index) for index in range(len(headers))]
    yield f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'
    for row_no, row in enumerate(rows, 1):
        if row_no > max_rows:
            raise ValueError(
                f"sheet {row['sheet_no']} of {row['file']} would have more than {max_rows} rows"
            )
        values = headers if row_no == 1 else map(row.get, headers.values())
        cells = (
            _render_cell_xml(f"{letter}{row_no}", value)
            for letter, value in zip(letters, values)
            if value is not None
        )
        yield f'<row r="{row_no}">{"".join(cells)}</row>'
    yield "</sheetData></worksheet>"


def _render_cell_xml(address: str, value: str | float) -> str:
    if not isinstance(value, str) and math.isfinite(value):
        return f'<c r="{address}"><v>{value!r}</v></c>'
    text = _ESCAPE_PATTERN.sub(
        lambda match: f"_x{ord(match[0]):04X}_", escape(str(value))
    )
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _build_package_parts(sheet_names: Sequence[str]) -> dict[str, str]:
    """Build the content types, workbook and relationship XML parts, keyed by archive path."""

    def render_relationships(rel_type: str, targets: Sequence[str]) -> str:
        numbered_targets = enumerate(targets, 1)
        elements = (
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, target in numbered_targets
        )
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{"".join(elements)}</Relationships>'

    sheet_parts = [
        f"worksheets/sheet{sheet_no}.xml" for sheet_no in range(1, len(sheet_names) + 1)
    ]
    part_types = {"workbook.xml": "sheet.main"} | dict.fromkeys(
        sheet_parts, "worksheet"
    )
    content_types_xml = (
        f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}package.relationships+xml"/>'
        + "".join(
            f'<Override PartName="/xl/{part}" ContentType="{_MEDIA_TYPE_PREFIX}officedocument.spreadsheetml.{part_type}+xml"/>'
            for part, part_type in part_types.items()
        )
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="r{n}"/>'
        for n, name in enumerate(sheet_names, 1)
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types">{content_types_xml}</Types>',
        "_rels/.rels": render_relationships("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships("worksheet", sheet_parts),
    }
