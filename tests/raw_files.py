"""Build synthetic reports and workbooks for tests, and parse them with pure Python reference readers."""

import csv
import io
import random
import re
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape, quoteattr

from lotledger.sources.layouts import Layout, get_all_layouts
from tests.awkward import generate_edge_case_tables

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
LAYOUTS = {layout.table: layout for layout in get_all_layouts()}
COLUMN_LETTERS = [
    first + second
    for first in ("", "A", "B")
    for second in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
]
EDGE_CASE_NUMBERS = [
    "2.0",
    "007",
    "1.5",
    "two",
    " 1",
    "1\n",
    "+1",
    "1.",
    "1e2",
    "-",
    "٣",
    "9223372036854775808",
]


def to_delimited_text(rows: list[list], separator: str = ",", **dialect: object) -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, delimiter=separator, **dialect).writerows(rows)
    return buffer.getvalue()


def build_xlsx_package(sheets: dict[str, str], shared_strings_xml: str = "") -> bytes:
    """Build an XLSX file from each sheet's row XML. Worksheet parts are numbered in reverse tab order."""
    sheets_xml = ""
    rels_xml = ""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, (name, rows_xml) in enumerate(sheets.items()):
            part = f"worksheets/sheet{len(sheets) - index}.xml"
            target = f"/xl/{part}" if index % 2 else part
            sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{index + 7}" r:id="rId{index}"/>'
            rels_xml += f'<Relationship Id="rId{index}" Type="{RELATIONSHIPS_NS}/worksheet" Target="{target}"/>'
            archive.writestr(
                f"xl/{part}",
                f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f"<sst {SPREADSHEET_XMLNS}>{shared_strings_xml}</sst>",
        )
    return buffer.getvalue()


def build_workbook(sheets: dict[str, list[list]]) -> bytes:
    """Build a workbook whose text cells alternate between shared and inline strings, each with two rich text runs."""
    shared_strings = []

    def render_cell(address: str, value: object) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        runs = "".join(
            f"<r><t>{escape(run, {chr(13): '&#13;'})}</t></r>"
            for run in (value[:1], value[1:])
        )
        shared_strings.append(f"<si>{runs}</si>")
        if len(shared_strings) % 2:
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'

    def render_row(row_number: int, values: list) -> str:
        cells = "".join(
            render_cell(f"{letter}{row_number}", value)
            for letter, value in zip(COLUMN_LETTERS, values)
        )
        return f'<row r="{row_number}">{cells}</row>' if cells else ""

    xml_by_sheet = {
        name: "".join(render_row(*numbered_row) for numbered_row in enumerate(rows, 1))
        for name, rows in sheets.items()
    }
    return build_xlsx_package(xml_by_sheet, "".join(shared_strings))


def build_folder_files(
    tables: dict[str, list[dict]], rng: random.Random, dirt: float = 0.0
) -> dict[str, str | bytes]:
    """Serialize tables as raw files with shuffled columns, injecting edge-case numbers and ragged rows at rate ``dirt``."""

    def build_grid(layout: Layout, rows: list[dict]) -> list[list]:
        headers = rng.sample([*layout.headers, "Note"], len(layout.headers) + 1)
        lines = [[*headers, headers[0]]]
        for row in sorted(rows, key=lambda row: row["seq"]):
            overrides = {
                name: rng.choice(EDGE_CASE_NUMBERS)
                for name in ("qty", "moq", "mrp", "stock")
                if rng.random() < dirt
            }
            values = [
                (row | overrides).get(layout.headers.get(header)) for header in headers
            ] + ["ignored"]
            lines += (
                rng.choice([[[], values], [values[:-3]], [values + ["more"]]])
                if rng.random() < dirt
                else [values]
            )
        return lines

    files = {}
    for table, layout in LAYOUTS.items():
        file_name, rows = layout.file_pattern.replace("*", "-10"), tables[table]
        if layout.separator:
            quoting, line_ending = rng.choice(
                [(csv.QUOTE_ALL, "\n"), (csv.QUOTE_MINIMAL, "\r\n")]
            )
            text = to_delimited_text(
                build_grid(layout, rows),
                layout.separator,
                quoting=quoting,
                lineterminator=line_ending,
            )
            files[file_name] = rng.choice(["", "\ufeff"]) + text
        elif table == "stock":
            rows_by_sheet = {
                sheet: [row for row in rows if row["region"] == sheet[:-5].upper()]
                for sheet in layout.sheets
            }
            files[file_name] = build_workbook(
                {
                    sheet: build_grid(layout, rows_by_sheet[sheet])
                    for sheet in rng.sample(layout.sheets, 4)
                }
            )
        else:
            files[file_name] = build_workbook(
                {
                    (layout.sheets or ["Listings"])[0]: build_grid(layout, rows),
                    "Notes": [["SKU"], ["x"]],
                }
            )
    return files


def generate_edge_case_inbox(seed: int) -> dict[str, list[dict]]:
    """Generate an inbox with valid folders and one deliberately malformed folder per failure mode."""
    rng = random.Random(seed)
    stock_headers = [list(LAYOUTS["stock"].headers)]
    overrides_by_folder = {
        "": {},
        "a/deep folder/é": {
            "GST_MTR_B2C-9.csv": "Order Id,Ship To State\nO1,Goa",
            "FBA Shipments (1).csv": "x",
        },
        "no-tax": {
            "GST_MTR_B2C-10.csv": None,
            "GST_MTR_B2B-10.csv": None,
            "gst_mtr_b2c.csv": "Order Id",
        },
        "lock-file": {"~$SQL Data.xlsx": b"lock", "GST_MTR_B2B-1.csv.partial": "Order"},
        "headers-only": {
            "All Orders.txt": "\n\r\n" + "\t".join(LAYOUTS["order_lines"].headers)
        },
        "bad-first-tax": {"GST_MTR_B2B.csv": "Order Id,State\nO1,Goa\n"},
        "empty-file": {"FBA Shipments.csv": ""},
        "padded-header": {
            "FBA Shipments.csv": "Amazon Order Id,Merchant SKU,Shipped Quantity, FC\nO1,K,1,BOM5\n"
        },
        "no-products": {"Viability Sheet.xlsx": None},
        "truncated": {
            "SQL Data.xlsx": build_workbook({"Gujarat Data": stock_headers})[:200]
        },
        "one-sheet": {
            "SQL Data.xlsx": build_workbook(
                {"Gujarat Data": [*stock_headers, ["M1", "1", 1, 1]]}
            )
        },
        "second-sheet": {
            "Viability Sheet.xlsx": build_workbook(
                {"Empty": [], "Listings": [["SKU", "MOQ", "Modi SKU"]]}
            )
        },
    }
    contents = {"only-notes/readme.txt": "nothing to bill", "only-a-lock/~$x.xlsx": b""}
    for index, (folder, overrides) in enumerate(overrides_by_folder.items()):
        files = (
            build_folder_files(
                generate_edge_case_tables(seed + index, orders=45), rng, dirt=0.06
            )
            | overrides
        )
        contents |= {
            f"{folder}/{name}".lstrip("/"): content for name, content in files.items()
        }
    rows = [
        {
            "path": path,
            "modified_at": datetime(2025, 1, 1) + timedelta(days=rng.randrange(6)),
            "content": content,
        }
        for path, content in contents.items()
    ]
    return {
        "report_files": [row for row in rows if isinstance(row["content"], str)],
        "workbooks": [row for row in rows if isinstance(row["content"], bytes)],
    }


def read_sheets(content: bytes) -> dict[str, dict[int, dict[int, str]]]:
    """Return each sheet's values by row and column number, or an empty dict if the content is not a valid workbook."""

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    except (zipfile.BadZipFile, ExpatError):
        return {}
    strings_part = parts.get("xl/sharedStrings.xml")
    shared_strings = (
        [get_text(item, "t") for item in strings_part.getElementsByTagName("si")]
        if strings_part
        else []
    )
    relationships = parts["xl/_rels/workbook.xml.rels"].getElementsByTagName(
        "Relationship"
    )
    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    sheets = {}
    for sheet in parts["xl/workbook.xml"].getElementsByTagName("sheet"):
        rows = sheets[sheet.getAttribute("name")] = {}
        for cell in parts[targets[sheet.getAttribute("r:id")]].getElementsByTagName(
            "c"
        ):
            raw_value = get_text(cell, "v")
            if value := (
                shared_strings[int(raw_value)]
                if cell.getAttribute("t") == "s"
                else raw_value or get_text(cell, "t")
            ):
                column_letters, row_number = re.fullmatch(
                    r"(\D+)(\d+)", cell.getAttribute("r")
                ).groups()
                rows.setdefault(int(row_number), {})[
                    COLUMN_LETTERS.index(column_letters) + 1
                ] = value
    return sheets


def read_records(content: str | bytes, layout: Layout) -> list[dict] | None:
    """Parse a file into typed records. Return None if it is unreadable or lacks a required sheet or header."""
    if layout.separator:
        lines = csv.reader(
            io.StringIO(content.removeprefix("\ufeff"), newline=""),
            delimiter=layout.separator,
        )
        grids = {
            None: {
                row_number: dict(enumerate(line))
                for row_number, line in enumerate(filter(None, lines))
            }
        }
    else:
        sheets = read_sheets(content)
        grids = {
            name: sheets.get(name, {})
            for name in layout.sheets or [next(iter(sheets), "")]
        }
    records = []
    for sheet, rows in grids.items():
        header = rows.pop(0 if layout.separator else 1, {})
        column_indexes = {
            name: index for index, name in sorted(header.items(), reverse=True)
        }
        if not set(layout.headers) <= set(column_indexes):
            return None
        for row_number, row in rows.items():
            record = {
                column: row.get(column_indexes[name]) or None
                for name, column in layout.headers.items()
            }
            records.append(
                _cast_record(record)
                | {"seq": row_number, "region": sheet and sheet[:-5].upper()}
            )
    return records


def _cast_record(record: dict) -> dict:
    typed_record = record | {"rejected": False}
    for column in ("qty", "moq", "stock", "mrp"):
        if (raw_value := record.get(column)) is None:
            continue
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", raw_value):
            number = None
        elif column == "mrp":
            number = float(raw_value)
        else:
            integer_part, _, fractional_part = raw_value.partition(".")
            number = (
                int(integer_part)
                if not fractional_part.strip("0")
                and -(2**63) <= int(integer_part) < 2**63
                else None
            )
        typed_record |= {
            column: number,
            "rejected": typed_record["rejected"] or number is None,
        }
    return typed_record
