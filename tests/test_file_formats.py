"""Edge-case tests for delimited text and workbooks. All malformed content is synthetic."""

import io
import random
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lotledger.functions.delimited import (
    ends_inside_quotes,
    field_value,
    split_fields,
    split_records,
)
from lotledger.reports.text_files import find_malformed_records
from lotledger.sources.csv_files import (
    MalformedQuotingError,
    read_lossless_csv,
    scan_matching_reports,
    scan_reports,
    write_lossless_csv,
)
from lotledger.sources.inbox import CHUNK_RECORDS, Inbox
from lotledger.sources.layouts import ORDER_LINES, SHIPMENTS, TAX_B2C
from lotledger.sources.tables import SCHEMAS, Inputs, SchemaError
from lotledger.sources.workbooks import read_sheet_cells, read_sheet_rows
from lotledger.storage import spreadsheets
from tests.awkward import generate_edge_case_tables
from tests.raw_files import (
    to_delimited_text,
    build_folder_files,
    build_xlsx_package,
    read_records,
    build_workbook,
)
from tests.support import assert_same_rows, measured_work, scanned_rows, settings

NOON = datetime(2025, 1, 1, 12)


def parse_texts(spark, texts: list[str], separator: str = ",") -> list[list[list]]:
    records = split_records(F.col("value"), separator)
    parsed = F.transform(
        records,
        lambda record: F.transform(split_fields(record, separator), field_value),
    )
    return [
        row[0]
        for row in spark.createDataFrame(texts, "string").select(parsed).collect()
    ]


def decode(spark, *contents: bytes):
    rows = [(str(index), NOON, content) for index, content in enumerate(contents)]
    return read_sheet_cells(spark.createDataFrame(rows, SCHEMAS["workbooks"].ddl()))


@pytest.mark.parametrize("separator", [",", "\t", "|"])
def test_random_tables_round_trip_through_delimited_text(spark, separator):
    rng = random.Random(5)

    def generate_field() -> str:
        return "".join(rng.choices('ab,\t|"\r\n \\é\U0001f600', k=rng.randrange(5)))

    tables = [
        [
            [generate_field() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randrange(5))
        ]
        for _ in range(500)
    ]
    expected = [[[value or None for value in row] for row in table] for table in tables]
    assert (
        parse_texts(
            spark, [to_delimited_text(table, separator) for table in tables], separator
        )
        == expected
    )


def test_parses_malformed_delimited_text(spark):
    cases = {
        '\ufeff"a",b\n\n\r\nc': [["a", "b"], ["c"]],
        'a 12" pan,b\nc,d': [['a 12" pan', "b"], ["c", "d"]],
        "a\rb,c\r\n": [["a\rb", "c"]],
        'a,"never closed\nb': [["a", '"never closed'], ["b"]],
        " \n,": [[" "], [None, None]],
        "\ufeff": [],
    }
    assert parse_texts(spark, list(cases)) == list(cases.values())


def test_detects_lines_ending_inside_quotes(spark):
    cases = {'a,"b': True, '"a""': True, '12" pan,"b': True, '"a,""b",",': True}
    cases |= {
        "": False,
        '"a","b"': False,
        'a,12" pan': False,
        '"a,""",b': False,
        '"",""': False,
    }
    lines_df = spark.createDataFrame(list(cases), "string")
    assert_same_rows(
        lines_df.select("value", ends_inside_quotes(F.col("value"), ",")), cases.items()
    )


def test_long_fields_and_records_do_not_overflow_stack(spark):
    rows = [['"x\n' * 200_000, "y"], ['"'] * 100_000]
    assert parse_texts(spark, [to_delimited_text(rows)]) == [rows]


def test_preserves_row_order_across_chunks(spark):
    rows = [
        [f"O{row_no}", "K", row_no, "BOM5"]
        for row_no in range(1, 2 * CHUNK_RECORDS + 3)
    ]
    file = (
        "f/FBA Shipments.csv",
        NOON,
        to_delimited_text([list(SHIPMENTS.headers), *rows]),
    )
    inbox = Inbox(
        Inputs(
            spark,
            report_files=spark.createDataFrame([file], SCHEMAS["report_files"].ddl()),
        ),
        [SHIPMENTS],
    )
    assert_same_rows(
        inbox.records(SHIPMENTS).select("row_no", "qty"),
        [(row[2], row[2]) for row in rows],
    )


def test_decodes_all_cell_types(spark):
    shared_strings_xml = '<si><t xml:space="preserve"> a </t></si><si><r><t>b</t></r><r><t>c</t></r><rPh><t>hint</t></rPh></si><si/>'
    rows_xml = """
        <row r="1"><c r="B1" t="s"><v>0</v></c></row>
        <row r="3">
            <c r="B3" t="s"><v>1</v></c><c><v>516.0</v></c><c r="D3" t="s"><v>2</v></c><c r="E3" s="1"/>
            <c r="AB3" t="str"><f>A1&amp;"x"</f><v>x</v></c>
        </row>
        <row><c t="inlineStr"><is><t>one_x000D_two_x005F_x000D_</t></is></c><c><f>1/0</f></c></row>
    """
    cells_df = decode(
        spark, build_xlsx_package({"Empty": "", "R&D": rows_xml}, shared_strings_xml)
    )
    cells_df = cells_df.select(
        "path", "sheet_no", "row_no", "col_no", "sheet", "header", "cell_value"
    )
    expected = [
        (3, 2, " a ", "bc"),
        (3, 3, None, "516.0"),
        (3, 28, None, "x"),
        (4, 1, None, "one\rtwo_x000D_"),
    ]
    assert_same_rows(
        cells_df,
        [
            ("0", 2, row, column, "R&D", header, value)
            for row, column, header, value in expected
        ],
    )


def test_corrupt_workbook_returns_one_error_and_no_cells(spark):
    valid_row_xml = '<row r="2"><c r="A2"><v>1</v></c></row>'
    corrupt_workbooks = [
        b"",
        b"plain text",
        build_xlsx_package({}),
        build_xlsx_package({"Sound": valid_row_xml, "Unclosed": "<row>"}),
        build_xlsx_package(
            {
                "Sound": valid_row_xml,
                "No such string": '<row r="2"><c r="A2" t="s"><v>5</v></c></row>',
            }
        ),
        build_xlsx_package(
            {"No such column": '<row r="2"><c r="AAAAAAAAAAAA2"><v>1</v></c></row>'}
        ),
    ]
    rows = decode(spark, *corrupt_workbooks).collect()
    assert len(rows) == len(corrupt_workbooks) and all(row.error for row in rows)


@pytest.mark.parametrize(
    "packing", [zipfile.ZIP_DEFLATED, zipfile.ZIP_LZMA, zipfile.ZIP_BZIP2]
)
def test_corrupt_bytes_do_not_fail_job(spark, packing):
    original = zipfile.ZipFile(
        io.BytesIO(build_workbook({"Data": [["a", "b"], [1, "x"]]}))
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", packing) as archive:
        for name in original.namelist():
            archive.writestr(name, original.read(name))
    content = buffer.getvalue()
    bit_flips = [(pos, mask) for pos in range(len(content)) for mask in (1, 6, 255)]
    corrupt_workbooks = [
        content[:pos] + bytes([content[pos] ^ mask]) + content[pos + 1 :]
        for pos, mask in bit_flips
    ]
    assert decode(spark, *corrupt_workbooks).select("path").distinct().count() == len(
        corrupt_workbooks
    )


def test_lossless_csv_round_trips_strings_and_doubles(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "a,b",
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "\r",
        " a ",
        '\\"',
        "#x",
        "007",
        "null",
    ]
    texts += ["नी", "\N{BYTE ORDER MARK}", "\x00"]
    doubles = [5e-324, float("inf"), float("-inf"), 0.1 + 0.2, None]
    rows = [
        (text, doubles[index % len(doubles)], text) for index, text in enumerate(texts)
    ]
    schema = "first string, amount double, last string"
    write_lossless_csv(spark.createDataFrame(rows, schema), f"{tmp_path}/out")
    actual = read_lossless_csv(spark, f"{tmp_path}/out", schema).collect()
    assert sorted(repr(tuple(row)) for row in actual) == sorted(map(repr, rows))


def test_preserves_row_order_across_partitions(spark, tmp_path):
    path = tmp_path / "big [1].csv"
    rows = [[row_no, "x", f"O{row_no}", "K", "BOM5"] for row_no in range(1, 20_001)]
    path.write_text(
        "\ufeff"
        + to_delimited_text(
            [
                ["Shipped Quantity", "a.b", "Amazon Order Id", "Merchant SKU", "FC"],
                *rows,
            ]
        )
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 30_000}):
        records_df = scan_reports(spark, [str(path)], SHIPMENTS)
    assert_same_rows(
        records_df.select("row_no", "qty"), [(row[0], row[0]) for row in rows]
    )


def test_report_filters_do_not_reparse_records(spark, tmp_path, capsys):
    def count_split_exprs(df) -> int:
        df.explain()
        return capsys.readouterr().out.count("regexp_extract_all")

    rows = [["O1", "K", 1, "BOM5"], ["O2", "K", "many", "BOM5"], ["O3", "K", 1, "DEL4"]]
    (tmp_path / SHIPMENTS.file_pattern).write_text(
        to_delimited_text([list(SHIPMENTS.headers), *rows])
    )
    records_df = scan_matching_reports(spark, str(tmp_path), SHIPMENTS)
    filtered_df = records_df.filter("NOT rejected AND fc = 'BOM5' AND sku IS NOT NULL")
    assert 0 < count_split_exprs(filtered_df) == count_split_exprs(records_df)
    assert_same_rows(filtered_df.select("order_id"), [("O1",)])


def test_row_numbering_does_not_shuffle_report_lines(spark, tmp_path):
    path = tmp_path / SHIPMENTS.file_pattern
    rows = [
        [f"O{row_no}", "K" if row_no % 500 else "a\n\nb", row_no, "BOM5"]
        for row_no in range(1, 20_001)
    ]
    path.write_text(to_delimited_text([list(SHIPMENTS.headers), *rows]))
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 501}
    ), measured_work(spark) as metrics:
        records = (
            scan_reports(spark, [str(path)], SHIPMENTS)
            .select("row_no", *SHIPMENTS.columns)
            .collect()
        )
    assert_same_rows(records, [(row[2], *row) for row in rows])
    assert metrics["shuffled_bytes"] < path.stat().st_size / 20


@pytest.mark.parametrize(
    "odd_sku", ["a,b", "a\nb"], ids=["whole lines", "a line break"]
)
def test_materialized_report_lines_are_fully_scanned_once(spark, tmp_path, odd_sku):
    path = tmp_path / SHIPMENTS.file_pattern
    count = 150_000
    lines = [
        f'O{row_no},"{odd_sku if row_no == 70_000 else "K"}",{row_no},BOM5'
        for row_no in range(1, count + 1)
    ]
    path.write_text("\n".join([",".join(SHIPMENTS.headers), *lines]))
    with settings(spark, {"spark.sql.files.minPartitionNum": 1}), scanned_rows(
        spark
    ) as rows_read:
        records_df = scan_reports(spark, [str(path)], SHIPMENTS)
        assert_same_rows(
            records_df.filter("row_no = qty").groupBy("sku").count(),
            [("K", count - 1), (odd_sku, 1)],
        )
    assert count < rows_read["lines"] < 1.6 * count
    assert ("long-records" in rows_read) == ("\n" in odd_sku)


@pytest.mark.parametrize("block_bytes", [16, 10_000])
def test_row_numbering_handles_blank_duplicate_and_empty_records_at_any_block_size(
    spark, tmp_path, block_bytes
):
    files = {
        "a.csv": "\n" * 40
        + "Order Id,Ship To State\nO1,Goa\nO1,Goa\n\r\n,\n"
        + "\n" * 40,
        "b.csv": "Order Id,Ship To State",
        "c.csv": 'Ship To State,Order Id\n"",O2\nAssam',
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    config = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    with settings(
        spark,
        config
        | {"spark.sql.files.openCostInBytes": 0, "spark.sql.files.minPartitionNum": 1},
    ):
        records_df = scan_reports(spark, [str(tmp_path)], TAX_B2C)
    expected = [
        (1, "O1", "Goa"),
        (2, "O1", "Goa"),
        (3, None, None),
        (4, "O2", None),
        (5, None, "Assam"),
    ]
    assert_same_rows(records_df.select("row_no", *TAX_B2C.columns), expected)


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("line_breaks", [True, False])
@pytest.mark.parametrize("layout", [SHIPMENTS, ORDER_LINES], ids=["commas", "tabs"])
def test_dirty_report_scan_matches_reference_parser(
    spark, tmp_path, layout, line_breaks, seed
):
    content = build_folder_files(
        generate_edge_case_tables(seed), random.Random(seed), dirt=0.1
    )[layout.file_pattern]
    if not line_breaks:
        content = content.replace("two\nlines", "one line").replace(
            "cr\r\nlf", "no ending"
        )
    (tmp_path / layout.file_pattern).write_bytes(content.encode())
    records_df = scan_matching_reports(spark, str(tmp_path), layout).select(
        "row_no", *layout.columns, "rejected"
    )
    columns = ["seq", *layout.columns, "rejected"]
    assert_same_rows(
        records_df,
        [
            [record[column] for column in columns]
            for record in read_records(content, layout)
        ],
    )


def test_scan_matching_reports_selects_files_and_validates_headers(
    spark, tmp_path, caplog
):
    def read_states(**options) -> list[str]:
        records_df = scan_matching_reports(spark, str(tmp_path), TAX_B2C, **options)
        return [row.ship_state for row in records_df.sort("row_no").collect()]

    assert read_states() == [] and "has no GST_MTR_B2C*.csv" in caplog.text
    with pytest.raises(FileNotFoundError):
        scan_matching_reports(spark, str(tmp_path), SHIPMENTS)

    (tmp_path / "GST_MTR_B2C-9.csv").write_text("Order Id,Ship To State\nO1,Goa\n")
    (tmp_path / "GST_MTR_B2C-10.csv").write_text(
        'Order Id,Ship To State\nO1,"Assam,\nIndia"\n'
    )
    assert read_states() == ["Assam,\nIndia"]
    assert read_states(first_only=False) == ["Assam,\nIndia", "Goa"]

    (tmp_path / "GST_MTR_B2C-99.csv").write_text("Ship To State,Order Id\nGoa,O1\n")
    assert read_states(first_only=False) == ["Assam,\nIndia", "Goa", "Goa"]
    (tmp_path / "GST_MTR_B2C-1.csv").write_text("Order Id,State\nO1,Goa\n")
    with pytest.raises(SchemaError, match="Ship To State"):
        read_states()
    (tmp_path / "GST_MTR_B2C-0.csv").touch()
    with pytest.raises(SchemaError, match="B2C-0.csv lacks"):
        read_states()


def test_preserves_quoted_line_breaks_across_file_splits(spark, tmp_path):
    rng = random.Random(9)
    rows = [
        ["".join(rng.choices('a,"\r\n\n', k=rng.choice([1, 8, 900]))), "K", n, "F\r\n"]
        for n in range(1, 90)
    ]
    path = tmp_path / "a+b 100%.csv"
    path.write_bytes(to_delimited_text([list(SHIPMENTS.headers), *rows]).encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 400,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        records_df = scan_reports(spark, [str(path)], SHIPMENTS)
    assert_same_rows(
        records_df.select("row_no", *SHIPMENTS.columns),
        [(row[2], *row) for row in rows],
    )


@pytest.mark.parametrize("layout", [SHIPMENTS, ORDER_LINES], ids=["commas", "tabs"])
@pytest.mark.parametrize(
    "later_title, complaint", [("pot", "never closes"), ('"a pot"', "in record 10")]
)
def test_unmatched_quote_raises_instead_of_merging_rows(
    spark, tmp_path, layout, later_title, complaint
):
    titles = {0: "Title", 10: '"12 inch pan', 500: later_title}
    rows = [[titles.get(row_no, "pan"), *layout.headers] for row_no in range(1_001)]
    (tmp_path / layout.file_pattern).write_text(
        "\n".join(map(layout.separator.join, rows))
    )
    with pytest.raises(
        MalformedQuotingError, match=f"{layout.file_pattern} .*{complaint}"
    ):
        scan_matching_reports(spark, str(tmp_path), layout)


def reference_parse_issues(text: str, separator: str) -> list[tuple]:
    """Return a file's quoting and field-count issues using a character-by-character reference parser."""
    text = text.removeprefix("\ufeff")
    pos = 0
    records = []
    while pos < len(text):
        start, num_fields, state, text_after_quote = pos, 1, "start", False
        while pos < len(text) and (
            state == "quoted" or not text.startswith(("\n", "\r\n"), pos)
        ):
            if state == "quoted":
                state = "closed" if text[pos] == '"' else state
            elif text[pos] == separator:
                num_fields, state = num_fields + 1, "start"
            elif text[pos] == '"' and state != "plain":
                state = "quoted"
            else:
                text_after_quote = text_after_quote or state == "closed"
                state = "plain"
            pos += 1
        if pos > start:
            records.append(
                (
                    1 + text.count("\n", 0, start),
                    None if state == "quoted" else num_fields,
                    text_after_quote,
                )
            )
        pos += 1 + text.startswith("\r", pos)
    issue_rows = []
    for row_no, (line_no, num_fields, text_after_quote) in enumerate(records):
        num_headers = records[0][1]
        issues = {"unclosed_quote": True}
        if num_fields:
            issues = {
                "text_after_quote": text_after_quote,
                "short_record": num_fields < num_headers,
                "long_record": num_fields > num_headers,
            }
        issue_rows += [
            (row_no, issue, line_no, num_fields, num_headers)
            for issue in issues
            if issues[issue]
        ]
    return issue_rows


def test_malformed_records_match_reference_parser(spark):
    rng = random.Random(4)
    tokens = ["a", "a", ",", ",", "\t", '"', '""', "\n", "\n", "\r\n", "\r", "\ufeff"]
    separators = {"csv": ",", "txt": "\t", "CSV": None}
    files = [
        (f"{n}.{ext}", "".join(rng.choices(tokens, k=n % 30)))
        for n in range(900)
        for ext in separators
    ]
    expected = [
        (path, *issue)
        for path, text in files
        if (separator := separators[path[-3:]])
        for issue in reference_parse_issues(text, separator)
    ]
    assert_same_rows(
        find_malformed_records(
            spark.createDataFrame(files, "path string, content string")
        ),
        expected,
    )


def test_decoder_prunes_unrequested_sheets_and_columns(spark):
    content = build_workbook(
        {
            "Data": [["a", "b", "c", "a"], [1, 2, 3, 4], [5]],
            "Other": [["a", "c"], [6, 7]],
        }
    )
    files_df = spark.createDataFrame(
        [("book", NOON, content)], SCHEMAS["workbooks"].ddl()
    )
    df = read_sheet_rows(
        files_df, lambda path, sheet_no, sheet: ["c", "a"] if sheet == "Data" else []
    )
    expected = [
        (1, 1, ["a", "b", "c", "a"]),
        (1, 2, ["3", "1"]),
        (1, 3, [None, "5"]),
        (2, 1, ["a", "c"]),
    ]
    assert_same_rows(df.select("sheet_no", "row_no", "cells"), expected)


def test_write_workbooks_preserves_text_and_enforces_row_limit(
    spark, tmp_path, monkeypatch
):
    texts = [
        " a ",
        "007",
        "=1+1",
        "<&>",
        "a\r\nb\t",
        "\x00\uffff",
        "_x0041_",
        "\U0001f600",
    ]
    rows = [
        ("a b/é.xlsx", 2, index, text, 0.1 + 0.2)
        for index, text in enumerate([*texts, None])
    ]
    rows = spark.createDataFrame(
        rows, "file string, sheet_no int, place int, text string, amount double"
    )
    sheets = {
        "Empty & bare": {"Text": "text"},
        "Data": {"Text": "text", "Amount": "amount"},
    }
    spreadsheets.write_workbooks(
        rows, rows.select("file").distinct(), f"{tmp_path}/o ut", sheets, ["place"]
    )
    cells = (
        decode(spark, (tmp_path / "o ut/a b/é.xlsx").read_bytes())
        .sort("col_no", "row_no")
        .collect()
    )
    assert [cell.cell_value for cell in cells] == texts + ["0.30000000000000004"] * 9
    monkeypatch.setattr(spreadsheets, "SHEET_ROWS", 9)
    with pytest.raises(Exception, match="more than 9 rows"):
        spreadsheets.write_workbooks(
            rows, rows.select("file").distinct(), f"{tmp_path}/full", sheets, ["place"]
        )
