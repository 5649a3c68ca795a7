"""Test the raw-file jobs against a pure Python reference that reads the same files sequentially."""

from collections import defaultdict
from fnmatch import fnmatchcase
from itertools import groupby

import duckdb
import pytest
from lotledger.queries import stock, streams
from lotledger.storage.store import Store
from tests.awkward import generate_edge_case_tables
from tests.raw_files import LAYOUTS, generate_edge_case_inbox, read_records
from tests.support import assert_same_rows, read_rows, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "awkward":
        return write_tables(
            tmp_path_factory.mktemp("inbox"),
            **generate_edge_case_inbox(seed=3),
            **generate_edge_case_tables(seed=3),
        )
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def folders(data_dir) -> dict[str, dict[str, dict]]:
    """Return the first matching file for each folder and input table, with its parsed ``records``."""
    files_by_folder = defaultdict(dict)
    all_files = read_rows(data_dir, "report_files") + read_rows(data_dir, "workbooks")
    for file in sorted(all_files, key=lambda file: file["path"]):
        folder, _, name = file["path"].rpartition("/")
        files_by_table = files_by_folder[folder]
        for table, layout in LAYOUTS.items():
            if fnmatchcase(name, layout.file_pattern) and table not in files_by_table:
                files_by_table[table] = file | {
                    "name": name,
                    "records": read_records(file["content"], layout),
                }
    return files_by_folder


def records(folders: dict, table: str) -> list[dict]:
    table_files = {
        folder: files[table] for folder, files in folders.items() if table in files
    }
    return [
        file | record | {"folder": folder}
        for folder, file in table_files.items()
        for record in file["records"] or []
    ]


def accepted(folders: dict, table: str) -> list[dict]:
    return [record for record in records(folders, table) if not record["rejected"]]


def select_columns(rows: list[dict], *columns: str) -> list[tuple]:
    return [tuple(row[column] for column in columns) for row in rows]


def get_table_statuses(files: dict) -> dict[str, str]:
    statuses = {
        table: "invalid" if file["records"] is None else "ok"
        for table, file in files.items()
    }
    return {table: statuses.get(table, "missing") for table in LAYOUTS}


def is_ready(files: dict) -> bool:
    allowed = {("tax_b2c", "missing"), ("tax_b2b", "missing")}
    return all(
        status == "ok" or (table, status) in allowed
        for table, status in get_table_statuses(files).items()
    )


def product_entries(folders: dict) -> list[dict]:
    """Return the first accepted row per SKU in each sheet, ordered by modification time, oldest first."""
    rows = sorted(accepted(folders, "products"), key=lambda row: -row["seq"])
    entries = {
        (row["modified_at"], row["path"], row["sku"]): row for row in rows if row["sku"]
    }
    return [entries[key] for key in sorted(entries)]


def test_stock_count_variances_match_reference(spark, data_dir, folders):
    def get_stock_by_lot(rows: list[dict]) -> dict[tuple, int]:
        return {
            (row["region"], row["stock_sku"], row["scancode"]): row["stock"]
            for row in rows
        }

    counts = accepted(folders, "stock")
    counts = [
        row
        for row in counts
        if None not in (row["stock_sku"], row["scancode"], row["stock"])
    ]
    counts = get_stock_by_lot(
        sorted(counts, key=lambda row: (row["modified_at"], row["path"], -row["seq"]))
    )
    book_stock = get_stock_by_lot(
        sorted(read_rows(data_dir, "stock"), key=lambda row: -row["seq"])
    )
    expected = []
    for lot, counted_qty in counts.items():
        book_qty = book_stock.get(lot)
        if book_qty is None:
            expected.append(
                (
                    *lot,
                    None,
                    counted_qty,
                    counted_qty,
                    "no_book_value" if lot in book_stock else "new_lot",
                )
            )
        elif book_qty != counted_qty:
            expected.append(
                (
                    *lot,
                    book_qty,
                    counted_qty,
                    counted_qty - book_qty,
                    "over" if counted_qty > book_qty else "under",
                )
            )
    assert_same_rows(stock.stock_count_variances(spark, data_dir), expected)


def test_ingestion_log_matches_reference(spark, data_dir, folders):
    expected = []
    for file in (
        files["shipments"] for files in folders.values() if "shipments" in files
    ):
        rows = file["records"] or []
        loaded = [row["qty"] or 0 for row in rows if not row["rejected"]]
        expected.append(
            (
                file["path"],
                file["records"] is not None,
                len(loaded),
                len(rows) - len(loaded),
                sum(loaded),
            )
        )
    assert_same_rows(streams.stream_report_ingest(spark, data_dir), expected)
