"""Write and read each data folder's report as an Excel workbook with one sheet per section."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.plans.report import (
    DEMAND_COLUMNS,
    DEMAND_SECTION,
    LINE_TYPES,
    get_report_sort_order,
    get_section_names,
)
from lotledger.rules import BillingRules
from lotledger.sources.directory import read_files
from lotledger.sources.workbooks import read_sheet_rows
from lotledger.storage.files import write_text
from lotledger.storage.spreadsheets import write_workbooks
from lotledger.storage.store import Version

# The file name, sheet names and headers that accounting expects. Unlisted sheets default to the section name.
FILE_NAME = "Output.xlsx"
SHEET_NAMES = {
    "DEMAND": "Today's FBA Shipments",
    "MAHARASHTRA": "Maharashtra",
    "ERRORS": "Errors",
}
HEADERS = {
    "Amazon Order Id": "order_id",
    "Merchant SKU": "sku",
    "Shipped Quantity": "qty",
    "FC": "fc",
    "MOQ": "moq",
    "Modi SKU": "stock_sku",
    "Ship To State": "ship_state",
    "NetAmt": "net_amt",
    "code1": "account_name",
    "code2": "account_code",
    "Scancode": "scancode",
    "MRP": "mrp",
    "Allocated Qty": "allocated",
    "MRP*Quantity": "gross",
    "Discount": "discount",
}


def write_report_workbooks(
    version: Version, folders: DataFrame, rules: BillingRules
) -> None:
    """Write the version's ``report`` as ``workbooks/folder=NAME/Output.xlsx``, with each folder's NAME URL-encoded."""
    relative_path = F.concat(
        F.lit("folder="), F.url_encode("folder"), F.lit(f"/{FILE_NAME}")
    )
    sheet_no = F.array_position(F.lit(get_section_names(rules)), F.col("section")).cast(
        "int"
    )
    rows = version.read("report").withColumns(
        {"file": relative_path, "sheet_no": sheet_no}
    )
    output_dir = version.path("workbooks")
    write_workbooks(
        rows,
        folders.select(relative_path.alias("file")),
        output_dir,
        _get_sheet_columns(rules),
        get_report_sort_order(rules),
    )
    write_text(rows.sparkSession, f"{output_dir}/_SUCCESS", "")


def read_report_workbooks(version: Version, rules: BillingRules) -> DataFrame:
    """Read the data rows of a version's workbooks, each with its ``folder``, ``sheet_no``, ``row_no`` and ``sheet``."""
    sheet_columns = _get_sheet_columns(rules)
    workbooks = read_files(version.store.spark, version.path("workbooks"))
    rows = read_sheet_rows(
        workbooks, lambda path, sheet_no, sheet: list(sheet_columns[sheet])
    )
    folder = F.url_decode(
        F.regexp_extract("path", r"/folder=([^/]*)/[^/]*\z", 1)
    ).alias("folder")
    typed_columns = [
        F.get("cells", index).cast(LINE_TYPES[name]).alias(name)
        for index, name in enumerate(HEADERS.values())
    ]
    read_error = F.raise_error(F.concat_ws(": ", "path", "error"))
    is_data_row = F.when(F.isnull("error"), F.col("row_no") > 1).otherwise(read_error)
    return rows.filter(is_data_row).select(
        folder, "sheet_no", "row_no", "sheet", *typed_columns
    )


def _get_sheet_columns(rules: BillingRules) -> dict[str, dict[str, str]]:
    demand_headers = {
        header: column for header, column in HEADERS.items() if column in DEMAND_COLUMNS
    }
    return {
        SHEET_NAMES.get(section, section): (
            demand_headers if section == DEMAND_SECTION else HEADERS
        )
        for section in get_section_names(rules)
    }
