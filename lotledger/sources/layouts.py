"""File name patterns and required headers for the files in a data folder."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.numbers import to_decimal_number, to_whole_number
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.sources.tables import SCHEMAS

_NUMBER_PARSERS = {"bigint": to_whole_number, "double": to_decimal_number}


@dataclass(frozen=True)
class Layout:
    """The file layout of one input table.

    Attributes:
        table: name of the input table that the file contains.
        file_pattern: case-sensitive file name pattern, in which ``*`` matches any text.
        headers: mapping from required header to column name. Other columns are ignored.
        separator: field delimiter of a text file; None for a workbook.
        sheets: required workbook sheets; if empty, the first sheet is read.
        optional: whether billing can run without the file.
    """

    table: str
    file_pattern: str
    headers: Mapping[str, str]
    separator: str | None = None
    sheets: tuple[str, ...] = ()
    optional: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.headers.values())

    @property
    def name_regex(self) -> str:
        return "(?s:" + ".*".join(map(re.escape, self.file_pattern.split("*"))) + ")"

    def matches(self, file_name: Column) -> Column:
        if "*" not in self.file_pattern:
            return file_name == self.file_pattern
        return file_name.rlike(rf"\A{self.name_regex}\z")

    def parse_numbers(self, df: DataFrame) -> DataFrame:
        """Parse this layout's numeric columns from strings to their declared types.

        A malformed non-null value becomes null and flags its row as ``rejected``. Rejected rows keep
        their original numeric strings in the ``raw_numbers`` map.
        """
        column_types = SCHEMAS[self.table].required
        parsed_cols = {
            name: _NUMBER_PARSERS[column_types[name]](F.col(name))
            for name in self.columns
            if column_types[name] != "string"
        }
        is_rejected = F.lit(False)
        for name, parsed_col in parsed_cols.items():
            is_rejected |= F.col(name).isNotNull() & parsed_col.isNull()
        raw_numbers = F.create_map(
            *[expr for name in parsed_cols for expr in (F.lit(name), F.col(name))]
        )
        return df.withColumns(
            {
                **parsed_cols,
                "rejected": is_rejected,
                "raw_numbers": F.when(
                    is_rejected, raw_numbers.cast("map<string,string>")
                ),
            }
        )


# File names, sheet names and headers match the marketplace reports and the seller's spreadsheets verbatim.
SHIPMENTS = Layout(
    "shipments",
    "FBA Shipments.csv",
    {
        "Amazon Order Id": "order_id",
        "Merchant SKU": "sku",
        "Shipped Quantity": "qty",
        "FC": "fc",
    },
    separator=",",
)
ORDER_LINES = Layout(
    "order_lines",
    "All Orders.txt",
    {
        "amazon-order-id": "order_id",
        "sku": "sku",
        "item-status": "status",
        "item-price": "item_price",
        "shipping-price": "ship_price",
        "gift-wrap-price": "wrap_price",
        "item-promotion-discount": "item_promo",
        "ship-promotion-discount": "ship_promo",
    },
    separator="\t",
)
TAX_B2C = Layout(
    "tax_b2c",
    "GST_MTR_B2C*.csv",
    {"Order Id": "order_id", "Ship To State": "ship_state"},
    separator=",",
    optional=True,
)
TAX_B2B = Layout(
    "tax_b2b",
    "GST_MTR_B2B*.csv",
    {"Order Id": "order_id", "Bill To State": "bill_state"},
    separator=",",
    optional=True,
)
BILLED = Layout(
    "billed",
    "FBA Sale & Inventory Report.xlsx",
    {
        "Amazon Order Id": "order_id",
        "SKU": "sku",
        "Shipped Quantity": "qty",
        "FC": "fc",
    },
    sheets=("Amz fulfilled shipments",),
)
PRODUCTS = Layout(
    "products",
    "Viability Sheet.xlsx",
    {"SKU": "sku", "MOQ": "moq", "Modi SKU": "stock_sku"},
)
_STOCK_LAYOUT = Layout(
    "stock",
    "SQL Data.xlsx",
    {"MODI_ SKU": "stock_sku", "Scancode": "scancode", "MRP": "mrp", "Stock": "stock"},
)


def build_stock_layout(rules: BillingRules = DEFAULT_RULES) -> Layout:
    """Build the stock workbook layout, with one sheet per region."""
    return replace(
        _STOCK_LAYOUT, sheets=tuple(region.stock_sheet for region in rules.regions)
    )


def sheet_region(rules: BillingRules = DEFAULT_RULES) -> Column:
    """Map a stock row's ``sheet`` to its region."""
    region_by_sheet = F.map_from_arrays(
        F.lit(list(build_stock_layout(rules).sheets)), F.lit(rules.region_names)
    )
    return F.try_element_at(region_by_sheet, "sheet")


def get_all_layouts(rules: BillingRules = DEFAULT_RULES) -> list[Layout]:
    return [
        SHIPMENTS,
        ORDER_LINES,
        TAX_B2C,
        TAX_B2B,
        BILLED,
        PRODUCTS,
        build_stock_layout(rules),
    ]
