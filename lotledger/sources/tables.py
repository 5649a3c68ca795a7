"""Input table schemas and readers for a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from lotledger.concurrency import run_concurrently


class SchemaError(ValueError):
    """Raised when an input table is missing a required column."""


@dataclass(frozen=True)
class Schema:
    """Column types by name. Billing needs the ``required`` columns; only other jobs use the ``extra`` ones."""

    required: dict[str, str]
    extra: dict[str, str] = field(default_factory=dict)

    def ddl(self, available_columns: list[str] | None = None) -> str:
        columns = self.required | {
            name: dtype
            for name, dtype in self.extra.items()
            if not available_columns or name in available_columns
        }
        return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


_PARCEL_TYPES = {"order_id": "string", "sku": "string", "qty": "bigint", "fc": "string"}
_TAX_DETAIL_TYPES = {
    "postal_code": "string",
    "txn_type": "string",
    "invoice_amt": "double",
    "invoiced_on": "date",
}

SCHEMAS = {
    "shipments": Schema(
        {"seq": "bigint", **_PARCEL_TYPES},
        {
            "shipment_id": "bigint",
            "shipped_at": "timestamp_ntz",
            "reported_at": "timestamp_ntz",
        },
    ),
    "billed": Schema(_PARCEL_TYPES),
    "products": Schema(
        {"seq": "bigint", "sku": "string", "moq": "bigint", "stock_sku": "string"},
        {"title": "string", "category": "string"},
    ),
    "order_lines": Schema(
        {
            "seq": "bigint",
            "order_id": "string",
            "sku": "string",
            "status": "string",
            "item_price": "string",
            "ship_price": "string",
            "wrap_price": "string",
            "item_promo": "string",
            "ship_promo": "string",
        },
        {
            "qty": "bigint",
            "purchased_at": "timestamp_ntz",
            "updated_at": "timestamp_ntz",
        },
    ),
    "tax_b2c": Schema(
        {"seq": "bigint", "order_id": "string", "ship_state": "string"},
        _TAX_DETAIL_TYPES,
    ),
    "tax_b2b": Schema(
        {"seq": "bigint", "order_id": "string", "bill_state": "string"},
        _TAX_DETAIL_TYPES,
    ),
    "tax_items": Schema(
        {
            "seq": "bigint",
            "report": "string",
            "order_id": "string",
            "sku": "string",
            "txn_type": "string",
            "qty": "bigint",
            "invoiced_on": "date",
        }
    ),
    "stock": Schema(
        {
            "seq": "bigint",
            "region": "string",
            "stock_sku": "string",
            "scancode": "string",
            "mrp": "double",
            "stock": "bigint",
        }
    ),
    "report_files": Schema(
        {"path": "string", "modified_at": "timestamp_ntz", "content": "string"}
    ),
    "workbooks": Schema(
        {"path": "string", "modified_at": "timestamp_ntz", "content": "binary"}
    ),
}
BILLING_TABLES = (
    "shipments",
    "billed",
    "products",
    "order_lines",
    "tax_b2c",
    "tax_b2b",
    "stock",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Required columns are validated first: Spark would fill a missing one with nulls, causing incorrect billing.
    """
    path = table_path(data_dir, name)
    schema = SCHEMAS[name]
    available_columns = spark.read.parquet(path).columns
    missing_columns = [
        column for column in schema.required if column not in available_columns
    ]
    if missing_columns:
        raise SchemaError(f"{path} lacks the columns {missing_columns}")
    return spark.read.schema(schema.ddl(available_columns)).parquet(path)


def _table_property(name: str) -> cached_property[DataFrame]:
    return cached_property(lambda inputs: inputs.table(name))


class Inputs:
    """A job's input tables, either passed by name as DataFrames or loaded lazily from ``data_dir``."""

    shipments = _table_property("shipments")
    billed = _table_property("billed")
    products = _table_property("products")
    order_lines = _table_property("order_lines")
    tax_b2c = _table_property("tax_b2c")
    tax_b2b = _table_property("tax_b2b")
    tax_items = _table_property("tax_items")
    stock = _table_property("stock")

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **tables: DataFrame
    ) -> None:
        self.spark = spark
        self._data_dir = data_dir
        self._tables = tables

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._data_dir is None:
                raise LookupError(f"no {name} table was given")
            self._tables[name] = read_table(self.spark, self._data_dir, name)
        return self._tables[name]

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Load several tables concurrently and return them keyed by name."""
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, *[partial(self.table, name) for name in names]
                ),
            )
        )

    def replacing(self, **overrides: DataFrame) -> Inputs:
        return Inputs(self.spark, self._data_dir, **(self._tables | overrides))
