"""Load stock counts from workbooks into the regional stock tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.relational import union_all
from lotledger.operators.running import with_row_number
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.sources.inbox import Inbox, rejected_rows
from lotledger.sources.layouts import sheet_region, build_stock_layout
from lotledger.sources.tables import Inputs
from lotledger.storage.scratch import materialize
from lotledger.storage.store import Store


def extract_stock_counts(
    files: Inputs, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the valid rows of all usable stock workbooks, with their ``region`` and source location."""
    layout = build_stock_layout(rules)
    return (
        Inbox(files, [layout])
        .accepted(layout)
        .withColumn("region", sheet_region(rules))
    )


def load_stock(
    files: Inputs,
    store: Store,
    tables_by_region: Mapping[str, str],
    rules: BillingRules = DEFAULT_RULES,
) -> None:
    """Overwrite each region's table, and publish ``refused_workbooks`` and a ``quarantine`` table of rejected rows.

    ``folder`` and ``row_no`` preserve the lot order.
    """
    layout = build_stock_layout(rules)
    inbox = Inbox(files, [layout]).stored()
    lots = inbox.accepted(layout)
    lots_by_table = {
        table: lots.filter(sheet_region(rules) == region).select(
            "folder", "row_no", *layout.columns
        )
        for region, table in tables_by_region.items()
    }
    with store.publish() as version:
        version.write_all(
            **lots_by_table,
            refused_workbooks=inbox.refused,
            quarantine=rejected_rows(inbox.records(layout)),
        )


def read_loaded_stock(store: Store, tables_by_region: Mapping[str, str]) -> DataFrame:
    """Union the regional stock tables, restoring the ``region`` column."""
    version = store.latest()
    return union_all(
        version.read(table).withColumn("region", F.lit(region))
        for region, table in tables_by_region.items()
    )


def to_stock_table(lots: DataFrame) -> DataFrame:
    """Convert loaded lots to a billing input, assigning ``seq`` in order of region, folder and sheet row."""
    numbered = with_row_number(lots, [], ["region", "folder", "row_no"], "seq")
    return materialize(numbered.drop("folder", "row_no"), "stock")
