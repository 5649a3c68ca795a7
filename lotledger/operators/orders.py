"""Extract item prices and the latest order line versions from the order report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.money import net_amount
from lotledger.operators.relational import keep_last
from lotledger.operators.shipments import ITEM_KEY, has_item_key
from lotledger.rules import DEFAULT_RULES, BillingRules

# Sorts an item's versions from oldest to newest. A null timestamp sorts first.
VERSION_ORDER = ("updated_at", "seq")


def filter_sku_marker(
    order_lines: DataFrame, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the order lines whose SKU marks them as fulfilled by the marketplace."""
    return order_lines.filter(F.col("sku").contains(rules.sku_marker))


def filter_status(
    order_lines: DataFrame, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the order lines with a shipped status."""
    return order_lines.filter(F.col("status").isin(*rules.shipped_statuses))


def priced_lines(
    order_lines: DataFrame, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the order lines eligible for pricing shipments, with their ``net_amt``. Duplicates are preserved."""
    return filter_status(filter_sku_marker(order_lines, rules), rules).withColumn(
        "net_amt", net_amount()
    )


def item_prices(
    order_lines: DataFrame,
    rules: BillingRules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return one row per item with its first priced line's ``net_amt`` and its priced line count as ``price_rows``."""
    return (
        priced_lines(order_lines.filter(has_item_key()), rules)
        .groupBy(*ITEM_KEY, *scope)
        .agg(
            F.min_by("net_amt", "seq").alias("net_amt"),
            F.count("*").alias("price_rows"),
        )
    )


def latest_versions(order_lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the item key and ``columns`` from the latest version of each item."""
    versions = order_lines.filter(has_item_key()).select(
        *ITEM_KEY, *VERSION_ORDER, *columns
    )
    return keep_last(versions, ITEM_KEY, VERSION_ORDER).drop(*VERSION_ORDER)
