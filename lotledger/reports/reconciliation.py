"""Reconcile the marketplace reports with each other and with the billing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.labels import first_matching_label
from lotledger.functions.numbers import finite_or_null, sum_where
from lotledger.functions.routing import NO_REGION, route_by_prefix
from lotledger.functions.text import normalize_text, normalize_state, composite_key
from lotledger.operators.accounts import (
    BUSINESS,
    CONSUMER,
    first_state,
    union_tax_reports,
)
from lotledger.operators.orders import latest_versions, item_prices
from lotledger.operators.relational import lookup_join
from lotledger.operators.shipments import (
    ITEM_KEY,
    PARCEL_KEY,
    deduplicate_shipments,
    has_item_key,
)
from lotledger.rules import DEFAULT_RULES, BillingRules


def find_key_collisions(unbilled: DataFrame, billed: DataFrame) -> DataFrame:
    """Find unbilled shipments whose concatenated key matches a billed row, with the match count in ``billed_rows``."""
    match_key = composite_key(*PARCEL_KEY).alias("match_key")
    billed_counts = billed.groupBy(match_key).agg(F.count("*").alias("billed_rows"))
    return lookup_join(
        unbilled.select("seq", *PARCEL_KEY, match_key),
        billed_counts,
        ["match_key"],
        "inner",
    )


def find_near_duplicates(unbilled: DataFrame, billed: DataFrame) -> DataFrame:
    """Find unbilled shipments whose item is in the billing history, ignoring case and surrounding spaces.

    The history is pre-aggregated per item, per item and quantity, and per item and warehouse. This avoids
    join fan-out: a shipment matches at most one row of each lookup, however often its item was billed.
    """
    normalized_keys = {
        "near_order_id": normalize_text("order_id"),
        "near_sku": normalize_text("sku"),
    }
    history = billed.filter(has_item_key()).withColumns(normalized_keys)
    billed_counts = history.groupBy(*normalized_keys).agg(
        F.count("*").alias("near_rows")
    )
    matches = lookup_join(
        unbilled.filter(has_item_key())
        .select("seq", *PARCEL_KEY)
        .withColumns(normalized_keys),
        billed_counts,
        list(normalized_keys),
        "inner",
    )
    for name in ("qty", "fc"):
        billed_values = (
            history.select(*normalized_keys, name)
            .distinct()
            .withColumn(f"same_{name}", F.lit(True))
        )
        matches = lookup_join(matches, billed_values, [*normalized_keys, name])
    return matches.fillna(False, ["same_qty", "same_fc"]).drop(*normalized_keys)


def find_cross_region_items(
    unbilled: DataFrame, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Find items shipped from multiple regions, with one row per region and a flag for where stock is allocated."""
    region = route_by_prefix(F.col("fc"), rules, otherwise=NO_REGION).alias("region")
    item_regions = (
        unbilled.filter(has_item_key() & F.col("fc").isNotNull())
        .groupBy(*ITEM_KEY, region)
        .agg(
            F.count("*").alias("line_count"),
            sum_where("qty").alias("packs"),
            F.min("seq").alias("seq"),
        )
    )
    # After aggregation, each item's window partition has at most one row per configured region.
    item_window = Window.partitionBy(*ITEM_KEY)
    is_first = F.col("seq") == F.min("seq").over(item_window)
    flagged_items = item_regions.withColumns(
        {"drawn_here": is_first, "regions": F.count("*").over(item_window)}
    )
    return flagged_items.filter(F.col("regions") > 1).drop("seq", "regions")


def reconcile_orders_with_shipments(
    order_lines: DataFrame, shipments: DataFrame, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each item's latest order line with the packs shipped, and label the result in ``finding``."""
    ordered_items = latest_versions(order_lines, ["status", "qty"]).withColumn(
        "is_ordered", F.lit(True)
    )
    deduplicated = deduplicate_shipments(
        shipments.select("seq", "shipment_id", *ITEM_KEY, "qty")
    ).filter(has_item_key())
    shipped_items = deduplicated.groupBy(*ITEM_KEY).agg(
        sum_where("qty").alias("shipped")
    )
    has_shipped_status = F.coalesce(
        F.col("status").isin(*rules.shipped_statuses), F.lit(False)
    )
    finding_conditions = {
        "no_order_line": F.col("is_ordered").isNull(),
        "not_shipped": F.col("shipped").isNull() & has_shipped_status,
        "not_due": F.col("shipped").isNull(),
        "status_conflict": ~has_shipped_status,
        "qty_differs": ~F.col("qty").eqNullSafe(F.col("shipped")),
    }
    return ordered_items.join(shipped_items, list(ITEM_KEY), "full").select(
        *ITEM_KEY,
        "status",
        F.col("qty").alias("ordered"),
        "shipped",
        first_matching_label(finding_conditions, "ok").alias("finding"),
    )


def reconcile_orders_with_tax(
    order_lines: DataFrame,
    tax_b2c: DataFrame,
    tax_b2b: DataFrame,
    rules: BillingRules = DEFAULT_RULES,
    tolerance: float = 0.005,
) -> DataFrame:
    """Compare each order's net amount with its tax report's invoiced amount, and label the result in ``finding``."""
    order_totals = (
        item_prices(order_lines, rules)
        .groupBy("order_id")
        .agg(F.sum("net_amt").alias("order_amt"))
    )
    amount = F.coalesce(finite_or_null(F.col("invoice_amt")), F.lit(0.0))
    report_sums = [
        F.sum(F.when(F.col("kind") == report_type, amount))
        for report_type in (CONSUMER, BUSINESS)
    ]
    invoiced_totals = (
        union_tax_reports(tax_b2c, tax_b2b)
        .filter(F.col("txn_type") == "Shipment")
        .groupBy("order_id")
        .agg(F.coalesce(*report_sums).alias("tax_amt"))
    )
    finding_conditions = {
        "no_tax_rows": F.col("tax_amt").isNull(),
        "no_order_lines": F.col("order_amt").isNull(),
        "differs": F.abs(F.col("order_amt") - F.col("tax_amt")) > tolerance,
    }
    return order_totals.join(invoiced_totals, "order_id", "full").withColumn(
        "finding", first_matching_label(finding_conditions, "ok")
    )


def find_state_conflicts(tax_b2c: DataFrame, tax_b2b: DataFrame) -> DataFrame:
    """Find orders whose tax rows have conflicting states, along with the state used for billing."""
    orders = (
        union_tax_reports(tax_b2c, tax_b2b)
        .groupBy("order_id")
        .agg(
            F.sort_array(F.collect_set(normalize_state("state"))).alias("states"),
            F.coalesce(first_state(CONSUMER), first_state(BUSINESS)).alias(
                "used_state"
            ),
            (F.min("kind") != F.max("kind")).alias("in_both_reports"),
        )
    )
    return orders.filter(F.size("states") > 1)


def find_misspelled_states(
    booked_lines: DataFrame, rules: BillingRules = DEFAULT_RULES, max_distance: int = 2
) -> DataFrame:
    """Find misspellings of a region's name in ``ship_state`` that routed its shipments to the default account."""
    state = normalize_text("ship_state")
    region = F.col("region")
    is_close_in_length = F.abs(F.length(state) - F.length(region)) <= max_distance
    return (
        booked_lines.filter(
            (F.col("account_code") == rules.default_account.code) & is_close_in_length
        )
        .withColumn("distance", F.levenshtein(state, region))
        .filter(F.col("distance") <= max_distance)
        .groupBy("region", "ship_state", "distance")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
