"""Outcome reports for the shipments and demand in a billing run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.labels import first_matching_label
from lotledger.functions.money import pack_to_units
from lotledger.functions.numbers import sum_where
from lotledger.operators.demand import has_join_fanout, unserved_demand
from lotledger.operators.pricing import unit_outcomes
from lotledger.operators.relational import lookup_join, top_k, union_all
from lotledger.operators.shipments import (
    ITEM_KEY,
    has_item_key,
    is_excluded,
    mark_already_billed,
)
from lotledger.plans.billing import Billing
from lotledger.storage.scratch import materialize


def find_inflated_demand(demand: DataFrame) -> DataFrame:
    """Find demand inflated by join fan-out on products or order lines, with the quantity a single match would give.

    Quantities that overflow a 64-bit integer are null.
    """
    single_match_qty = F.coalesce(
        pack_to_units(F.col("packs"), F.col("moq")), F.lit(0)
    ).try_cast("bigint")
    return demand.filter(has_join_fanout()).select(
        *ITEM_KEY,
        "product_rows",
        "price_rows",
        "qty",
        single_match_qty.alias("single_qty"),
        F.try_subtract("qty", single_match_qty).alias("excess_qty"),
    )


def shipment_fates(run: Billing) -> DataFrame:
    """Count lines and packs per warehouse and billing outcome (``fate``). Every shipment is counted exactly once."""
    outcome = first_matching_label(
        {"billable": F.bool_and("billable"), "partly_billable": F.bool_or("billable")},
        "rejected",
    )
    item_outcomes = run.lines.groupBy(*ITEM_KEY, *run.scope).agg(
        outcome.alias("outcome")
    )
    shipments = mark_already_billed(
        run.inputs.shipments, run.inputs.billed, run.rules, run.scope
    )
    drop_reason = first_matching_label(
        {
            "excluded": is_excluded(run.rules),
            "already_billed": F.col("in_history"),
            "no_key": ~has_item_key(),
        }
    )
    return (
        lookup_join(shipments, item_outcomes, [*ITEM_KEY, *run.scope])
        .groupBy(
            *run.scope,
            "fc",
            F.coalesce(drop_reason, "outcome", F.lit("unreported")).alias("fate"),
        )
        .agg(F.count("*").alias("line_count"), sum_where("qty").alias("packs"))
    )


def find_error_hotspots(errors: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` listings by error line count per region and reason, with their share of the group total."""
    group_keys = ["region", "reason"]
    error_counts = (
        errors.withColumn("reason", F.explode("reasons"))
        .groupBy(*group_keys, "sku")
        .agg(F.count("*").alias("line_count"), F.sum(F.abs("allocated")).alias("units"))
    )
    error_counts = materialize(error_counts, "error-counts")
    totals = error_counts.groupBy(*group_keys).agg(
        F.sum("line_count").alias("reason_lines")
    )
    top_listings = top_k(
        error_counts, group_keys, [F.desc("line_count"), F.desc("units"), "sku"], k
    )
    share = F.col("line_count") / F.col("reason_lines")
    return lookup_join(top_listings, totals, group_keys).select(
        *group_keys,
        "rank_no",
        "sku",
        "line_count",
        "units",
        "reason_lines",
        share.alias("line_share"),
    )


def incomplete_orders(run: Billing) -> DataFrame:
    """Return orders that have billable lines alongside errors or unserved items."""
    lines = run.lines.select(
        *run.scope, "order_id", "billable", "shortage", "allocated", "net_amt"
    )
    unserved = unserved_demand(run.stored_demand).select(
        *run.scope, "order_id", "cause"
    )
    orders = (
        union_all([lines, unserved])
        .groupBy(*run.scope, "order_id")
        .agg(
            *unit_outcomes(),
            sum_where("net_amt", F.col("billable")).alias("billed_amt"),
            F.count("cause").alias("unreported_items"),
        )
    )
    unbilled_columns = ["rejected_units", "short_units", "unreported_items"]
    incomplete = orders.filter(
        (F.col("billed_units") > 0) & (F.greatest(*unbilled_columns) > 0)
    )
    return incomplete.select(
        *run.scope, "order_id", "billed_units", "billed_amt", *unbilled_columns
    )
