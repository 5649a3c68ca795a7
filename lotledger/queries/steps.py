"""Intermediate steps of a billing run, for tracing how an item was billed.

Quantities that overflow a 64-bit integer are returned as null, with the ``overflow`` flag set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import pack_to_units
from lotledger.operators import demand
from lotledger.operators.allocation import ALLOCATION_COLUMNS, filter_servable_demand
from lotledger.operators.orders import item_prices
from lotledger.operators.products import aggregate_listings
from lotledger.operators.relational import lookup_join
from lotledger.operators.shipments import ITEM_KEY, PARCEL_KEY
from lotledger.plans.billing import Billing
from lotledger.reports.stock import POOL_KEY, summarise_candidate_lots
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.sources.tables import Inputs


def attach_product(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Enrich each unbilled shipment with its pack size, stock item and the units it adds to demand."""
    run = Billing(Inputs(spark, data_dir), rules)
    units = pack_to_units(F.col("qty"), F.col("moq_total"))
    units = _narrow_with_overflow_flag(
        units, "units", known=F.isnotnull("qty") & F.isnotnull("moq_total")
    )
    parcels = demand.attach_product(
        run.unbilled, aggregate_listings(run.inputs.products)
    )
    return parcels.select(
        "seq", *PARCEL_KEY, "moq", "stock_sku", "product_rows", *units
    )


def consolidate(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each unbilled item with its packs and the warehouses used for allocation and account assignment."""
    items = demand.consolidate(Billing(Inputs(spark, data_dir), rules).unbilled)
    return items.select(*ITEM_KEY, *_packs_with_overflow_flag(), "fc", "booking_fc")


def attach_net_amount(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Enrich each unbilled item with its net amount and the number of order lines matched in the price lookup."""
    run = Billing(Inputs(spark, data_dir), rules)
    items = demand.attach_net_amount(
        demand.consolidate(run.unbilled), item_prices(run.inputs.order_lines, rules)
    )
    return items.select(
        *ITEM_KEY, *_packs_with_overflow_flag(), "net_amt", "price_rows"
    )


def stock_candidates(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Summarise the candidate lots for each demand row: their count, identifiers and list prices."""
    run = Billing(Inputs(spark, data_dir), rules)
    return summarise_candidate_lots(
        filter_servable_demand(run.demand).select(*ITEM_KEY, *POOL_KEY, "qty"),
        run.inputs.stock,
    )


def allocate_shared_lots(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the allocation lines for pools that share a lot with another pool."""
    run = Billing(Inputs(spark, data_dir), rules)
    return lookup_join(
        run.allocation.lines, run.lots.links, POOL_KEY, "left_semi"
    ).select(*ALLOCATION_COLUMNS)


def shortage_rows(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one line per demand row with insufficient stock, with the shortfall as a negative quantity."""
    return (
        Billing(Inputs(spark, data_dir), rules)
        .allocation.lines.filter("shortage")
        .select(*ALLOCATION_COLUMNS)
    )


def _packs_with_overflow_flag() -> tuple[Column, Column]:
    return _narrow_with_overflow_flag(
        F.col("packs"), "packs", known=F.isnotnull("packs")
    )


def _narrow_with_overflow_flag(
    quantity: Column, name: str, known: Column
) -> tuple[Column, Column]:
    bigint_quantity = quantity.try_cast("bigint")
    return bigint_quantity.alias(name), (known & bigint_quantity.isNull()).alias(
        "overflow"
    )
