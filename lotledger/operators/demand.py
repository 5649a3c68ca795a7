"""Convert unbilled shipments into demand: one row per item, in stock units, with its amount.

A shipment is counted once per combination of matching product row and priced order line. To avoid
join fan-out, each of the three tables is pre-aggregated to one row per key, and the
quantity is the product of the three totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.labels import first_matching_label
from lotledger.functions.money import pack_to_units
from lotledger.functions.numbers import wide_sum
from lotledger.functions.routing import route_by_prefix
from lotledger.operators.relational import first_value, lookup_join
from lotledger.operators.shipments import ITEM_KEY, has_item_key
from lotledger.rules import DEFAULT_RULES, BillingRules


def consolidate(
    shipments: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate shipments by item key and the ``by`` columns. Supports streaming DataFrames.

    Stock is allocated from ``fc``, the first non-null warehouse. The account is based on ``booking_fc``, the
    first shipment's warehouse even if it is null. ``also`` lists additional aggregate expressions.
    """
    return (
        shipments.filter(has_item_key())
        .groupBy(*ITEM_KEY, *by)
        .agg(
            wide_sum("qty").alias("packs"),
            first_value("fc"),
            F.min_by("fc", "seq").alias("booking_fc"),
            *also,
        )
    )


def attach_net_amount(
    items: DataFrame, prices: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add each item's ``net_amt`` and ``price_rows``. Both sides are already partitioned by item."""
    return items.join(prices, [*ITEM_KEY, *scope], "left").fillna(0, ["price_rows"])


def attach_state(
    items: DataFrame, states: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the buyer's ``ship_state`` to each item. The states are already partitioned by order."""
    join_keys = ["order_id", *scope]
    return items.join(
        states.select(*join_keys, F.col("state").alias("ship_state")), join_keys, "left"
    )


def attach_product(
    items: DataFrame, listings: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add each listing's pack size, stock SKU and ``product_rows``."""
    return lookup_join(items, listings, ["sku", *scope]).fillna(0, ["product_rows"])


def build_demand(
    items: DataFrame,
    listings: DataFrame,
    prices: DataFrame,
    rules: BillingRules = DEFAULT_RULES,
    scope: Sequence[str] = (),
    states: DataFrame | None = None,
) -> DataFrame:
    """Enrich consolidated items with product details, net amount, ``region`` and ``qty`` in stock units.

    ``listings`` comes from ``products.aggregate_listings`` and ``prices`` from ``orders.item_prices``. ``qty`` is 0
    if an item has no usable quantity or pack size. It is also 0 if the unit count exceeds 64 bits, in which case
    the item is flagged as ``overflow`` and reported as an error. Pass ``states`` from ``accounts.resolve_state`` to
    also add ``ship_state``.
    """
    priced_df = attach_net_amount(items, prices, scope)
    demand = attach_product(
        priced_df if states is None else attach_state(priced_df, states, scope),
        listings,
        scope,
    )
    units = F.try_multiply(
        pack_to_units(F.col("packs"), F.col("moq_total")),
        F.greatest("price_rows", F.lit(1)),
    )
    is_overflow = F.isnull("qty") & F.isnotnull("packs") & F.isnotnull("moq_total")
    return (
        demand.withColumns(
            {
                "qty": units.try_cast("bigint"),
                "region": route_by_prefix(F.col("fc"), rules),
            }
        )
        .withColumns({"qty": F.coalesce("qty", F.lit(0)), "overflow": is_overflow})
        .drop("moq_total")
    )


def has_join_fanout() -> Column:
    """Check whether a demand row matched multiple product rows or multiple order lines."""
    return (F.col("product_rows") > 1) | (F.col("price_rows") > 1)


def unserved_demand(demand: DataFrame) -> DataFrame:
    """Return the demand rows skipped by allocation (neither billed nor errors), with the ``cause``."""
    cause = first_matching_label(
        {
            "quantity_overflow": F.col("overflow"),
            "unknown_product": F.col("product_rows") == 0,
            "no_pack_size": F.col("moq").isNull(),
            "no_quantity": F.col("qty") <= 0,
            "unrouted": F.col("region").isNull(),
        }
    )
    return demand.filter((F.col("qty") <= 0) | F.col("region").isNull()).withColumn(
        "cause", cause
    )
