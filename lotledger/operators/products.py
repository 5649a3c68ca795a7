"""Map listings to stock SKUs and convert pack quantities to units."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.money import pack_to_units
from lotledger.functions.numbers import MAX_LONG, wide_sum
from lotledger.functions.routing import route_by_prefix
from lotledger.operators.relational import first_value, keep_first, lookup_join
from lotledger.rules import DEFAULT_RULES, BillingRules


def aggregate_listings(products: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate the product sheet to one row per listing.

    ``moq`` and ``stock_sku`` are the first non-null values. A shipment is counted once for each of the
    ``product_rows``, so one pack equals ``moq_total`` units.
    """
    return (
        products.filter(F.col("sku").isNotNull())
        .groupBy("sku", *scope)
        .agg(
            first_value("moq"),
            first_value("stock_sku"),
            wide_sum("moq").alias("moq_total"),
            F.count("*").alias("product_rows"),
        )
    )


def deduplicate_listings(products: DataFrame) -> DataFrame:
    """Return ``sku``, ``moq`` and ``stock_sku`` from the first row of each listing."""
    listings = products.filter(F.col("sku").isNotNull()).select(
        "seq", "sku", "moq", "stock_sku"
    )
    return keep_first(listings, ["sku"]).drop("seq")


def shipped_units(
    shipments: DataFrame, listings: DataFrame, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the shipments that have a ``region`` and positive ``units``, with their stock SKU.

    ``overflow`` flags unit counts that exceed 64 bits. Evaluating ``units`` on such a row is an error.
    """
    units = pack_to_units(F.col("qty"), F.col("moq"))
    return (
        lookup_join(shipments, listings, ["sku"], "inner")
        .withColumn("region", route_by_prefix(F.col("fc"), rules))
        .filter(F.col("region").isNotNull() & (units > 0))
        .withColumns({"overflow": units > MAX_LONG, "units": units.cast("bigint")})
    )
