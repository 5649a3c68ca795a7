"""Allocate stock as shipments arrive, and raise low-stock and stockout alerts.

Both jobs process each micro-batch in ``seq`` order and never revise earlier output, so files should arrive
in that order too. State is stored in a table published with each batch's output. Per-key state in Python
would send a hot SKU to a single task; a table lets each batch use the batch operators' skew handling.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.concurrency import run_concurrently
from lotledger.functions.labels import all_matching_labels
from lotledger.functions.numbers import WIDE_INTEGER
from lotledger.operators.lots import IndexedLots, prepare_lots
from lotledger.operators.products import deduplicate_listings, shipped_units
from lotledger.operators.relational import lookup_join
from lotledger.operators.running import running_sums
from lotledger.operators.shipments import PARCEL_KEY, BillingHistory
from lotledger.plans.backfill import allocate_and_save_balances
from lotledger.reports.stock import POOL_KEY, compute_stock_valuation
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.sources.tables import Inputs
from lotledger.storage.buckets import IndexedTable, build_bucket_filter
from lotledger.storage.store import Version
from lotledger.streaming.runner import Sink


def allocate_on_arrival(
    shipments: DataFrame,
    static_inputs: Inputs,
    sink: Sink,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Allocate stock to each unbilled shipment individually, and append the allocations to ``lines``."""
    build_batch_demand, lots = run_concurrently(
        static_inputs.spark,
        lambda: _make_demand_builder(static_inputs, sink, rules),
        lambda: IndexedLots(
            prepare_lots(static_inputs.stock, unknown_is_empty=rules.null_stock_as_zero)
        ),
    )

    def write_batch(batch: DataFrame, version: Version) -> None:
        demand = build_batch_demand(batch, version)
        lines = allocate_and_save_balances(
            demand, lots.open_to(demand), version, ["seq"], need="units"
        )
        version.write(
            "lines",
            lines.select(
                "seq", *POOL_KEY, "lot_seq", "shortage", "scancode", "allocated"
            ),
        )

    sink.run(shipments, write_batch)
    return sink.store.read_appended("lines")


def alert_on_stockouts(
    shipments: DataFrame,
    static_inputs: Inputs,
    sink: Sink,
    rules: BillingRules = DEFAULT_RULES,
    low_percent: int = 80,
) -> DataFrame:
    """Append to ``alerts`` when a pool's total demand reaches ``low_percent`` of its stock, and when it exceeds the stock.

    A pool with no stock raises both alerts on its first shipment.
    """
    build_batch_demand = _make_demand_builder(static_inputs, sink, rules)
    upsert_keys = ["stock_sku", "region"]
    stock_levels = IndexedTable(
        compute_stock_valuation(static_inputs.stock).select(*POOL_KEY, "on_hand"),
        "stock_sku",
    )
    on_hand = F.col("on_hand").cast(WIDE_INTEGER)
    demand_after = F.col("demanded").cast(WIDE_INTEGER)
    demand_before = demand_after - F.col("units")
    low_threshold = on_hand * low_percent
    # Running totals never decrease, so exactly one shipment crosses each threshold.
    alert_conditions = {
        "low": (demand_after * 100 >= low_threshold)
        & ((demand_before * 100 < low_threshold) | (demand_before == 0)),
        "out": (demand_after > on_hand) & (demand_before <= on_hand),
    }

    def write_batch(batch: DataFrame, version: Version) -> None:
        demand = build_batch_demand(batch, version).filter(
            F.col("stock_sku").isNotNull()
        )
        bucket_filter = build_bucket_filter(demand, "stock_sku")
        pools = demand.groupBy(*POOL_KEY).agg(F.sum("units").alias("batch_units"))
        if version.number:
            previous_totals = sink.store.read_upserted(
                "pool_totals", upsert_keys, bucket_filter
            ).withColumnRenamed("demanded", "earlier")
            pools = lookup_join(pools, previous_totals, POOL_KEY)
        else:
            pools = pools.withColumn("earlier", F.lit(0))
        pools = lookup_join(pools, stock_levels.within(bucket_filter), POOL_KEY).fillna(
            0, ["earlier", "on_hand"]
        )

        alerts = (
            lookup_join(
                running_sums(demand, POOL_KEY, ["seq"], so_far=F.col("units")),
                pools,
                POOL_KEY,
            )
            .withColumn("demanded", F.col("earlier") + F.col("so_far"))
            .select(
                *POOL_KEY,
                F.explode(all_matching_labels(alert_conditions)).alias("alert"),
                "seq",
                "demanded",
                "on_hand",
            )
        )
        totals = pools.select(
            *POOL_KEY, (F.col("earlier") + F.col("batch_units")).alias("demanded")
        )
        run_concurrently(
            static_inputs.spark,
            lambda: version.write("alerts", alerts),
            lambda: version.upsert("pool_totals", totals, upsert_keys),
        )

    sink.run(shipments, write_batch)
    return sink.store.read_appended("alerts")


def _make_demand_builder(
    static_inputs: Inputs, sink: Sink, rules: BillingRules
) -> Callable[[DataFrame, Version], DataFrame]:
    """Return a function that builds a batch's demand. Shipments whose units overflow 64 bits go to ``quarantine``."""
    history, listings = run_concurrently(
        static_inputs.spark,
        lambda: BillingHistory(static_inputs.billed, rules),
        lambda: IndexedTable(deduplicate_listings(static_inputs.products), "sku"),
    )

    def build_batch_demand(batch: DataFrame, version: Version) -> DataFrame:
        batch = sink.stage(batch.select("seq", *PARCEL_KEY))
        demand = shipped_units(history.drop_from(batch), listings.near(batch), rules)
        demand = sink.stage(
            demand.select(
                "seq",
                *POOL_KEY,
                F.when(~F.col("overflow"), F.col("units")).alias("units"),
            )
        )
        version.write("quarantine", demand.filter(F.isnull("units")).drop("units"))
        return demand.filter(F.isnotnull("units"))

    return build_batch_demand
