"""Maintain unbilled shipments, demand and warehouse totals from the shipment stream.

These jobs use no watermark, because late rows must always be counted. State grows with the number of
keys and is stored in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.concurrency import run_concurrently
from lotledger.functions.numbers import sum_where
from lotledger.operators.accounts import attach_accounts, resolve_state
from lotledger.operators.demand import build_demand, consolidate
from lotledger.operators.orders import item_prices
from lotledger.operators.products import aggregate_listings
from lotledger.operators.relational import lookup_join
from lotledger.operators.shipments import ITEM_KEY, PARCEL_KEY, BillingHistory
from lotledger.plans.report import DEMAND_COLUMNS
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.sources.tables import Inputs
from lotledger.storage.buckets import IndexedTable, build_bucket_filter
from lotledger.storage.store import Version
from lotledger.streaming.runner import Sink


def append_unbilled_shipments(
    shipments: DataFrame,
    billed: DataFrame,
    sink: Sink,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Append the first report of each shipment to ``unbilled``, unless it is excluded or already billed."""
    # Deduplicate by aggregating to keep the lowest seq; dropDuplicates would keep an arbitrary row of a batch.
    # A shipment is new if all its rows have the same batch timestamp, which Spark restores on replay.
    has_shipment_id = F.col("shipment_id").isNotNull()
    history = BillingHistory(billed, rules)
    first_reports = (
        shipments.filter(has_shipment_id)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("shipment_id")
        .agg(
            F.min_by(F.struct("seq", *PARCEL_KEY), "seq").alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("first.seq", "shipment_id", *[f"first.{name}" for name in PARCEL_KEY])
    )

    def write_batch(batch: DataFrame, version: Version) -> None:
        version.write("unbilled", history.drop_from(sink.stage(batch)))

    sink.run(
        first_reports.union(
            shipments.filter(~has_shipment_id).select(*first_reports.columns)
        ),
        write_batch,
        mode="update",
    )
    return sink.store.read_appended("unbilled")


def maintain_demand(
    shipments: DataFrame,
    static_inputs: Inputs,
    sink: Sink,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update ``demand`` to match the batch result, upserting only the items in each micro-batch.

    The table is the job's only state: each row stores enough about its parcels to merge later ones into it.
    """
    history, listings, prices, states = run_concurrently(
        static_inputs.spark,
        lambda: BillingHistory(static_inputs.billed, rules),
        lambda: IndexedTable(aggregate_listings(static_inputs.products), "sku"),
        lambda: IndexedTable(item_prices(static_inputs.order_lines, rules), "order_id"),
        lambda: IndexedTable(
            resolve_state(static_inputs.tax_b2c, static_inputs.tax_b2b), "order_id"
        ),
    )
    seq = F.col("seq")
    first_seq_aggs = [
        F.min(seq).alias("booking_seq"),
        F.min(F.when(F.col("fc").isNotNull(), seq)).alias("fc_seq"),
    ]

    def write_batch(batch: DataFrame, version: Version) -> None:
        batch = sink.stage(batch.select("seq", *PARCEL_KEY))
        parcels = history.drop_from(batch)
        bucket_filter = build_bucket_filter(batch, "order_id")
        if version.number:
            existing_demand = sink.store.read_upserted(
                "demand", ITEM_KEY, bucket_filter
            )
            batch_keys = parcels.select(*ITEM_KEY).distinct()
            parcels = parcels.unionByName(
                _demand_to_parcels(
                    lookup_join(existing_demand, batch_keys, ITEM_KEY, "left_semi")
                )
            )
        demand = build_demand(
            consolidate(parcels, also=first_seq_aggs),
            listings.near(batch),
            prices.within(bucket_filter),
            rules,
        )
        version.upsert(
            "demand",
            attach_accounts(
                demand, states.within(bucket_filter), rules, fc="booking_fc"
            ),
            ITEM_KEY,
        )

    sink.run(shipments, write_batch)
    return sink.store.read_upserted("demand", ITEM_KEY).select(*DEMAND_COLUMNS)


def _demand_to_parcels(demand: DataFrame) -> DataFrame:
    """Expand each row into parcels that consolidate back to it: its first, and its first with a known warehouse."""
    first_parcel = F.struct(
        F.col("booking_seq").alias("seq"),
        F.col("packs").alias("qty"),
        F.col("booking_fc").alias("fc"),
    )
    first_parcel_with_fc = F.struct(
        F.col("fc_seq").alias("seq"), F.lit(None).alias("qty"), "fc"
    )
    return demand.select(
        *ITEM_KEY, F.inline(F.array(first_parcel, first_parcel_with_fc))
    ).filter(F.col("seq").isNotNull())


def maintain_throughput(
    shipments: DataFrame, sink: Sink, late_after_hours: int = 24
) -> DataFrame:
    """Upsert line, pack and late-report totals per warehouse and ship date into ``throughput``."""
    keys = ["fc", "ship_day"]
    is_late = F.col("reported_at") > F.col("shipped_at") + F.make_dt_interval(
        hours=F.lit(late_after_hours)
    )
    totals = (
        shipments.filter(F.col("shipped_at").isNotNull())
        .withColumn("ship_day", F.col("shipped_at").cast("date"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("line_count"),
            sum_where("qty").alias("packs"),
            F.count_if(is_late).alias("late_lines"),
        )
    )
    sink.run(
        totals,
        lambda batch, version: version.upsert("throughput", batch, keys),
        mode="update",
    )
    return sink.store.read_upserted("throughput", keys)
