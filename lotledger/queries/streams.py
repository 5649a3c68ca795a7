"""Streaming jobs.

Each job processes the files that have arrived since its last run on ``output_dir`` and returns its output table.
``pace`` can limit the micro-batch size or keep the stream running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.sources.tables import Inputs
from lotledger.storage.store import Store
from lotledger.streaming.inbox import ingest_shipment_reports
from lotledger.streaming.orders import maintain_order_items, price_shipments
from lotledger.streaming.runner import AVAILABLE_NOW, Pace, Sink, stream_table
from lotledger.streaming.shipments import (
    append_unbilled_shipments,
    maintain_demand,
    maintain_throughput,
)
from lotledger.streaming.stock import alert_on_stockouts, allocate_on_arrival


def stream_unbilled_shipments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BillingRules = DEFAULT_RULES,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append new shipments for billing, filtering out duplicates, excluded warehouses and already billed lines."""
    sink = Sink(Store(spark, output_dir), pace)
    return append_unbilled_shipments(
        stream_table(spark, data_dir, "shipments", pace),
        Inputs(spark, data_dir).billed,
        sink,
        rules,
    )


def stream_demand_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BillingRules = DEFAULT_RULES,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert incoming parcels into the demand table, aggregating by order and SKU."""
    sink = Sink(Store(spark, output_dir), pace)
    return maintain_demand(
        stream_table(spark, data_dir, "shipments", pace),
        Inputs(spark, data_dir),
        sink,
        rules,
    )


def stream_stock_allocation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BillingRules = DEFAULT_RULES,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Allocate lots to each shipment as it arrives, persisting balances across micro-batches and restarts."""
    sink = Sink(Store(spark, output_dir), pace)
    return allocate_on_arrival(
        stream_table(spark, data_dir, "shipments", pace),
        Inputs(spark, data_dir),
        sink,
        rules,
    )


def stream_stockout_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BillingRules = DEFAULT_RULES,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit one alert when shipments reach 80% of a pool's stock, and another when they exceed its stock."""
    sink = Sink(Store(spark, output_dir), pace)
    return alert_on_stockouts(
        stream_table(spark, data_dir, "shipments", pace),
        Inputs(spark, data_dir),
        sink,
        rules,
    )


def stream_warehouse_throughput(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily shipment totals per warehouse, tracking late-arriving lines."""
    sink = Sink(Store(spark, output_dir), pace)
    return maintain_throughput(stream_table(spark, data_dir, "shipments", pace), sink)


def stream_order_status_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest row per order item, ignoring stale versions that arrive late."""
    sink = Sink(Store(spark, output_dir), pace)
    return maintain_order_items(
        stream_table(spark, data_dir, "order_lines", pace), sink
    )


def stream_shipment_pricing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BillingRules = DEFAULT_RULES,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Price each shipment by joining it to the order stream, regardless of which side arrives first."""
    shipments, order_lines = (
        stream_table(spark, data_dir, name, pace)
        for name in ("shipments", "order_lines")
    )
    return price_shipments(
        shipments, order_lines, Sink(Store(spark, output_dir), pace), rules
    )


def stream_report_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each shipment file that arrives in the inbox exactly once, and return the load log."""
    sink = Sink(Store(spark, output_dir), pace)
    return ingest_shipment_reports(
        stream_table(spark, data_dir, "report_files", pace), sink
    ).drop("problem")
