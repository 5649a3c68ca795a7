"""Approximate aggregations and model predictions.

The prediction queries hold out some rows from training and label them in ``data_role``, so that accuracy
can be evaluated from the output.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.labels import first_matching_label
from lotledger.functions.text import normalize_state
from lotledger.models.amounts import estimate_amounts
from lotledger.models.anomalies import score_lines
from lotledger.models.buyer_state import predict_states
from lotledger.models.cancellation import predict_cancellations, build_purchases
from lotledger.models.forecast import forecast_units
from lotledger.operators.shipments import ITEM_KEY
from lotledger.plans.billing import Billing
from lotledger.queries.billing import bill_lines
from lotledger.reports import sketches
from lotledger.reports.planning import aggregate_daily_units
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.sources.tables import Inputs
from lotledger.storage.store import Store


def approx_distinct_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate distinct orders per region and month, with totals, from persisted mergeable sketches."""
    store = Store(spark, output_dir)
    with store.publish() as version:
        version.write(
            "order_sketches",
            sketches.build_order_sketches(Inputs(spark, data_dir).shipments, rules),
        )
    return sketches.estimate_distinct_orders(store.read("order_sketches"))


def approx_discount_quantiles(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate discount rate quantiles for each region's billable lines."""
    return sketches.estimate_discount_quantiles(
        Billing(Inputs(spark, data_dir), rules).billable
    )


def approx_hot_skus(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Find listings that account for roughly 0.5% or more of their region's lines, using bounded memory."""
    return sketches.estimate_frequent_listings(Inputs(spark, data_dir).shipments, rules)


def approx_billed_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen shipments against a persisted membership filter of the billing history to reduce exact lookups."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    sketches.publish_history_filter(inputs.billed, store)
    return sketches.screen_shipments(inputs.shipments, store).select(
        "seq", "order_id", "maybe_billed"
    )


def approx_report_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the order overlap between each pair of reports, to detect one that covers the wrong period."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_order_overlap(
        inputs.tables("shipments", "billed", "order_lines", "tax_b2c", "tax_b2b")
    )


def forecast_pool_demand(
    spark: SparkSession,
    data_dir: str,
    rules: BillingRules = DEFAULT_RULES,
    as_of: date = date(2025, 6, 3),
) -> DataFrame:
    """Forecast each pool's units for the 28 days starting at ``as_of``, using shipments before that date."""
    inputs = Inputs(spark, data_dir)
    return forecast_units(
        aggregate_daily_units(inputs.shipments, inputs.products, rules), as_of
    )


def estimate_missing_amounts(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Impute missing or non-positive demand amounts to quantify the revenue blocked by errors."""
    order_id = F.col("order_id")
    amount = F.col("net_amt")
    role_conditions = {
        "missing": amount.isNull() | (amount <= 0),
        "test": order_id.endswith("0") | order_id.endswith("1"),
    }
    demand = Billing(Inputs(spark, data_dir), rules).stored_demand.filter(
        F.col("qty") > 0
    )
    demand = demand.withColumn(
        "data_role", first_matching_label(role_conditions, otherwise="train")
    )
    estimates = estimate_amounts(demand, F.col("data_role") == "train")
    return estimates.select(*ITEM_KEY, "qty", "net_amt", "data_role", "estimate")


def infer_buyer_state(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 6, 1)
) -> DataFrame:
    """Predict each B2C tax row's state from its postal code, training on invoices before ``as_of``."""
    role_conditions = {
        "missing": F.col("known_state").isNull(),
        "train": F.col("invoiced_on") < as_of,
    }
    tax_rows = (
        Inputs(spark, data_dir)
        .tax_b2c.filter(F.col("postal_code").isNotNull())
        .withColumn("known_state", normalize_state("ship_state"))
        .select(
            "seq",
            "postal_code",
            "known_state",
            first_matching_label(role_conditions, otherwise="test").alias("data_role"),
        )
    )
    return predict_states(tax_rows, F.col("data_role") == "train")


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    rules: BillingRules = DEFAULT_RULES,
    as_of: date = date(2025, 5, 15),
) -> DataFrame:
    """Predict each order item's cancellation probability, training on purchases before ``as_of``."""
    role_conditions = {
        "open": F.col("cancelled").isNull(),
        "train": F.col("purchased_at").cast("date") < as_of,
    }
    items = build_purchases(Inputs(spark, data_dir).order_lines, rules).withColumn(
        "data_role", first_matching_label(role_conditions, "test")
    )
    return predict_cancellations(items, F.col("data_role") == "train").select(
        *ITEM_KEY, "cancelled", "data_role", "risk"
    )


def unusual_billable_lines(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute an anomaly score for each billable line from its quantity, price, discount and route."""
    return score_lines(bill_lines(spark, data_dir, rules))
