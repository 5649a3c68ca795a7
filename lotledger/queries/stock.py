"""Stock control and planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans.billing import Billing
from lotledger.plans.stock_load import extract_stock_counts
from lotledger.reports import planning, stock
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.sources.tables import Inputs


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units on hand and their list value per region and item, counting each physical lot once."""
    return stock.compute_stock_valuation(Inputs(spark, data_dir).stock)


def stock_count_variances(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Find variances between the latest counts in the stock workbooks and the recorded stock balances."""
    inputs = Inputs(spark, data_dir)
    return stock.find_count_variances(extract_stock_counts(inputs, rules), inputs.stock)


def shared_lot_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of pools that compete for stock through shared scancodes."""
    return stock.find_pool_components(Inputs(spark, data_dir).stock)


def shared_lot_contention(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Report how each shared lot was allocated across its stock items, and which items had shortages."""
    return stock.compute_lot_contention(
        Billing(Inputs(spark, data_dir), rules).allocation
    )


def pool_fill_rates(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute demanded, filled and shortage quantities per region and stock item."""
    return stock.compute_fill_rates(
        Billing(Inputs(spark, data_dir), rules).allocation.lines
    )


def stock_transfer_plan(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Plan transfers that cover a run's shortages with surplus stock from other regions."""
    run = Billing(Inputs(spark, data_dir), rules)
    return stock.plan_transfers(run.allocation, run.inputs.stock)


def daily_pool_units(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate units shipped per region, stock item and day, with trailing 7- and 28-day totals."""
    inputs = Inputs(spark, data_dir)
    return planning.with_trailing_units(
        planning.aggregate_daily_units(inputs.shipments, inputs.products, rules)
    )


def stock_cover_days(
    spark: SparkSession,
    data_dir: str,
    rules: BillingRules = DEFAULT_RULES,
    as_of: date = date(2025, 6, 30),
) -> DataFrame:
    """Compute days of cover, reorder units and idle days per pool, using the 28-day sales rate at ``as_of``."""
    inputs = Inputs(spark, data_dir)
    return planning.compute_stock_cover(
        planning.aggregate_daily_units(inputs.shipments, inputs.products, rules),
        inputs.stock,
        as_of,
    )


def stock_abc_classes(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Classify stock items as fast, medium or slow movers by their cumulative share of all units."""
    inputs = Inputs(spark, data_dir)
    return planning.assign_abc_classes(
        planning.aggregate_daily_units(inputs.shipments, inputs.products, rules)
    )
