"""Data quality and reconciliation checks on billing inputs and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators.demand import unserved_demand
from lotledger.operators.orders import priced_lines
from lotledger.operators.shipments import ITEM_KEY
from lotledger.plans.billing import Billing
from lotledger.queries.billing import classify_accounts
from lotledger.reports import outcomes, quality, reconciliation
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.sources.tables import BILLING_TABLES, Inputs


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, padded and distinct values in every text column to detect a malformed export."""
    return quality.profile_text_columns(Inputs(spark, data_dir).tables(*BILLING_TABLES))


def product_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product rows that would cause demand to be dropped, duplicated or mapped incorrectly."""
    inputs = Inputs(spark, data_dir)
    return quality.check_products(inputs.products, inputs.stock)


def stock_lot_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots that are treated as unlimited, can't be priced, or silently share a balance."""
    return quality.check_stock(Inputs(spark, data_dir).stock)


def unreadable_amounts(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Find unparseable amounts such as '1,299.00' that billing silently treats as 0, with their order line counts."""
    return quality.find_unparseable_amounts(
        priced_lines(Inputs(spark, data_dir).order_lines, rules)
    )


def price_outliers(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Find order lines priced at over three times, or under a third of, their listing's typical price per pack."""
    return quality.find_price_outliers(
        priced_lines(Inputs(spark, data_dir).order_lines, rules)
    )


def unknown_sku_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely listing for each shipped SKU missing from the product sheet."""
    inputs = Inputs(spark, data_dir)
    return quality.suggest_listings(inputs.shipments, inputs.products)


def composite_key_collisions(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Find unbilled shipments that a concatenated join key would incorrectly drop as already billed."""
    run = Billing(Inputs(spark, data_dir), rules)
    return reconciliation.find_key_collisions(run.unbilled, run.inputs.billed)


def double_billing_risks(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Find unbilled shipments whose item is in the billing history with a different quantity, warehouse or spelling."""
    run = Billing(Inputs(spark, data_dir), rules)
    return reconciliation.find_near_duplicates(run.unbilled, run.inputs.billed)


def cross_region_items(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Find items shipped from multiple regions but allocated entirely from the first region's stock."""
    return reconciliation.find_cross_region_items(
        Billing(Inputs(spark, data_dir), rules).unbilled, rules
    )


def order_shipment_reconciliation(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile the order and shipment reports by item, in both directions."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile_orders_with_shipments(
        inputs.order_lines, inputs.shipments, rules
    )


def tax_amount_reconciliation(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each order's net amount with its invoiced amount in the tax reports."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile_orders_with_tax(
        inputs.order_lines, inputs.tax_b2c, inputs.tax_b2b, rules
    )


def tax_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose tax rows have conflicting states, which makes the account depend on row order."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.find_state_conflicts(inputs.tax_b2c, inputs.tax_b2b)


def missed_in_state_accounts(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Find padded or misspelled states that route in-state shipments to the default account."""
    return reconciliation.find_misspelled_states(
        classify_accounts(spark, data_dir, rules), rules
    )


def unreported_demand(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Find demand missing from both the billable lines and the errors, with the cause."""
    unserved = unserved_demand(Billing(Inputs(spark, data_dir), rules).demand)
    return unserved.select(*ITEM_KEY, "qty", "fc", "net_amt", "cause")


def inflated_demand(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Find demand whose quantity is inflated by join fan-out from duplicate products or order lines."""
    return outcomes.find_inflated_demand(Billing(Inputs(spark, data_dir), rules).demand)


def shipment_control_totals(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Count the shipment lines per warehouse that were excluded, previously billed, dropped, rejected or billed."""
    return outcomes.shipment_fates(Billing(Inputs(spark, data_dir), rules))


def error_hotspots(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ten listings by rejected line count per region and reason, to show what to fix first."""
    return outcomes.find_error_hotspots(Billing(Inputs(spark, data_dir), rules).errors)


def partly_billed_orders(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Find orders that would be only partially invoiced."""
    return outcomes.incomplete_orders(Billing(Inputs(spark, data_dir), rules))
