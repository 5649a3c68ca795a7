"""Invoices and totals for accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans.billing import Billing
from lotledger.plans.invoices import (
    assemble_invoices,
    number_invoice_lines,
    sample_invoices,
)
from lotledger.queries.billing import bill_lines
from lotledger.reports import finance
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.sources.tables import Inputs
from lotledger.storage.scratch import scratch_step
from lotledger.storage.store import Store


def order_invoices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish numbered invoices, one per region, order and account."""
    store = Store(spark, output_dir)
    with scratch_step(spark), store.publish() as version:
        version.write(
            "invoices",
            assemble_invoices(bill_lines(spark, data_dir, rules)),
            partition_by=["region"],
        )
    return store.read("invoices")


def invoice_line_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish invoice lines as numbered rows, so that an invoice of any size can be stored and printed."""
    store = Store(spark, output_dir)
    with scratch_step(spark), store.publish() as version:
        lines = number_invoice_lines(bill_lines(spark, data_dir, rules))
        version.write("invoice_lines", lines, partition_by=["region"])
    return store.read("invoice_lines")


def audit_sample(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return a deterministic 2% sample of invoices, stratified by region and account."""
    return sample_invoices(bill_lines(spark, data_dir, rules))


def account_ledger(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return billable totals per region and account, with regional subtotals and a grand total."""
    return finance.build_account_ledger(bill_lines(spark, data_dir, rules))


def state_supply_matrix(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate billed amounts by buyer state and supplying region, for tax returns."""
    return finance.build_supply_matrix(bill_lines(spark, data_dir, rules), rules)


def top_discounted_skus(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top 20 listings per region by total discount off list price."""
    return finance.rank_top_discounts(Billing(Inputs(spark, data_dir), rules).billable)
