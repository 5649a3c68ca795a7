"""Credit notes, restocking and return rates, derived from the refunds in the itemised tax report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.concurrency import run_concurrently
from lotledger.plans import books, refunds
from lotledger.plans.billing import Billing
from lotledger.plans.invoices import with_invoice_numbers
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.sources.tables import Inputs
from lotledger.storage.scratch import scratch_step
from lotledger.storage.store import Store


def refund_credit_notes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish numbered credit notes for refunded invoice lines, and quarantine uncredited refunds."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    with scratch_step(spark), store.publish() as version:
        run = Billing(inputs, rules)
        lines = with_invoice_numbers(run.booked(run.billable))
        credits = refunds.allocate_refunds(inputs.tax_items, lines)
        run_concurrently(
            spark,
            lambda: version.write(
                "credit_notes",
                refunds.build_credit_notes(credits),
                partition_by=["region"],
            ),
            lambda: version.write(
                "quarantine", refunds.find_uncredited_refunds(inputs, lines, credits)
            ),
        )
    return store.read("credit_notes")


def uncredited_refunds(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return refunds that are uncredited or only partially credited, with the cause."""
    inputs = Inputs(spark, data_dir)
    lines = Billing(inputs, rules).stored().billable
    return refunds.find_uncredited_refunds(
        inputs, lines, refunds.allocate_refunds(inputs.tax_items, lines)
    )


def restock_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BillingRules = DEFAULT_RULES,
    run_id: str | None = None,
) -> DataFrame:
    """Restock refunded units from run ``run_id`` into their original lots, applying each refund only once."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    with scratch_step(spark):
        books.post_returns(
            books.post_run(
                inputs, store, books.resolve_run_id(run_id, output_dir), rules
            ),
            inputs.tax_items,
        )
    returned_units = F.col("returned_to_date")
    return books.read_posted_stock(store).select(
        *("seq", "region", "stock_sku", "scancode"),
        F.col("drawn_to_date").alias("drawn"),
        (F.col("stock") - returned_units).alias("closing"),
        returned_units.alias("returned"),
        F.col("stock").alias("new_stock"),
    )


def sku_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of sold packs that were refunded, per listing and month of sale."""
    return refunds.compute_return_rates(Inputs(spark, data_dir).tax_items)
