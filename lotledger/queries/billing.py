"""Entry points for the billing run, its stages and its variants."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.routing import route_by_prefix
from lotledger.operators import accounts
from lotledger.operators.allocation import ALLOCATION_COLUMNS
from lotledger.operators.orders import priced_lines
from lotledger.operators.shipments import ITEM_KEY, PARCEL_KEY
from lotledger.plans import books, report, variants
from lotledger.plans.backfill import backfill
from lotledger.plans.billing import Billing
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.sources.tables import Inputs
from lotledger.storage.scratch import scratch_step
from lotledger.storage.store import Store

_PRICED_COLUMNS = ("qty", "lot_seq", "shortage", "allocated", "net_amt", "discount")


def billing_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the daily billing job and publish a report of demand, billable lines per region and errors."""
    store = Store(spark, output_dir)
    with scratch_step(spark):
        report.publish_report(Billing(Inputs(spark, data_dir), rules), store)
    return store.read("report").select(*report.REPORT_COLUMNS)


def export_ordered_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the report's sections as CSV files in report order, for accounting."""
    store = Store(spark, output_dir)
    with scratch_step(spark):
        report.publish_report(
            Billing(Inputs(spark, data_dir), rules), store, report.export_report
        )
    detail_columns = (
        "ship_state",
        "account_code",
        "lot_seq",
        "scancode",
        "allocated",
        "net_amt",
        "discount",
    )
    return report.read_export(store, [*ITEM_KEY, *detail_columns]).select(
        "section", "sort_no", *ITEM_KEY, *detail_columns
    )


def drop_already_billed(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return shipments that are neither from an excluded warehouse nor already in the billing history."""
    return Billing(Inputs(spark, data_dir), rules).unbilled.select("seq", *PARCEL_KEY)


def resolve_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order's buyer state from the consumer tax report, falling back to the business report."""
    inputs = Inputs(spark, data_dir)
    return accounts.resolve_state(inputs.tax_b2c, inputs.tax_b2b)


def order_net_amounts(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the net amount of each shipped, marketplace-fulfilled order line."""
    return priced_lines(Inputs(spark, data_dir).order_lines, rules).select(
        "seq", *ITEM_KEY, "net_amt"
    )


def classify_accounts(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Assign each shipment a region and ledger account, using the region's account for in-state buyers."""
    region = route_by_prefix(F.col("fc"), rules).alias("region")
    shipments = Inputs(spark, data_dir).shipments.select(
        "seq", "order_id", "fc", region
    )
    return accounts.attach_accounts(shipments, resolve_state(spark, data_dir), rules)


def build_demand(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per unbilled order and SKU, in stock units, with buyer state, net amount and account."""
    run = Billing(Inputs(spark, data_dir), rules)
    return run.booked(run.demand).select(*report.DEMAND_COLUMNS)


def allocate_stock(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Allocate stock lots to each demand row, and report any shortages."""
    return Billing(Inputs(spark, data_dir), rules).allocation.lines.select(
        *ALLOCATION_COLUMNS
    )


def bill_lines(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the billable lines, with prorated amount, gross value and discount."""
    run = Billing(Inputs(spark, data_dir), rules)
    return (
        run.booked(run.billable).select("region", *report.LINE_COLUMNS).drop("shortage")
    )


def error_report(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the non-billable lines, each with all the validation rules it fails."""
    run = Billing(Inputs(spark, data_dir), rules)
    return run.booked(run.errors).select("region", *report.LINE_COLUMNS, "reasons")


def allocate_by_ship_time(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Allocate stock to the earliest shipments first, starting with the cheapest lot."""
    return variants.lines_by_ship_time(Billing(Inputs(spark, data_dir), rules)).select(
        *ALLOCATION_COLUMNS
    )


def strict_billing_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BillingRules = DEFAULT_RULES,
) -> DataFrame:
    """Run billing in strict mode, quarantining suspect demand and treating unknown stock as zero.

    The ``lines`` table is partitioned by destination (invoicing or quarantine), then by status.
    """
    store = Store(spark, output_dir)
    destination = F.when(F.col("status") == "billable", "invoicing").otherwise(
        "quarantine"
    )
    with scratch_step(spark), store.publish() as version:
        lines = variants.strict_lines(Billing(Inputs(spark, data_dir), rules))
        version.write(
            "lines",
            lines.withColumn("destination", destination),
            partition_by=["destination", "status"],
        )
    return store.read("lines").select(*ITEM_KEY, *_PRICED_COLUMNS, "status")


def compare_billing_options(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Compare the report's section totals with each safety option enabled individually."""
    return variants.option_totals(Inputs(spark, data_dir), rules)


def daily_billing_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BillingRules = DEFAULT_RULES,
    until: date | None = None,
) -> DataFrame:
    """Backfill the daily runs up to ``until``, carrying stock balances forward and resuming after an interruption."""
    store = Store(spark, output_dir)
    with scratch_step(spark):
        backfill(Billing(Inputs(spark, data_dir), rules), store, until)
    return store.read_appended("lines").select(
        "run_day", *ITEM_KEY, "region", *_PRICED_COLUMNS, "billable"
    )


def rebill_corrections(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Find items whose billed units change, directly or indirectly, when the inputs are deduplicated."""
    run = Billing(Inputs(spark, data_dir), rules)
    return variants.billing_changes(run, variants.without_duplicates(run))


def reallocate_rejected_stock(
    spark: SparkSession, data_dir: str, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each item's allocation after releasing the stock held by items with price errors."""
    outcomes = variants.release_rejected_stock(Billing(Inputs(spark, data_dir), rules))
    return outcomes.select(
        *ITEM_KEY,
        "qty",
        "withdrawn_round",
        "billed_units",
        "rejected_units",
        "short_units",
    )


def daily_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BillingRules = DEFAULT_RULES,
    run_id: str | None = None,
) -> DataFrame:
    """Bill against the stored stock and history, and commit both together with the report. Idempotent per ``run_id``."""
    store = Store(spark, output_dir)
    run_id = books.resolve_run_id(run_id, output_dir)
    version = books.post_run(
        Inputs(spark, data_dir), store, run_id, rules, with_report=True
    )
    return version.read("report").select(*report.REPORT_COLUMNS)


def closing_stock_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BillingRules = DEFAULT_RULES,
    run_id: str | None = None,
) -> DataFrame:
    """Deduct a run's allocations from the stored stock that the next run starts from. Idempotent per ``run_id``."""
    store = Store(spark, output_dir)
    run_id = books.resolve_run_id(run_id, output_dir)
    books.post_run(Inputs(spark, data_dir), store, run_id, rules)
    stock = books.read_posted_stock(store).withColumnsRenamed(
        {"drawn_to_date": "drawn", "stock": "closing"}
    )
    return stock.select(
        "seq", "region", "stock_sku", "scancode", "opening", "drawn", "closing"
    )


def billed_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BillingRules = DEFAULT_RULES,
    run_id: str | None = None,
) -> DataFrame:
    """Append a run's billed shipments to the stored history to prevent double billing. Idempotent per ``run_id``."""
    store = Store(spark, output_dir)
    run_id = books.resolve_run_id(run_id, output_dir)
    books.post_run(Inputs(spark, data_dir), store, run_id, rules)
    return books.read_posted_history(store).select(
        *PARCEL_KEY, F.col("run_id").eqNullSafe(run_id).alias("added")
    )
