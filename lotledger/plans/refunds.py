"""Match refunds from the itemised tax report to invoice lines, and compute return rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.labels import first_matching_label
from lotledger.functions.money import pack_to_units, prorate
from lotledger.functions.numbers import WIDE_INTEGER, sum_where
from lotledger.operators.accounts import BUSINESS, CONSUMER
from lotledger.operators.matching import match_fifo
from lotledger.operators.relational import lookup_join, union_all
from lotledger.operators.running import SkewAwareGroups, with_row_number
from lotledger.operators.shipments import ITEM_KEY, has_item_key
from lotledger.sources.tables import Inputs
from lotledger.storage.scratch import materialize

# Transaction type values used in the tax reports.
SALE, REFUND = "Shipment", "Refund"
_AMOUNT_COLUMNS = ("gross", "discount", "net_amt")


def allocate_refunds(tax_items: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per refund and matched billable line, with the credited ``units`` and all line columns.

    An item's refunds (ordered by ``seq``) are matched FIFO to its lines (ordered by ``lot_seq``), as in stock
    allocation, so no line is credited more than it billed. ``lines`` is read more than once.
    """
    claims = lookup_join(
        _select_refunds(tax_items), _aggregate_billed_items(lines), ITEM_KEY, "inner"
    ).filter(_claimed_units() > 0)
    capped_units = (
        F.least(_claimed_units(), "billed_units").cast("bigint").alias("units")
    )
    claims = materialize(
        claims.select(
            *ITEM_KEY, F.col("refund_seq").alias("turn"), "refunded_on", capped_units
        ),
        "claims",
    )
    supplies = lookup_join(
        lines, claims.select(*ITEM_KEY).distinct(), ITEM_KEY, "left_semi"
    )
    supplies = supplies.withColumns(
        {"turn": F.col("lot_seq"), "units": F.col("allocated")}
    )
    matches = match_fifo(
        claims,
        supplies,
        SkewAwareGroups.measure(
            claims.select(*ITEM_KEY).union(lines.select(*ITEM_KEY)), ITEM_KEY
        ),
    )
    line_columns = [f"supply.{name}" for name in lines.columns if name not in ITEM_KEY]
    credits = matches.filter(~F.col("unmet") & (F.col("units") > 0)).select(
        F.col("claim.turn").alias("refund_seq"),
        "claim.refunded_on",
        *ITEM_KEY,
        *line_columns,
        "units",
    )
    return materialize(credits, "credits")


def build_credit_notes(credits: DataFrame) -> DataFrame:
    """Prorate line amounts for each credit, and assign each refund a consecutive ``note_no`` within its region."""
    note_key = ["refund_seq", "region"]
    note_numbers = with_row_number(
        materialize(credits.select(*note_key).distinct(), "notes"),
        ["region"],
        ["refund_seq"],
        "note_no",
    )
    prorated_amounts = [
        prorate(F.col(name), F.col("units"), F.col("allocated")).alias(name)
        for name in _AMOUNT_COLUMNS
    ]
    line_columns = (
        "invoice_no",
        "order_id",
        "account_code",
        "sku",
        "lot_seq",
        "scancode",
        "units",
    )
    return lookup_join(credits, note_numbers, note_key).select(
        "region",
        "note_no",
        "refund_seq",
        "refunded_on",
        *line_columns,
        *prorated_amounts,
    )


def find_uncredited_refunds(
    inputs: Inputs, lines: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return uncredited and partially credited refunds, with their ``credited_units`` and the ``cause``."""
    credit_totals = credits.groupBy("refund_seq").agg(
        sum_where("units").alias("credited_units")
    )
    refunds = lookup_join(
        lookup_join(
            _select_refunds(inputs.tax_items), _aggregate_billed_items(lines), ITEM_KEY
        ),
        credit_totals,
        ["refund_seq"],
    )
    uncredited = refunds.filter(
        ~F.col("credited_units").eqNullSafe(F.coalesce(_claimed_units(), F.lit(0)))
    )
    items_by_source = [
        table.select(*ITEM_KEY, F.lit(in_history).alias("in_history"))
        for table, in_history in ((inputs.shipments, False), (inputs.billed, True))
    ]
    known_items = (
        union_all(items_by_source)
        .groupBy(*ITEM_KEY)
        .agg(F.bool_or("in_history").alias("in_history"))
    )
    cause = first_matching_label(
        {
            "no_key": ~has_item_key(),
            "no_quantity": F.zeroifnull("qty") <= 0,
            "no_pack_size": F.isnotnull("billed_units") & (F.zeroifnull("moq") <= 0),
            "exceeds_invoice": F.isnotnull("billed_units"),
            "billed_earlier": F.col("in_history"),
            "not_invoiced": ~F.col("in_history"),
        },
        otherwise="not_shipped",
    )
    uncredited = lookup_join(uncredited, known_items, ITEM_KEY).fillna(
        0, ["credited_units"]
    )
    return uncredited.select(
        "refund_seq", *ITEM_KEY, "qty", "credited_units", cause.alias("cause")
    )


def compute_return_rates(tax_items: DataFrame) -> DataFrame:
    """Compute packs sold and the return rate per listing and sale month, regardless of the refund date.

    A sale can appear in both reports, so the business report is used only for items with no consumer report sales.
    """

    def sum_packs(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("qty").cast(WIDE_INTEGER)))

    def aggregate_sales(report: str) -> Column:
        is_sale = (F.col("txn_type") == SALE) & (F.col("report") == report)
        first_sale_date = F.min(F.when(is_sale, F.col("invoiced_on")))
        return F.when(
            sum_packs(is_sale) > 0,
            F.struct(sum_packs(is_sale).alias("packs"), first_sale_date.alias("day")),
        )

    items = tax_items.filter(has_item_key() & (F.col("qty") > 0)).groupBy(*ITEM_KEY)
    items = items.agg(
        F.coalesce(aggregate_sales(CONSUMER), aggregate_sales(BUSINESS)).alias("sold"),
        F.zeroifnull(sum_packs(F.col("txn_type") == REFUND)).alias("refunded"),
    )
    sale_month = F.coalesce(
        F.date_format("sold.day", "yyyy-MM"), F.lit("UNKNOWN")
    ).alias("sale_month")
    return (
        items.filter(F.isnotnull("sold"))
        .groupBy("sku", sale_month)
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(F.col("refunded") > 0).alias("refunded_items"),
            F.sum("sold.packs").cast("bigint").alias("sold_packs"),
            F.sum(F.least("refunded", "sold.packs"))
            .cast("bigint")
            .alias("refunded_packs"),
        )
        .withColumn("return_rate", F.col("refunded_packs") / F.col("sold_packs"))
    )


def _select_refunds(tax_items: DataFrame) -> DataFrame:
    refunds = tax_items.filter(F.col("txn_type") == REFUND)
    return refunds.select(
        F.col("seq").alias("refund_seq"),
        F.col("invoiced_on").alias("refunded_on"),
        *ITEM_KEY,
        "qty",
    )


def _aggregate_billed_items(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*ITEM_KEY).agg(
        F.max("moq").alias("moq"), F.sum("allocated").alias("billed_units")
    )


def _claimed_units() -> Column:
    """Return the refund quantity in stock units, or null unless both quantity and pack size are positive."""
    return F.when(
        (F.col("qty") > 0) & (F.col("moq") > 0),
        pack_to_units(F.col("qty"), F.col("moq")),
    )
