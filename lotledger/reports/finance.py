"""Aggregations of billable lines for accounting, tax returns and pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.labels import ALL, first_matching_label
from lotledger.functions.numbers import WIDE_INTEGER, sum_where
from lotledger.functions.text import normalize_state
from lotledger.operators.relational import top_k, union_all
from lotledger.plans.invoices import INVOICE_SUM_COLUMNS, aggregate_invoice_totals
from lotledger.rules import DEFAULT_RULES, BillingRules


def build_account_ledger(lines: DataFrame) -> DataFrame:
    """Roll up booked lines by account, region and overall. The grand total is returned even for empty input."""
    invoices = aggregate_invoice_totals(lines, F.count("*").alias("line_count"))
    rollup_keys = [
        F.struct(region.alias("region"), account.alias("account_code"))
        for region, account in (
            (F.col("region"), F.col("account_code")),
            (F.col("region"), F.lit(ALL)),
            (F.lit(ALL), F.lit(ALL)),
        )
    ]
    rollup_rows = invoices.select(
        F.inline(F.array(*rollup_keys)), "order_id", "line_count", *INVOICE_SUM_COLUMNS
    )
    total_placeholder = lines.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(rollup_keys[-1]))
    )
    total_level = first_matching_label(
        {"all": F.col("region") == ALL, "region": F.col("account_code") == ALL},
        otherwise="account",
    )
    return (
        union_all([rollup_rows, total_placeholder])
        .groupBy("region", "account_code")
        .agg(
            sum_where("line_count").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            *[sum_where(name).alias(name) for name in INVOICE_SUM_COLUMNS],
        )
        .select(total_level.alias("total_level"), "*")
    )


def build_supply_matrix(
    lines: DataFrame, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Sum booked amounts by buyer state, pivoted by supplying region, with an interstate total."""
    buyer_state = F.coalesce(normalize_state("ship_state"), F.lit("UNKNOWN"))
    region_totals = [
        sum_where("net_amt", F.col("region") == region.name).alias(
            f"from_{region.slug}"
        )
        for region in rules.regions
    ]
    return (
        lines.withColumn("buyer_state", buyer_state)
        .groupBy("buyer_state")
        .agg(
            *region_totals,
            sum_where("net_amt", F.col("region") != F.col("buyer_state")).alias(
                "interstate_amt"
            ),
        )
    )


def rank_top_discounts(lines: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` listings per region by total discount.

    Summing integer cents makes the ranking independent of row order. A total that overflows a 64-bit
    integer is still ranked by its full value, but its ``discount_cents`` is null.
    """
    offset_cents = F.col("discount") * 100 + 0.5
    cents = (offset_cents - F.pmod(offset_cents, F.lit(1))).try_cast(WIDE_INTEGER)
    listing_totals = lines.groupBy("region", "sku").agg(
        F.sum("allocated").alias("units"),
        F.sum("gross").alias("gross"),
        F.when(F.count(cents) == F.count("*"), F.try_sum(cents)).alias("cents"),
        F.sum("discount").alias("discount"),
    )
    overflow_discount = F.when(F.isnull("cents"), F.col("discount"))
    ranked = top_k(
        listing_totals,
        ["region"],
        [overflow_discount.desc(), F.desc("cents"), "sku"],
        k,
    )
    discount_cents = F.col("cents").try_cast("bigint").alias("discount_cents")
    return ranked.select("region", "rank_no", "sku", "units", "gross", discount_cents)
