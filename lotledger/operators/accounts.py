"""Resolve each buyer's state from the tax reports and map sales to ledger accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.labels import first_matching_label
from lotledger.functions.routing import account_code, account_name, route_by_prefix
from lotledger.operators.relational import lookup_join, union_all
from lotledger.rules import DEFAULT_RULES, BillingRules

CONSUMER, BUSINESS = "B2C", "B2B"


def union_tax_reports(tax_b2c: DataFrame, tax_b2b: DataFrame) -> DataFrame:
    """Union both tax reports with their ``kind`` and the buyer's ``state``, dropping rows with a null ``order_id``."""
    b2c_df = tax_b2c.withColumnRenamed("ship_state", "state").withColumn(
        "kind", F.lit(CONSUMER)
    )
    b2b_df = tax_b2b.withColumnRenamed("bill_state", "state").withColumn(
        "kind", F.lit(BUSINESS)
    )
    return union_all([b2c_df, b2b_df]).filter(F.col("order_id").isNotNull())


def first_state(kind: str) -> Column:
    """Return an aggregate over :func:`union_tax_reports` that selects the state from the first row of ``kind``."""
    return F.min_by("state", F.when(F.col("kind") == kind, F.col("seq")))


def resolve_state(
    tax_b2c: DataFrame, tax_b2b: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each order's ``state`` and its ``source``, preferring the B2C report and falling back to B2B.

    Only an order's first row in each report is used, even if its state is null.
    """
    source = first_matching_label(
        {kind: F.col(kind).isNotNull() for kind in (CONSUMER, BUSINESS)}
    )
    return (
        union_tax_reports(tax_b2c, tax_b2b)
        .groupBy("order_id", *scope)
        .agg(
            first_state(CONSUMER).alias(CONSUMER), first_state(BUSINESS).alias(BUSINESS)
        )
        .select(
            *scope,
            "order_id",
            F.coalesce(CONSUMER, BUSINESS).alias("state"),
            source.alias("source"),
        )
    )


def attach_accounts(
    df: DataFrame,
    states: DataFrame,
    rules: BillingRules = DEFAULT_RULES,
    scope: Sequence[str] = (),
    fc: str = "fc",
) -> DataFrame:
    """Add the buyer's ``ship_state`` and the account for a sale to that state from the warehouse in ``fc``."""
    join_keys = ["order_id", *scope]
    with_state_df = lookup_join(
        df, states.select(*join_keys, F.col("state").alias("ship_state")), join_keys
    )
    return with_accounts(with_state_df, rules, fc)


def with_accounts(
    df: DataFrame, rules: BillingRules = DEFAULT_RULES, fc: str = "fc"
) -> DataFrame:
    """Add the account name and code to rows that already have ``ship_state``. See :func:`attach_accounts`."""
    region = route_by_prefix(F.col(fc), rules)
    state = F.col("ship_state")
    return df.withColumns(
        {
            "account_name": account_name(region, state, rules),
            "account_code": account_code(region, state, rules),
        }
    )
