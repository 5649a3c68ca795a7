"""Estimate the net amount of demand rows from the unit prices of similar rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.money import pack_to_units
from lotledger.functions.numbers import finite_or_null, is_finite
from lotledger.operators.relational import lookup_join


def estimate_amounts(demand_df: DataFrame, is_training: Column) -> DataFrame:
    """Add an ``estimate`` of each row's net amount: its units times a median unit price.

    The price is the training median for the ``sku``, falling back to the ``stock_sku`` and then the global median.
    Medians are robust to amounts that are off by a factor of ten. Units are recomputed to exclude join fan-out,
    since a duplicate product row or order line inflates ``qty`` but not the amount paid.
    ``demand_df`` must have a positive ``qty`` and is scanned more than once.
    """
    base_units = pack_to_units(F.col("packs"), F.col("moq")).cast("double")
    df = demand_df.withColumn(
        "paid_units", F.when(base_units > 0, base_units).otherwise(F.col("qty"))
    )
    train_df = df.filter(
        is_training & (F.col("net_amt") > 0) & is_finite(F.col("net_amt"))
    )
    median_price = F.percentile_approx(
        F.col("net_amt") / F.col("paid_units"), 0.5, 1_000
    )

    for key in ("sku", "stock_sku"):
        prices_df = (
            train_df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(median_price.alias(f"{key}_price"))
        )
        df = lookup_join(df, prices_df, [key])
    price = F.coalesce(
        "sku_price", "stock_sku_price", train_df.agg(median_price).scalar()
    )
    estimate = F.coalesce(finite_or_null(price * F.col("paid_units")), F.lit(0.0))
    return df.select(*demand_df.columns, estimate.alias("estimate"))
