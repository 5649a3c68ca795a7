"""Sales velocity metrics for stock replenishment planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.labels import first_matching_label
from lotledger.functions.numbers import WIDE_INTEGER, sum_where
from lotledger.operators.products import deduplicate_listings, shipped_units
from lotledger.operators.running import running_sums
from lotledger.operators.shipments import deduplicate_shipments
from lotledger.reports.stock import POOL_KEY, compute_stock_valuation
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.storage.scratch import materialize


def aggregate_daily_units(
    shipments: DataFrame, products: DataFrame, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Sum ``units`` per pool and ``ship_day`` over deduplicated shipments, both billed and unbilled."""
    deduplicated = deduplicate_shipments(
        shipments.select("seq", "shipment_id", "sku", "qty", "fc", "shipped_at")
    )
    return (
        shipped_units(
            deduplicated.filter(F.col("qty") > 0), deduplicate_listings(products), rules
        )
        .dropna(subset=["stock_sku", "shipped_at"])
        .groupBy(*POOL_KEY, F.col("shipped_at").cast("date").alias("ship_day"))
        .agg(F.sum("units").alias("units"))
    )


def with_trailing_units(
    daily_units: DataFrame, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Add ``units_<n>d``, the rolling sum over the last n calendar days.

    Each pool has one row per day, so the window partitions stay small.
    """
    pool_window = Window.partitionBy(*POOL_KEY).orderBy(F.unix_date("ship_day"))
    rolling_sums = {
        f"units_{days}d": F.sum("units").over(pool_window.rangeBetween(1 - days, 0))
        for days in window_sizes
    }
    return daily_units.withColumns(rolling_sums)


def compute_stock_cover(
    daily_units: DataFrame, stock: DataFrame, as_of: date, days: int = 28
) -> DataFrame:
    """Compute days of cover per pool at the sales rate of the last ``days`` days.

    ``reorder_units`` is the additional stock needed to cover that many days.
    """
    age_days = F.datediff(F.lit(as_of), "ship_day")
    on_hand = F.col("on_hand")
    recent_units = F.col("recent_units")
    sales = (
        daily_units.filter(age_days >= 0)
        .groupBy(*POOL_KEY)
        .agg(
            sum_where("units", age_days < days).alias("recent_units"),
            F.min(age_days).alias("idle_days"),
        )
    )
    return (
        compute_stock_valuation(stock)
        .join(sales, list(POOL_KEY), "full")
        .filter(on_hand.isNotNull() | (recent_units > 0))
        .fillna(0, ["on_hand", "recent_units"])
        .select(
            *POOL_KEY,
            on_hand,
            recent_units,
            F.try_divide(on_hand.cast("double") * days, recent_units).alias(
                "cover_days"
            ),
            F.greatest(recent_units - on_hand, F.lit(0)).alias("reorder_units"),
            "idle_days",
        )
    )


def assign_abc_classes(
    daily_units: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank stock items by units shipped and assign ABC classes by the cumulative share of higher-ranked items."""
    item_totals = materialize(
        daily_units.groupBy("stock_sku").agg(F.sum("units").alias("units")),
        "item-units",
    )
    units = F.col("units").cast(WIDE_INTEGER)
    ranked = running_sums(
        item_totals,
        [],
        [-F.col("units"), "stock_sku"],
        rank_no=F.lit(1).cast("bigint"),
        so_far=units,
    )
    ranked = ranked.withColumn("overall", item_totals.agg(F.sum(units)).scalar())
    preceding_units = F.col("so_far") - units
    total_units = F.col("overall")
    class_conditions = {
        "A": preceding_units * 100 < total_units * a_percent,
        "B": preceding_units * 100 < total_units * b_percent,
    }
    return ranked.select(
        "stock_sku",
        "units",
        "rank_no",
        (F.col("so_far").cast("double") / total_units.cast("double")).alias(
            "cumulative_share"
        ),
        first_matching_label(class_conditions, otherwise="C").alias("abc_class"),
    )
