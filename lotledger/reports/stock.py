"""Inventory reports: stock valuation, fill rates, transfers and count variances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.labels import first_matching_label
from lotledger.functions.numbers import finite_or_null, sum_where
from lotledger.operators.allocation import Allocation
from lotledger.operators.lots import linked_pools
from lotledger.operators.matching import match_fifo
from lotledger.operators.relational import keep_first, keep_last, lookup_join, union_all
from lotledger.operators.running import SkewAwareGroups
from lotledger.operators.shipments import ITEM_KEY
from lotledger.storage.scratch import materialize

POOL_KEY = ("region", "stock_sku")


def compute_stock_valuation(stock: DataFrame) -> DataFrame:
    """Compute units and list value per pool. Scancodes are deduplicated per region, keeping the first listing."""
    lots = stock.select(
        "seq", *POOL_KEY, "scancode", finite_or_null(F.col("mrp")).alias("mrp"), "stock"
    )
    has_scancode = F.col("scancode").isNotNull()
    deduplicated = keep_first(
        lots.filter(has_scancode), ["scancode", "region"]
    ).unionByName(lots.filter(~has_scancode))
    return (
        union_all([deduplicated.filter(F.col("stock") > 0), lots.select(*POOL_KEY)])
        .filter(F.col("stock_sku").isNotNull())
        .groupBy(*POOL_KEY)
        .agg(
            F.count("stock").alias("live_lots"),
            sum_where("stock").alias("on_hand"),
            sum_where(F.col("mrp") * F.col("stock")).alias("list_value"),
            sum_where("stock", F.col("mrp").isNull()).alias("unpriced_units"),
        )
    )


def summarise_candidate_lots(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """Add the pool's lot statistics to each demand row. Listing every lot would grow quadratically for hot SKUs."""
    price = finite_or_null(F.col("mrp"))
    pool_stats = stock.groupBy(*POOL_KEY).agg(
        F.count("*").alias("lot_count"),
        F.min("seq").alias("first_lot_seq"),
        F.max("seq").alias("last_lot_seq"),
        F.min(price).alias("lowest_mrp"),
        F.max(price).alias("highest_mrp"),
    )
    return lookup_join(demand, pool_stats, POOL_KEY).fillna(0, ["lot_count"])


def compute_fill_rates(lines: DataFrame) -> DataFrame:
    """Compute each pool's fill rate, units filled from lots, units allocated without a lot, and shortfall."""
    is_shortage = F.col("shortage")
    has_lot = F.col("lot_seq").isNotNull()
    pool_totals = lines.groupBy(*POOL_KEY).agg(
        F.count_distinct(*ITEM_KEY).alias("demand_rows"),
        F.sum(F.abs("allocated")).alias("demanded"),
        sum_where("allocated", has_lot & ~is_shortage).alias("filled"),
        sum_where("allocated", ~has_lot).alias("unbacked"),
        sum_where(-F.col("allocated"), is_shortage).alias("short_units"),
        F.count_if(is_shortage).alias("short_rows"),
        F.min(F.when(is_shortage, F.col("order_id"))).alias("first_short_order"),
    )
    return pool_totals.withColumn("fill_rate", F.col("filled") / F.col("demanded"))


def compute_shortfalls(lines: DataFrame) -> DataFrame:
    """Return the total ``short_units`` for each pool with a shortage."""
    return (
        lines.filter("shortage")
        .groupBy(*POOL_KEY)
        .agg(F.sum(-F.col("allocated")).alias("short_units"))
    )


def find_pool_components(stock: DataFrame) -> DataFrame:
    """Return the ID and size of each pool's connected component. The ID is the component's minimum ``seq``."""
    component_key = ["component", "region"]
    pools = stock.groupBy(*POOL_KEY).agg(F.min("seq").alias("seq"))
    pools = materialize(lookup_join(pools, linked_pools(stock), POOL_KEY), "pools")
    linked = pools.filter(F.col("component").isNotNull())
    isolated = pools.filter(F.col("component").isNull())
    sizes = linked.groupBy(*component_key).agg(
        F.min("seq").alias("component_id"), F.count("*").alias("pool_count")
    )
    isolated = isolated.withColumns(
        {"component_id": F.col("seq"), "pool_count": F.lit(1)}
    )
    return (
        lookup_join(linked, sizes, component_key)
        .unionByName(isolated)
        .select(*POOL_KEY, "component_id", "pool_count")
    )


def compute_lot_contention(allocation: Allocation) -> DataFrame:
    """For each pool listing a shared scancode, report its allocated units, other pools' units, and its shortfall."""
    balance_key = ["region", "scancode"]
    listings = allocation.lots.rows.filter("shared").select(
        *balance_key, "stock_sku", "lot_seq"
    )
    listings = lookup_join(
        listings,
        allocation.shares.select("region", "lot_seq", "share"),
        ["region", "lot_seq"],
    )
    listings = lookup_join(
        listings,
        allocation.shares.groupBy(*balance_key).agg(F.sum("share").alias("drawn")),
        balance_key,
    )
    listings = lookup_join(
        listings, compute_shortfalls(allocation.lines), POOL_KEY
    ).fillna(0, ["share", "drawn", "short_units"])
    return listings.select(
        *balance_key,
        "stock_sku",
        F.col("share").cast("bigint").alias("taken"),
        (F.col("drawn") - F.col("share")).cast("bigint").alias("taken_by_others"),
        F.col("short_units").alias("pool_short"),
    )


def plan_transfers(allocation: Allocation, stock: DataFrame) -> DataFrame:
    """Plan transfers of each item's surplus to regions with a shortage, largest shortfall and largest surplus first."""
    allocation = allocation.stored()
    closing = materialize(
        allocation.closing_stock(stock).withColumn("stock", F.col("closing")),
        "closing-stock",
    )
    shortfalls = compute_shortfalls(allocation.lines).filter(
        F.col("stock_sku").isNotNull()
    )
    pools = materialize(
        shortfalls.join(
            compute_stock_valuation(closing).select(*POOL_KEY, "on_hand"),
            list(POOL_KEY),
            "full",
        ),
        "pools",
    )

    def prioritize_by_size(df: DataFrame, units_col: str) -> DataFrame:
        sort_key = F.struct((-F.col(units_col)).alias("size"), "region")
        return df.filter(F.col(units_col) > 0).select(
            *POOL_KEY, sort_key.alias("turn"), F.col(units_col).alias("units")
        )

    surplus = prioritize_by_size(pools.filter(F.col("short_units").isNull()), "on_hand")
    # Each item has one row per region, so all groups are small.
    transfers = match_fifo(
        prioritize_by_size(pools, "short_units"),
        surplus,
        SkewAwareGroups(["stock_sku"]),
    ).filter(~F.col("unmet"))
    return transfers.select(
        "stock_sku",
        F.col("supply.region").alias("from_region"),
        F.col("claim.region").alias("to_region"),
        "units",
    )


def find_count_variances(counts: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the lots whose latest physical count differs from the book quantity."""
    lot_key = ["scancode", "stock_sku", "region"]
    counts = counts.dropna(subset=[*lot_key, "stock"]).select(
        *lot_key, "modified_at", "path", "row_no", "stock"
    )
    latest_counts = keep_last(
        counts, lot_key, ["modified_at", "path", -F.col("row_no")]
    ).withColumnRenamed("stock", "counted")
    book_stock = (
        stock.groupBy(*lot_key)
        .agg(F.min_by("stock", "seq").alias("book"))
        .withColumn("on_books", F.lit(True))
    )
    book_qty = F.col("book")
    counted_qty = F.col("counted")
    findings = {
        "new_lot": F.col("on_books").isNull(),
        "no_book_value": book_qty.isNull(),
        "over": counted_qty > book_qty,
    }
    return (
        lookup_join(latest_counts, book_stock, lot_key)
        .filter(~book_qty.eqNullSafe(counted_qty))
        .select(
            *POOL_KEY,
            "scancode",
            book_qty,
            counted_qty,
            F.try_subtract(counted_qty, F.coalesce(book_qty, F.lit(0))).alias(
                "difference"
            ),
            first_matching_label(findings, otherwise="under").alias("finding"),
        )
    )
