"""Prepare stock rows for allocation.

A *lot* is a stock row, and a *pool* is all lots with the same region and stock SKU. Lots in one region
with the same scancode represent the same inventory and share one *balance*; a lot without a scancode has its
own. Pools that share balances, directly or transitively, form a connected *component*.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lotledger.concurrency import run_concurrently
from lotledger.functions.numbers import WIDE_INTEGER, nan_to_null
from lotledger.operators.components import connected_components
from lotledger.operators.matching import UNLIMITED
from lotledger.operators.relational import SortOrder, lookup_join, sort_key
from lotledger.storage.buckets import IndexedTable
from lotledger.storage.scratch import materialize

# Above this many shared lots, the links table may be too large to broadcast.
FEW_SHARED_LOTS = 10_000
# Caps the size of the hash pre-filter that is broadcast in place of the links table.
_SCREEN_BUCKETS = 1 << 21


@dataclass(frozen=True)
class PreparedLots:
    """Precomputed stock data that is independent of demand. Reusable across allocations.

    Attributes:
        rows: one row per lot, with the pool keys, ``lot_seq``, ``scancode``, ``mrp``, ``stock``, ``turn`` (its sort key
            within the pool), ``repeat`` (its scancode appears earlier in the pool) and ``shared`` (it is
            not a duplicate, and its scancode also appears in another pool).
        links: the ``component`` of each pool that shares a balance with another.
        site: the key columns within which stock can be shared: the region and any scope columns.
        unknown_is_empty: whether null stock and pools without lots are treated as empty rather than unlimited.
        many_links: whether to pre-filter rows before joining them to the links. Affects performance only.
    """

    rows: DataFrame
    links: DataFrame
    site: tuple[str, ...]
    unknown_is_empty: bool = False
    many_links: bool = False

    @property
    def pool(self) -> list[str]:
        return ["stock_sku", *self.site]

    @property
    def balance(self) -> list[str]:
        return ["balance_id", *self.site]

    def linked(self, rows: DataFrame) -> DataFrame:
        """Keep rows whose pool shares a balance and add their ``component``. Few unmatched rows are shuffled."""
        if self.many_links:
            bucket = F.pmod(
                F.xxhash64(*[F.col(key).cast("string") for key in self.pool]),
                F.lit(_SCREEN_BUCKETS),
            )
            linked_buckets = self.links.select(bucket.alias("_occupied")).distinct()
            rows = rows.join(
                F.broadcast(linked_buckets), bucket == F.col("_occupied"), "left_semi"
            )
        return lookup_join(rows, self.links, self.pool, "inner")

    def without_unknown_stock(self) -> PreparedLots:
        return replace(self, rows=self.rows.fillna(0, ["stock"]), unknown_is_empty=True)

    def after(self, balances: DataFrame) -> PreparedLots:
        """Carry forward the remaining stock from earlier allocations, given one row per balance they accessed."""
        prior_balances = balances.select(
            *self.balance, "remaining", F.lit(True).alias("opened")
        )
        lots_df = lookup_join(
            self.rows.withColumn("balance_id", balance_id()),
            prior_balances,
            self.balance,
        )
        stock = F.when(F.col("opened"), F.col("remaining")).otherwise(F.col("stock"))
        return replace(
            self,
            rows=materialize(
                lots_df.withColumn("stock", stock).select(*self.rows.columns), "lots"
            ),
        )


class IndexedLots:
    """Lots indexed by key, so that a small batch of demand can be allocated without a full scan of lots or links."""

    def __init__(self, lots: PreparedLots) -> None:
        self.lots = lots
        index_specs = (
            (lots.rows, "stock_sku"),
            (lots.links, "stock_sku"),
            (lots.links, "component"),
        )
        self.rows, self.links_by_pool, self.links_by_component = run_concurrently(
            lots.rows.sparkSession,
            *[partial(IndexedTable, *spec) for spec in index_specs],
        )

    def open_to(self, demand: DataFrame) -> PreparedLots:
        """Return the lots and links for the pools in ``demand`` and all other pools in the same components."""
        pool_keys = self.lots.pool
        component_keys = ["component", *self.lots.site]
        components = lookup_join(
            self.links_by_pool.near(demand),
            demand.select(*pool_keys).distinct(),
            pool_keys,
            "left_semi",
        )
        components = components.select(*component_keys).distinct()
        links = materialize(
            lookup_join(
                self.links_by_component.near(components),
                components,
                component_keys,
                "left_semi",
            ),
            "links",
        )
        pools = demand.select(*pool_keys).unionByName(links.select(*pool_keys))
        return replace(
            self.lots,
            rows=lookup_join(
                self.rows.near(pools), pools.distinct(), pool_keys, "left_semi"
            ),
            links=links,
        )


def prepare_lots(
    stock: DataFrame,
    lot_order: SortOrder = (),
    scope: Sequence[str] = (),
    unknown_is_empty: bool = False,
) -> PreparedLots:
    """Order each pool's lots by ``lot_order``, then ``seq``, and flag duplicate and shared scancodes."""
    site_keys = ("region", *scope)
    lots_df = stock.select(
        *site_keys,
        "stock_sku",
        F.col("seq").alias("lot_seq"),
        "scancode",
        nan_to_null(F.col("mrp")).alias("mrp"),
        "stock",
        sort_key([*lot_order, "seq"]).alias("turn"),
    )
    dedup_keys = ["scancode", "stock_sku", *site_keys]
    duplicates = (
        lots_df.filter(F.col("scancode").isNotNull())
        .groupBy(*dedup_keys)
        .agg(F.min("turn").alias("first_turn"), F.count("*").alias("listings"))
        .filter(F.col("listings") > 1)
        .drop("listings")
    )
    is_duplicate = F.coalesce(F.col("turn") > F.col("first_turn"), F.lit(False))
    lots_df = _with_hub(lookup_join(lots_df, duplicates, dedup_keys), site_keys)
    lots_df = lots_df.withColumns(
        {"repeat": is_duplicate, "shared": ~is_duplicate & F.col("hub").isNotNull()}
    ).drop("first_turn")
    observation = Observation()
    lots_df = materialize(
        lots_df.observe(observation, F.count_if("shared").alias("shared")),
        "lots",
        compact=True,
    )
    # With no shared lots, limit(0) lets the optimizer prune all downstream operations on the links.
    shared_count = observation.get["shared"]
    links = _link_pools(lots_df.filter("shared"), site_keys, shared_count)
    links = materialize(links, "links") if shared_count else links.limit(0)
    lots = PreparedLots(
        lots_df.drop("hub"), links, site_keys, many_links=shared_count > FEW_SHARED_LOTS
    )
    return lots.without_unknown_stock() if unknown_is_empty else lots


def linked_pools(stock: DataFrame) -> DataFrame:
    """Return the ``component`` of each pool that shares a scancode with another pool in its region."""
    lots_df = _with_hub(stock.select("region", "stock_sku", "scancode"), ["region"])
    return _link_pools(
        materialize(lots_df.filter(F.col("hub").isNotNull()), "shared-lots"), ["region"]
    )


def balance_id(seq: str = "lot_seq") -> Column:
    """Build the key that identifies a lot's balance within its region."""
    fallback_id = F.concat(F.lit("lot:"), F.col(seq).cast("string"))
    return F.coalesce(F.concat(F.lit("code:"), F.col("scancode")), fallback_id)


def capacity(stock: Column) -> Column:
    """Return a balance's allocatable units, treating negative stock as zero and null stock as unlimited."""
    return F.greatest(F.coalesce(stock, F.lit(UNLIMITED)), F.lit(0)).cast(WIDE_INTEGER)


def _pool_node() -> Column:
    """Encode the stock SKU as a non-null node ID: prefixed with ``=``, or an empty string if the SKU is null."""
    return F.coalesce(F.concat(F.lit("="), F.col("stock_sku")), F.lit(""))


def _with_hub(rows: DataFrame, site_keys: Sequence[str]) -> DataFrame:
    """Add ``hub``, the minimum pool node ID for each scancode that appears in multiple pools."""
    hubs = (
        rows.filter(F.col("scancode").isNotNull())
        .groupBy("scancode", *site_keys)
        .agg(F.min(_pool_node()).alias("hub"), F.max(_pool_node()).alias("last_pool"))
        .filter(F.col("hub") != F.col("last_pool"))
        .drop("last_pool")
    )
    return lookup_join(rows, hubs, ["scancode", *site_keys])


def _link_pools(
    shared: DataFrame, site_keys: Sequence[str], max_edges: int | None = None
) -> DataFrame:
    """Compute each pool's component. Linking only to the hub needs one edge per lot instead of one per pair of pools."""
    edges = shared.select(
        *site_keys, _pool_node().alias("a"), F.col("hub").alias("b")
    ).filter(F.col("a") != F.col("b"))
    stock_sku = F.when(F.col("node") != "", F.substr("node", F.lit(2)))
    components = connected_components(edges, site_keys, max_edges=max_edges)
    return components.select(*site_keys, stock_sku.alias("stock_sku"), "component")
