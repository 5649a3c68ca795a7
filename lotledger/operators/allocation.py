"""Allocate stock lots to demand in FIFO order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.concurrency import run_concurrently
from lotledger.functions.numbers import sum_where
from lotledger.operators.lots import PreparedLots, balance_id, capacity, prepare_lots
from lotledger.operators.matching import match_fifo
from lotledger.operators.relational import SortOrder, lookup_join, sort_key, union_all
from lotledger.operators.running import (
    SkewAwareGroups,
    estimate_group_sizes,
    get_hot_group_threshold,
)
from lotledger.operators.shared_lots import (
    get_component_row_limit,
    allocate_shared_lots,
)
from lotledger.operators.shipments import ITEM_KEY
from lotledger.storage.scratch import materialize

ALLOCATION_COLUMNS = (
    *ITEM_KEY,
    "region",
    "stock_sku",
    "qty",
    "lot_seq",
    "shortage",
    "scancode",
    "mrp",
    "allocated",
)


@dataclass(frozen=True)
class SkewProfile:
    """The pools and components that are too large for one task. Also valid for any subset of the same demand."""

    pools: SkewAwareGroups
    components: SkewAwareGroups

    @classmethod
    def measure(cls, claims: DataFrame, lots: PreparedLots) -> SkewProfile:
        """Estimate pool and component sizes from a single sample."""
        component_keys = ["component", *lots.site]
        row_count = F.col("_rows")
        pool_limit = get_hot_group_threshold(claims.sparkSession)
        component_limit = get_component_row_limit(claims.sparkSession)
        pool_rows = claims.select(*lots.pool).union(lots.rows.select(*lots.pool))
        pool_sizes = estimate_group_sizes(
            pool_rows, lots.pool, min(pool_limit, component_limit)
        )
        hot_pool_count, total_rows = pool_sizes.agg(
            F.count_if(row_count > pool_limit), sum_where(row_count)
        ).first()
        hot_pools = (
            materialize(pool_sizes.filter(row_count > pool_limit), "large-groups")
            if hot_pool_count
            else None
        )
        component_sizes = (
            lookup_join(pool_sizes, lots.links, lots.pool, "inner")
            .groupBy(*component_keys)
            .agg(sum_where(row_count).alias("_rows"))
        )
        oversized = component_sizes.filter(row_count > component_limit)
        within_limit = total_rows <= component_limit or oversized.isEmpty()
        oversized = None if within_limit else materialize(oversized, "large-groups")
        return cls(
            SkewAwareGroups(lots.pool, hot_pools),
            SkewAwareGroups(component_keys, oversized),
        )


@dataclass(frozen=True)
class Allocation:
    """The result of :func:`allocate`.

    Attributes:
        lines: the demand columns plus ``lot_seq``, ``shortage``, ``scancode``, ``mrp``, ``allocated`` and
            the ``opening`` stock of the lot's balance. Each demand row has one line per lot allocated to it.
            Unmet demand produces a shortage line on the pool's last lot, with a negative ``allocated``. Demand
            whose pool has no lots produces a single line for its full quantity, with null lot columns.
        shares: the allocation of shared balances across pools.
        lots: the prepared lots used for the allocation.
        sizes: the skew profile used to partition the work.
    """

    lines: DataFrame
    shares: DataFrame
    lots: PreparedLots
    sizes: SkewProfile

    @property
    def balances(self) -> DataFrame:
        """The ``drawn`` and ``remaining`` units of each accessed balance. A null ``remaining`` means unlimited.

        A shared balance is included even if nothing was drawn, since the first access sets its opening stock.
        """
        fulfilled_lines = self.lines.filter(
            F.col("lot_seq").isNotNull() & ~F.col("shortage")
        )
        drawn = sum_where("allocated")
        return (
            union_all([fulfilled_lines, self.shares])
            .groupBy(balance_id().alias("balance_id"), *self.lots.site)
            .agg(drawn.alias("drawn"), (F.max("opening") - drawn).alias("remaining"))
        )

    def closing_stock(self, stock: DataFrame) -> DataFrame:
        """Return the stock rows with the units ``drawn`` from their balance and their ``closing`` stock."""
        drawn_balances = self.balances.filter(F.col("drawn") > 0)
        joined_df = lookup_join(
            stock.withColumn("balance_id", balance_id("seq")),
            drawn_balances,
            self.lots.balance,
        )
        closing = F.when(F.col("drawn").isNull(), F.col("stock")).otherwise(
            F.col("remaining")
        )
        return joined_df.select(
            *stock.columns,
            F.coalesce("drawn", F.lit(0)).alias("drawn"),
            closing.alias("closing"),
        )

    def stored(self) -> Allocation:
        """Return a copy with ``lines`` materialized, to avoid recomputation on repeated reads."""
        return replace(self, lines=materialize(self.lines, "lines", compact=True))


def filter_servable_demand(demand: DataFrame, need: str = "qty") -> DataFrame:
    """Keep the demand rows that have a region and a positive quantity."""
    return demand.filter(F.col("region").isNotNull() & (F.col(need) > 0))


def is_only_line(need: str = "qty") -> Column:
    """Check whether a line is the only one for its demand row. A row's line quantities are nonzero and total ``need``."""
    return F.abs("allocated") == F.col(need)


def allocate_stock(
    demand: DataFrame,
    stock: DataFrame,
    demand_order: SortOrder = ITEM_KEY,
    lot_order: SortOrder = (),
    scope: Sequence[str] = (),
    need: str = "qty",
    available: str = "stock",
    scancode: str = "scancode",
) -> Allocation:
    """Materialize the demand, prepare the lots and run :func:`allocate`. The last three arguments are column names."""
    stock = stock.withColumns({"stock": F.col(available), "scancode": F.col(scancode)})
    materialized_demand, lots = run_concurrently(
        demand.sparkSession,
        lambda: materialize(demand, "demand"),
        lambda: prepare_lots(stock, lot_order, scope),
    )
    return allocate(materialized_demand, lots, demand_order, need)


def allocate(
    demand: DataFrame,
    lots: PreparedLots,
    demand_order: SortOrder = ITEM_KEY,
    need: str = "qty",
    skew: SkewProfile | None = None,
) -> Allocation:
    """Allocate stock to the demand rows that have a region and a positive ``need``, in ``demand_order``.

    Each row consumes the lots of its pool in order until its quantity is met, limited by each lot's
    balance. A balance's opening stock comes from the first lot through which it is accessed.

    ``demand`` must contain the pool key columns. It is read more than once, so it should be materialized.
    ``demand_order`` must be unique within a region. ``skew`` is estimated if not provided.
    """
    claims = filter_servable_demand(demand, need).withColumns(
        {"turn": sort_key(demand_order), "units": F.col(need).cast("bigint")}
    )
    skew = skew or SkewProfile.measure(claims, lots)
    shares = materialize(
        allocate_shared_lots(claims, lots, skew.pools, skew.components), "shares"
    )

    unshared_supplies = lots.rows.filter(~F.col("shared")).withColumns(
        {
            "share": F.when(~F.col("repeat"), capacity(F.col("stock"))),
            "opening": F.col("stock"),
        }
    )
    shared_supplies = lookup_join(
        lots.rows.filter("shared"), shares.drop("scancode"), ["lot_seq", *lots.site]
    )
    supplies = unshared_supplies.unionByName(shared_supplies).select(
        *lots.pool,
        "turn",
        F.coalesce("share", F.lit(0)).alias("units"),
        "lot_seq",
        "scancode",
        "mrp",
        "opening",
    )

    is_shortage = F.col("unmet") & (
        F.col("supply").isNotNull() | F.lit(lots.unknown_is_empty)
    )
    lines = (
        match_fifo(claims, supplies, skew.pools)
        .filter(F.col("units") > 0)
        .select(
            *[
                name if name in lots.pool else F.col("claim")[name].alias(name)
                for name in demand.columns
            ],
            "supply.lot_seq",
            is_shortage.alias("shortage"),
            "supply.scancode",
            "supply.mrp",
            F.when(is_shortage, -F.col("units"))
            .otherwise(F.col("units"))
            .alias("allocated"),
            "supply.opening",
        )
    )
    return Allocation(lines, shares, lots, skew)
