"""Backfill daily billing runs from historical shipments, carrying stock forward from day to day.

Allocating each day in sequence produces the same lines as allocating all demand at once, ordered by day
first. A whole date range is therefore processed as a single allocation instead of one Spark job per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.concurrency import run_concurrently
from lotledger.functions.numbers import wide_sum
from lotledger.operators.allocation import allocate
from lotledger.operators.demand import consolidate
from lotledger.operators.lots import PreparedLots, balance_id
from lotledger.operators.pricing import price_lines
from lotledger.operators.relational import SortOrder, keep_first
from lotledger.operators.shipments import ITEM_KEY, PARCEL_KEY
from lotledger.plans.billing import Billing
from lotledger.storage.buckets import build_bucket_filter
from lotledger.storage.scratch import materialize, scratch_step
from lotledger.storage.store import Store, Version


def backfill(
    run: Billing,
    store: Store,
    end_date: date | None = None,
    rows_per_step: int = 50_000_000,
) -> None:
    """Bill every day after the last completed one through ``end_date``, and append ``lines`` partitioned by ``run_day``.

    Each batch covers as many whole days as fit in ``rows_per_step`` demand rows, and at least one. Its lines and
    closing balances are published together, so a restart resumes from there. Completed days are never
    reprocessed: use ``end_date`` to exclude a day that is still receiving shipments. Items whose unit count
    overflows 64 bits are written to ``quarantine``.
    """
    is_pending = F.lit(True)
    if store.count():
        is_pending &= F.col("run_day") > date.fromisoformat(store.latest().label)
    if end_date:
        is_pending &= F.col("run_day") <= end_date
    items = consolidate(
        get_first_reported_parcels(run.unbilled, run.scope).filter(is_pending),
        by=["run_day", *run.scope],
    )
    demand, lots = run_concurrently(
        store.spark,
        lambda: materialize(run.demand_for(items), "demand"),
        lambda: run.lots,
    )

    batches = _batch_days(
        sorted(demand.groupBy("run_day").count().collect()), rows_per_step
    )
    if len(batches) > 1:
        demand = materialize(
            demand.hint("rebalance", "run_day"),
            "daily-demand",
            partition_by=["run_day"],
        )
    if not batches and not store.count():
        # Publish empty tables so that readers can distinguish an empty result from an incomplete job.
        batches = [[date.min]]
    for days in batches:
        with scratch_step(store.spark), store.publish(days[-1].isoformat()) as version:
            batch_demand = demand.filter(
                F.col("run_day").between(days[0].isoformat(), days[-1].isoformat())
            )
            lines = price_lines(
                allocate_and_save_balances(
                    batch_demand, lots, version, ["run_day", *ITEM_KEY]
                )
            )
            version.write(
                "lines", lines.hint("rebalance", "run_day"), partition_by=["run_day"]
            )
            version.write("quarantine", batch_demand.filter("overflow"))


def _batch_days(
    daily_counts: Sequence[tuple[date, int]], rows_per_step: int
) -> list[list[date]]:
    batches, remaining_capacity = [], 0
    for day, row_count in daily_counts:
        if row_count > remaining_capacity:
            batches.append([])
            remaining_capacity = rows_per_step
        batches[-1].append(day)
        remaining_capacity -= row_count
    return batches


def get_first_reported_parcels(
    shipments: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct parcel on the first day it was reported, summing ``qty`` over that day's duplicates.

    Duplicates on later days are dropped, since a daily run would have found them in the billing history.
    """
    parcel_keys = [*PARCEL_KEY, *scope]
    daily_parcels = shipments.groupBy(
        *parcel_keys, F.col("reported_at").cast("date").alias("run_day")
    ).agg(F.min("seq").alias("seq"), wide_sum("qty").alias("packs"))
    return (
        keep_first(daily_parcels, parcel_keys, ["run_day"])
        .drop("qty")
        .withColumnRenamed("packs", "qty")
    )


def allocate_and_save_balances(
    demand: DataFrame,
    lots: PreparedLots,
    version: Version,
    order: SortOrder,
    need: str = "qty",
) -> DataFrame:
    """Allocate from the stock left in ``lots`` by earlier versions, upsert the new ``balances`` and return the lines."""
    if version.number:
        lots = lots.after(
            version.store.read_upserted(
                "balances", lots.balance, build_bucket_filter(lots.rows, balance_id())
            )
        )
    allocation = allocate(demand, lots, order, need).stored()
    version.upsert("balances", allocation.balances.drop("drawn"), lots.balance)
    return allocation.lines
