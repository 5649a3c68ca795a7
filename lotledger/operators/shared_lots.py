"""Allocate balances that are shared by multiple pools.

Once each pool's share of each shared balance is known, the pools are independent and can be
allocated like any others. The shares depend on how the pools' demand interleaves:

* A connected component known to be within the size limit is solved sequentially in one task.
* A larger one is solved by distributed iteration. Each pool is allocated from its current shares
  alone, the visits to each balance (withdrawals and exits) are validated against its actual stock,
  and the shares are corrected. Each iteration fixes the earliest invalid visit and preserves
  everything before it, so the process converges to the exact result. The iteration count depends
  on the longest chain of balances that spill demand into one another, not on the row count. A run
  of balances that pools list in the same order counts as one link of that chain, regardless of
  its length, and a component is excluded from further iterations as soon as it converges.
"""

import logging
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import chain, count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lotledger.functions.numbers import WIDE_INTEGER
from lotledger.operators.lots import PreparedLots, capacity
from lotledger.operators.matching import match_fifo
from lotledger.operators.relational import (
    lookup_join,
    repartition_across_cores,
    union_all,
    has_multiple_values,
)
from lotledger.operators.running import SkewAwareGroups, with_row_number, running_sums
from lotledger.storage.scratch import materialize, scratch_folder

log = logging.getLogger(__name__)

COMPONENT_SETTING = "spark.lotledger.componentRows"
DEFAULT_COMPONENT_ROWS = 1_000_000

_BATCH_ROWS = 10_000


def get_component_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(COMPONENT_SETTING, str(DEFAULT_COMPONENT_ROWS)))


def allocate_shared_lots(
    claims: DataFrame,
    lots: PreparedLots,
    pools: SkewAwareGroups,
    components: SkewAwareGroups,
) -> DataFrame:
    """Compute each pool's share of every shared balance that its demand reaches.

    ``claims`` has the pool keys, ``units`` and a ``turn`` that is unique within the region. Returns the site
    keys, ``lot_seq``, ``scancode``, the pool's ``share``, and ``opening``: the stock of the first lot through
    which any pool accessed the balance.
    """
    supplies = lots.rows.where(~F.col("repeat")).select(
        *lots.pool,
        F.col("turn").alias("lot_turn"),
        capacity(F.col("stock")).alias("units"),
        "lot_seq",
        "scancode",
        "stock",
        "shared",
    )
    entries = union_all(
        [supplies, claims.select(*lots.pool, "turn", F.col("units").alias("need"))]
    )
    bounded, oversized = components.split(lots.linked(entries))
    shares = _solve_sequentially(bounded, lots)
    if oversized is None:
        return shares
    return shares.unionByName(
        _solve_iteratively(materialize(oversized, "large-components"), lots, pools)
    )


def _solve_sequentially(entries: DataFrame, lots: PreparedLots) -> DataFrame:
    component_keys = ["component", *lots.site]
    schema = entries.select(
        *lots.site,
        "lot_seq",
        "scancode",
        F.col("units").alias("share"),
        F.col("stock").alias("opening"),
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            _iter_entries(batch, component_keys) for batch in batches
        )
        shares = chain.from_iterable(
            _allocate_component(group) for _, group in groupby(records, itemgetter(0))
        )
        while chunk := list(islice(shares, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_entries = repartition_across_cores(
        entries, component_keys
    ).sortWithinPartitions(*component_keys, F.isnull("shared"), "lot_turn", "turn")
    return sorted_entries.drop("lot_turn", "turn").mapInArrow(
        allocate_partition, schema
    )


def _iter_entries(
    batch: pa.RecordBatch, component_keys: Sequence[str]
) -> Iterator[tuple]:
    """Yield (component, stock SKU, demand, lot or ``None``) per row. Only the few lot rows are converted to dicts."""
    lots = iter(batch.filter(batch["need"].is_null()).to_pylist())
    keys = (
        batch.select([*component_keys, "stock_sku"])
        .to_pandas(integer_object_nulls=True)
        .itertuples(False, None)
    )
    for key, demand in zip(keys, batch["need"].fill_null(0).to_numpy().tolist()):
        yield key[:-1], key[-1], demand, None if demand else next(lots)


def _allocate_component(records: Iterator[tuple]) -> list[dict]:
    """Allocate a component's demand from a FIFO queue of lots per pool. Lots must precede demand in ``records``."""
    queues = defaultdict(deque)
    opening_lots = {}
    visited_lots = {}
    for _, stock_sku, demand, new_lot in records:
        queue = queues[stock_sku]
        if new_lot:
            queue.append(new_lot | {"units": int(new_lot["units"]), "share": 0})
        while demand and queue:
            lot = balance = queue[0]
            if lot["shared"]:
                balance = opening_lots.setdefault(lot["scancode"], lot)
                visited_lots[lot["lot_seq"]] = lot
            allocated = min(demand, balance["units"])
            balance["units"] -= allocated
            lot["share"] += allocated
            demand -= allocated
            if not balance["units"]:
                queue.popleft()
    return [
        lot | {"opening": opening_lots[lot["scancode"]]["stock"]}
        for lot in visited_lots.values()
    ]


def _solve_iteratively(
    entries: DataFrame, lots: PreparedLots, pools: SkewAwareGroups
) -> DataFrame:
    """Merge each run of balances, iterate until the shares converge, then distribute each run's withdrawals to its lots."""
    claims = entries.where(F.isnull("shared")).select(
        *lots.pool, "component", "turn", F.col("need").alias("units")
    )
    supplies = entries.where(F.col("shared").isNotNull()).drop("turn", "need")
    balance_keys = ["scancode", *lots.site]
    run_keys = ["run", *lots.site]
    runs = _find_balance_runs(supplies, lots)
    shared_lots = lookup_join(
        supplies.where("shared"), runs.select(*balance_keys, "run"), balance_keys
    )
    merged = shared_lots.dropna(subset="run").groupBy(
        *lots.pool, "component", "shared", F.col("run").alias("scancode")
    )
    merged = merged.agg(
        *[F.min(name).alias(name) for name in ("lot_turn", "lot_seq")],
        F.sum("units").alias("units"),
    )
    offers = union_all(
        [
            shared_lots.where(F.isnull("run")).drop("run"),
            merged.withColumn("stock", F.col("units")),
        ]
    )
    private_lots = supplies.where(~F.col("shared"))
    visits = _iterate_until_converged(
        claims, private_lots, materialize(offers, "offers"), lots, pools
    )

    run_representatives = runs.where(F.col("scancode") == F.col("run")).select(
        *balance_keys, "run"
    )
    visits = lookup_join(visits, run_representatives, balance_keys)
    withdrawals = visits.where(F.isnotnull("run") & (F.col("units") > 0)).select(
        *run_keys, "stock_sku", "turn", "units"
    )
    matches = match_fifo(
        withdrawals,
        runs,
        SkewAwareGroups.measure(
            withdrawals.select(*run_keys).union(runs.select(*run_keys)), run_keys
        ),
    )
    matches = matches.select(
        *lots.site,
        "claim.stock_sku",
        "claim.turn",
        "supply.scancode",
        "supply.stock",
        "units",
    )
    visits = union_all(
        [matches, visits.where(F.isnull("run")).select(*matches.columns)]
    )
    shares = visits.groupBy(*lots.pool, "scancode").agg(
        F.sum(F.col("units").cast(WIDE_INTEGER)).alias("share")
    )
    opening_stock = visits.groupBy(*balance_keys).agg(
        F.min_by("stock", "turn").cast("bigint").alias("opening")
    )
    shares = lookup_join(
        lookup_join(shares, opening_stock, balance_keys),
        supplies.where("shared"),
        [*lots.pool, "scancode"],
    )
    return shares.select(*lots.site, "lot_seq", "scancode", "share", "opening")


def _find_balance_runs(supplies: DataFrame, lots: PreparedLots) -> DataFrame:
    """Return the shared balances whose lots all agree on the stock, with their ``run`` and their ``turn`` within it.

    A run is a sequence of such balances that the same pools list consecutively and in the same order. It is
    identified by its smallest scancode. Its balances are depleted in order, whichever pool draws on them.
    """
    balance_keys = ["scancode", *lots.site]
    shared_lots = materialize(
        with_row_number(supplies, lots.pool, ["lot_turn"], "place").where("shared"),
        "listings",
    )
    shared_lots = lookup_join(
        shared_lots,
        shared_lots.groupBy(*balance_keys).agg(F.min("place").alias("turn")),
        balance_keys,
    )
    # Within a run, the offsets between the pools' positions are constant. The pattern is a hash of those offsets.
    offset_cols = ("stock_sku", F.isnull("stock_sku"), F.col("place") - F.col("turn"))
    balances = shared_lots.groupBy(*balance_keys, "turn").agg(
        F.struct(
            *[F.bit_xor(F.xxhash64(F.lit(seed), *offset_cols)) for seed in range(2)]
        ).alias("pattern"),
        F.min("stock").alias("stock"),
        has_multiple_values("stock").alias("disputed"),
    )
    balances = materialize(balances.where(~F.col("disputed")), "balances")
    island_keys = ["pattern", "start", *lots.site]
    balances = with_row_number(balances, ["pattern", *lots.site], ["turn"], "number")
    balances = balances.withColumn("start", F.col("turn") - F.col("number"))
    runs = lookup_join(
        balances,
        balances.groupBy(*island_keys).agg(F.min("scancode").alias("run")),
        island_keys,
    )
    return materialize(
        runs.select(
            *balance_keys,
            "run",
            "turn",
            "stock",
            capacity(F.col("stock")).alias("units"),
        ),
        "runs",
    )


def _iterate_until_converged(
    claims: DataFrame,
    private_lots: DataFrame,
    offers: DataFrame,
    lots: PreparedLots,
    pools: SkewAwareGroups,
) -> DataFrame:
    """Return the final visits to the shared balances. Each iteration retains only those of newly converged components."""
    component_keys = ["component", *lots.site]
    converged_visits = []
    previous_folder = None
    active_claims = claims
    active_private_lots = private_lots
    for iteration in count(1):
        with scratch_folder(claims.sparkSession) as folder:
            visits = materialize(
                _compute_lot_visits(active_claims, active_private_lots, offers, pools),
                "visits",
            )
            revised = materialize(_revise_offers(offers, visits, lots), "shares")
        if previous_folder:
            previous_folder.remove()
        unconverged = revised.where("wrong").select(*component_keys).distinct()
        converged_visits.append(
            materialize(
                lookup_join(visits, unconverged, component_keys, "left_anti"),
                "finished-visits",
            )
        )
        invalid_count = revised.where("wrong").count()
        log.info(
            "pass %d over the large components left %d shares to correct",
            iteration,
            invalid_count,
        )
        if not invalid_count:
            folder.remove()
            return union_all(converged_visits)
        next_inputs = claims, private_lots, revised.select(*offers.columns)
        active_claims, active_private_lots, offers = (
            lookup_join(df, unconverged, component_keys, "left_semi")
            for df in next_inputs
        )
        previous_folder = folder


def _compute_lot_visits(
    claims: DataFrame,
    private_lots: DataFrame,
    offers: DataFrame,
    pools: SkewAwareGroups,
) -> DataFrame:
    """Allocate each pool independently and return its withdrawals and exits from shared lots.

    A zero-unit ``exit`` sentinel after each shared lot records the claim that advances past that lot.
    """
    lot_supplies = private_lots.unionByName(offers).withColumn("exit", F.lit(False))
    exit_sentinels = offers.withColumns({"exit": F.lit(True), "units": F.lit(0)})
    supplies = (
        lot_supplies.unionByName(exit_sentinels)
        .withColumn("turn", F.struct("lot_turn", "exit"))
        .drop("lot_turn")
    )
    matches = match_fifo(claims, supplies, pools)
    lot_cols = [
        f"supply.{name}"
        for name in ("component", "lot_seq", "scancode", "stock", "exit")
    ]
    return matches.where(F.col("supply.shared") & ~F.col("unmet")).select(
        *pools.keys, *lot_cols, "claim.turn", "units"
    )


def _revise_offers(
    offers: DataFrame, visits: DataFrame, lots: PreparedLots
) -> DataFrame:
    """Replay each balance's visits in order and set each pool's offer to the units actually available to it.

    A withdrawal is invalid if it exceeds the remaining balance. An exit is invalid if any units remained.
    """
    balance_keys = ["scancode", *lots.site]
    lot_keys = ["lot_seq", *lots.site]
    units = F.col("units").cast(WIDE_INTEGER)
    balances = visits.groupBy(*balance_keys).agg(
        F.min_by("stock", "turn").alias("opening"), F.sum(units).alias("drawn")
    )
    opening_units = capacity(F.col("opening"))

    replayed = lookup_join(
        running_sums(visits, balance_keys, ["turn", "exit"], so_far=units),
        balances,
        balance_keys,
    )
    remaining_units = F.greatest(opening_units - (F.col("so_far") - units), F.lit(0))
    granted = F.when(F.col("exit"), remaining_units).otherwise(
        F.least("units", remaining_units)
    )
    grants = replayed.groupBy(*lot_keys).agg(
        F.sum(granted).alias("granted"),
        F.bool_or("exit").alias("exited"),
        F.bool_or(granted != F.col("units")).alias("wrong"),
    )

    unallocated_units = F.greatest(opening_units - F.col("drawn"), F.lit(0))
    next_offer = (
        F.when(F.col("drawn").isNull(), capacity(F.col("stock")))
        .when(F.col("exited"), F.col("granted"))
        .otherwise(F.coalesce("granted", F.lit(0)) + unallocated_units)
    )
    return lookup_join(
        lookup_join(offers, grants, lot_keys), balances, balance_keys
    ).withColumn("units", next_offer)
