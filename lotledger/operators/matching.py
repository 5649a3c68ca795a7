"""Match claims to supplies in FIFO order without iteration or a cross join.

Cumulative sums map a group's claims, and separately its supplies, to consecutive intervals. A claim consumes
a supply exactly where their intervals overlap, and every overlap begins at the start of a claim or a
supply. A sweep over the sorted start points, tracking the most recent claim and supply, therefore
finds every match. The work grows with the number of claims plus the number of supplies.

Hot groups are matched in two stages. Their claims are range-partitioned into slices, each matched as one
aggregate claim. Each slice then independently distributes its allocated supplies among its own claims.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.numbers import WIDE_INTEGER
from lotledger.operators.relational import non_key_struct, union_all
from lotledger.operators.running import (
    SkewAwareGroups,
    RunningAggregates,
    Scan,
    with_range_slice,
)
from lotledger.storage.scratch import materialize

# Sentinel for unlimited supply: 10^7 times the largest claim, but small enough to sum 10^12 times without overflow.
UNLIMITED = Decimal(10**26)


def match_fifo(
    claims: DataFrame, supplies: DataFrame, groups: SkewAwareGroups
) -> DataFrame:
    """Match claims to supplies in FIFO order within each group.

    Both inputs have the group keys, a sortable ``turn`` that is unique within a group, and ``units``:
    positive for claims and non-negative for supplies. Rows in hot groups are read more than once.

    Returns the keys, the other input columns as the structs ``claim`` and ``supply``, ``units`` and
    ``unmet``. There is one row per matched claim and supply, with the units allocated
    (0 if the supply was empty to begin with). A claim's shortfall is an additional row, with ``unmet``
    set to true and the group's last supply, which is null if the group has none.
    """
    (claims, hot_claims), (supplies, hot_supplies) = groups.split(claims), groups.split(
        supplies
    )
    matches = _match_groups(claims, supplies, SkewAwareGroups(groups.keys))
    if hot_claims is not None:
        matches = matches.unionByName(
            _match_by_slices(hot_claims, hot_supplies, groups.keys)
        )
    return matches.withColumn("units", F.col("units").cast("bigint"))


def _match_by_slices(
    claims: DataFrame, supplies: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match hot groups in two stages. Slicing only bounds the claim count, so both stages check supplies for skew."""
    claims = with_range_slice(claims, [*keys, "turn"], "slice")
    slice_totals = claims.groupBy(*keys, F.col("slice").alias("turn")).agg(
        F.sum(_to_wide_integer("units")).alias("units")
    )
    slice_supplies = _match_groups(
        materialize(slice_totals, "slices"),
        supplies,
        SkewAwareGroups.measure(supplies, keys),
    ).select(
        *keys,
        F.col("claim.turn").alias("slice"),
        F.struct("unmet", "supply.turn").alias("turn"),
        "units",
        "supply",
        "unmet",
    )
    slice_supplies = materialize(slice_supplies, "portions")
    matches = _match_groups(
        claims,
        slice_supplies,
        SkewAwareGroups.measure(slice_supplies, ["slice", *keys]),
    )
    return matches.select(*keys, "claim", "supply.supply", "units", "supply.unmet")


def _match_groups(
    claims: DataFrame, supplies: DataFrame, groups: SkewAwareGroups
) -> DataFrame:
    keys = groups.keys
    entries = union_all(
        [
            claims.select(*keys, non_key_struct(claims, keys).alias("claim")),
            supplies.select(*keys, non_key_struct(supplies, keys).alias("supply")),
        ]
    )
    return groups.apply(
        entries,
        lambda df, scan: _interval_overlaps(
            _assign_intervals(df, keys, scan), keys, scan
        ),
    )


def _assign_intervals(entries: DataFrame, keys: Sequence[str], scan: Scan) -> DataFrame:
    """Compute each entry's interval from running totals. Supplies sort first, so claim rows carry the total supply."""
    is_claim = F.col("claim").isNotNull()
    running_totals = RunningAggregates(
        keys,
        order=[is_claim, "supply.turn", "claim.turn"],
        sums={
            "claimed": _to_wide_integer("claim.units"),
            "supplied": _to_wide_integer("supply.units"),
        },
        latest={"last_supply": F.col("supply")},
    )
    end = F.coalesce("claimed", "supplied")
    excess_demand = F.col("claimed") - F.coalesce("supplied", F.lit(0))
    return scan(entries, running_totals).select(
        *keys,
        "claim",
        "supply",
        (end - F.coalesce("claim.units", "supply.units")).alias("start"),
        end.alias("end"),
        F.when(excess_demand > 0, F.least("claim.units", excess_demand)).alias(
            "shortfall"
        ),
        F.when(excess_demand > 0, F.col("last_supply")).alias("last_supply"),
    )


def _interval_overlaps(
    intervals: DataFrame, keys: Sequence[str], scan: Scan
) -> DataFrame:
    """Emit the overlap that begins at each interval's start, and each claim's shortfall."""
    is_supply = F.col("supply").isNotNull()
    forward_fill = RunningAggregates(
        keys,
        order=["start", is_supply, "supply.turn"],
        latest={
            "open_claim": F.col("claim"),
            "claim_end": F.when(~is_supply, F.col("end")),
            "open_supply": F.col("supply"),
            "supply_end": F.when(is_supply, F.col("end")),
        },
    )
    start, is_unmet = F.col("start"), F.col("unmet")
    has_overlap = (F.col("claim_end") > start) & (
        is_supply | (F.col("supply_end") > start)
    )
    overlap_units = F.least("claim_end", "supply_end") - start
    return (
        scan(intervals, forward_fill)
        .withColumn("unmet", F.explode(F.lit([False, True])))
        .filter(F.when(is_unmet, F.col("shortfall").isNotNull()).otherwise(has_overlap))
        .select(
            *keys,
            F.col("open_claim").alias("claim"),
            F.when(is_unmet, F.col("last_supply"))
            .otherwise(F.col("open_supply"))
            .alias("supply"),
            F.when(is_unmet, F.col("shortfall"))
            .otherwise(overlap_units)
            .alias("units"),
            "unmet",
        )
    )


def _to_wide_integer(col_name: str) -> Column:
    return F.col(col_name).cast(WIDE_INTEGER)
