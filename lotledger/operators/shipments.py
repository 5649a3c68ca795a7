"""Select the shipments that have not been billed yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import composite_key
from lotledger.operators.relational import keep_first, lookup_join
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.storage.buckets import IndexedTable

# An item is one listing (SKU) within an order. A parcel is one shipment line of an item.
ITEM_KEY = ("order_id", "sku")
PARCEL_KEY = ("order_id", "sku", "qty", "fc")


def has_item_key() -> Column:
    return F.col("order_id").isNotNull() & F.col("sku").isNotNull()


def is_excluded(rules: BillingRules = DEFAULT_RULES) -> Column:
    """Return whether the shipment's warehouse is excluded from billing. A null warehouse is not excluded."""
    return F.col("fc").isNotNull() & F.col("fc").isin(*rules.excluded_fcs)


def drop_excluded_warehouses(
    shipments: DataFrame, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    return shipments.filter(~is_excluded(rules))


def drop_already_billed(
    shipments: DataFrame,
    billed: DataFrame,
    rules: BillingRules = DEFAULT_RULES,
    scope: Sequence[str] = (),
    by_item: bool = False,
) -> DataFrame:
    """Drop shipments that come from an excluded warehouse or match a row in the billing history.

    With ``by_item``, only shipments with a non-null item key are returned, partitioned by that key. This saves
    a shuffle for callers that go on to group or join by item.
    """
    shipments = drop_excluded_warehouses(
        shipments.filter(has_item_key()) if by_item else shipments, rules
    )
    if not by_item or rules.match_by_composite_key:
        return _join_history(shipments, billed, rules, scope, "left_anti")
    item_keys = [*ITEM_KEY, *scope]
    parcel = F.struct("qty", "fc")
    history = billed.groupBy(*item_keys).agg(F.collect_set(parcel).alias("_billed"))
    is_new = F.isnull("_billed") | ~F.array_contains("_billed", parcel)
    return (
        shipments.join(history, item_keys, "left")
        .filter(is_new)
        .select(*shipments.columns)
    )


def mark_already_billed(
    shipments: DataFrame,
    billed: DataFrame,
    rules: BillingRules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add an ``in_history`` flag that is true for shipments matching a row in the billing history."""
    return _join_history(shipments, billed, rules, scope, "left").fillna(
        False, ["in_history"]
    )


class BillingHistory:
    """The billing history, indexed once for jobs that check many small batches against it."""

    def __init__(self, billed: DataFrame, rules: BillingRules = DEFAULT_RULES) -> None:
        self._rules = rules
        parcels, self._keys = _with_match_keys(billed, rules, ())
        self._parcels = IndexedTable(
            parcels.select(*self._keys).distinct(), self._keys[0]
        )

    def drop_from(self, shipments: DataFrame) -> DataFrame:
        """Apply the same filter as :func:`drop_already_billed`. ``shipments`` is read more than once."""
        keyed_shipments, _ = _with_match_keys(
            drop_excluded_warehouses(shipments, self._rules), self._rules, ()
        )
        return lookup_join(
            keyed_shipments,
            self._parcels.near(keyed_shipments),
            self._keys,
            "left_anti",
        ).drop("_match_key")


def _with_match_keys(
    parcels: DataFrame, rules: BillingRules, scope: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    if rules.match_by_composite_key:
        return parcels.withColumn("_match_key", composite_key(*PARCEL_KEY)), [
            "_match_key",
            *scope,
        ]
    return parcels, [*PARCEL_KEY, *scope]


def _join_history(
    shipments: DataFrame,
    billed: DataFrame,
    rules: BillingRules,
    scope: Sequence[str],
    how: str,
) -> DataFrame:
    (shipments, join_keys), (billed, _) = (
        _with_match_keys(parcels, rules, scope) for parcels in (shipments, billed)
    )
    history = billed.select(*join_keys).distinct().withColumn("in_history", F.lit(True))
    return lookup_join(shipments, history, join_keys, how).drop("_match_key")


def deduplicate_shipments(shipments: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Keep the first record for each ``shipment_id``. All shipments with a null id are kept."""
    has_id = F.col("shipment_id").isNotNull()
    return keep_first(shipments.filter(has_id), ["shipment_id", *scope]).unionByName(
        shipments.filter(~has_id)
    )
