"""Build a single product catalogue and its change history from the product sheets of many data folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.labels import first_matching_label
from lotledger.operators.products import deduplicate_listings
from lotledger.operators.relational import keep_first, keep_last, lookup_join, union_all
from lotledger.operators.running import with_row_number
from lotledger.sources.inbox import Inbox
from lotledger.sources.layouts import PRODUCTS
from lotledger.sources.tables import Inputs
from lotledger.storage.scratch import materialize
from lotledger.storage.store import Store

# Orders a listing's entries from oldest to newest.
_RECENCY_ORDER = ("modified_at", "path")


def _mapping_struct() -> Column:
    """Return a listing's pack size and stock SKU as a struct, so the fields are compared null-safely."""
    return F.struct("moq", "stock_sku")


def extract_catalogue_entries(files: Inputs) -> DataFrame:
    """Return the first valid row for each listing in each product sheet."""
    valid_rows = (
        Inbox(files, [PRODUCTS]).accepted(PRODUCTS).filter(F.col("sku").isNotNull())
    )
    return keep_first(
        valid_rows.select(*_RECENCY_ORDER, "row_no", *PRODUCTS.columns),
        ["sku", "path"],
        ["row_no"],
    ).drop("row_no")


def upsert_catalogue(entries: DataFrame, products: DataFrame, store: Store) -> None:
    """Upsert entries into the stored ``catalogue``, which is seeded with the first row per listing in ``products``.

    Each listing records the modification time and path of its source sheet, so stale sheets are ignored
    and the upsert is idempotent and order-independent.
    """
    with store.publish() as version:
        if version.number:
            existing = store.read("catalogue")
        else:
            existing = deduplicate_listings(products).withColumn(
                "initial", _mapping_struct()
            )
        latest_entry = F.max_by(
            F.struct("moq", "stock_sku", *_RECENCY_ORDER), F.struct(*_RECENCY_ORDER)
        )
        merged = (
            union_all([existing, entries])
            .groupBy("sku")
            .agg(latest_entry.alias("newest"), F.max("initial").alias("initial"))
        )
        version.write("catalogue", merged.select("sku", "newest.*", "initial"))


def read_catalogue(store: Store) -> DataFrame:
    """Read the catalogue, with each listing's change type relative to the initial load as ``outcome``."""
    outcome_conditions = {
        "inserted": F.col("initial").isNull(),
        "updated": F.col("initial") != _mapping_struct(),
    }
    return store.read("catalogue").select(
        "sku",
        "moq",
        "stock_sku",
        first_matching_label(outcome_conditions, "unchanged").alias("outcome"),
    )


def build_mapping_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a listing's pack size and stock SKU.

    The previous entry and next version are found by self-joins on consecutive row numbers. Unlike ``lag``
    and ``lead``, this avoids partition skew when a listing appears in every sheet.
    """
    observations = materialize(
        keep_last(entries, ["sku", "modified_at"], ["path"]).drop("path"), "sightings"
    )
    observations = materialize(
        with_row_number(observations, ["sku"], ["modified_at"], "place"), "sightings"
    )
    previous_mappings = observations.select(
        "sku", (F.col("place") + 1).alias("place"), _mapping_struct().alias("previous")
    )
    changes = lookup_join(observations, previous_mappings, ["sku", "place"]).filter(
        ~_mapping_struct().eqNullSafe(F.col("previous"))
    )
    # Add a sentinel row after each listing's last entry so its final version has a successor to join to.
    sentinels = observations.groupBy("sku").agg((F.max("place") + 1).alias("place"))
    boundaries = materialize(
        union_all([changes.drop("previous"), sentinels]), "version-starts"
    )
    boundaries = with_row_number(boundaries, ["sku"], ["place"], "version_no")

    next_boundaries = boundaries.select(
        "sku",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("modified_at").alias("valid_to"),
        F.col("place").alias("next_place"),
    )
    return lookup_join(
        boundaries, next_boundaries, ["sku", "version_no"], "inner"
    ).select(
        "sku",
        F.col("version_no").cast("int"),
        "moq",
        "stock_sku",
        F.col("modified_at").alias("valid_from"),
        "valid_to",
        (F.col("next_place") - F.col("place")).alias("sightings"),
    )
