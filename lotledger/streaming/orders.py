"""Stream the order report to maintain the latest version of each item and to price shipments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.concurrency import run_concurrently
from lotledger.functions.money import net_amount
from lotledger.operators.orders import VERSION_ORDER, priced_lines
from lotledger.operators.relational import lookup_join, union_all
from lotledger.operators.shipments import ITEM_KEY, has_item_key
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.storage.buckets import build_bucket_filter
from lotledger.storage.store import Version
from lotledger.streaming.runner import Sink


def maintain_order_items(order_lines: DataFrame, sink: Sink) -> DataFrame:
    """Upsert the latest version of each item into ``order_items``. Rows without a key go to ``quarantine``."""
    lines = order_lines.withColumn("net_amt", net_amount())
    value_columns = ("seq", "status", "qty", "net_amt")
    items = (
        lines.filter(has_item_key())
        .groupBy(*ITEM_KEY)
        .agg(
            F.max_by(F.struct(*value_columns), F.struct(*VERSION_ORDER)).alias(
                "newest"
            ),
            F.count("*").alias("versions"),
        )
        .select(*ITEM_KEY, "newest.*", "versions")
    )
    # Rows without a key bypass the aggregation, but stay in the query so that both tables are published together.
    items = union_all(
        [items, lines.filter(~has_item_key()).select(*ITEM_KEY, *value_columns)]
    )

    def write_batch(batch: DataFrame, version: Version) -> None:
        changes = sink.stage(batch)
        version.upsert("order_items", changes.filter(has_item_key()), ITEM_KEY)
        version.write("quarantine", changes.filter(~has_item_key()).drop("versions"))

    sink.run(items, write_batch, mode="update")
    return sink.store.read_upserted("order_items", ITEM_KEY)


def price_shipments(
    shipments: DataFrame,
    order_lines: DataFrame,
    sink: Sink,
    rules: BillingRules = DEFAULT_RULES,
    within_hours: int = 72,
) -> DataFrame:
    """Join shipments to priced order lines of the same item at most ``within_hours`` apart, appending to ``prices``.

    Either side may arrive arbitrarily late, so both are retained indefinitely. They are stored in tables rather
    than streaming state so that a batch reads only its own orders' buckets and its joins can split a skewed key.
    ``unmatched`` tracks the shipments still ``waiting`` for a match, which are returned with a null price.
    """
    store = sink.store
    tolerance = F.make_dt_interval(hours=F.lit(within_hours))
    shipment_key = ["order_id", "shipment_seq"]
    line_key = ["order_id", "line_seq"]
    shipment_stream = shipments.select(
        F.col("seq").alias("shipment_seq"), *ITEM_KEY, "shipped_at"
    )
    line_stream = priced_lines(order_lines, rules).select(
        F.col("seq").alias("line_seq"), *ITEM_KEY, "updated_at", "net_amt"
    )
    line_stream = line_stream.dropna(subset=[*ITEM_KEY, "updated_at"])

    # Adding a time bin to the join key avoids comparing rows of the same item that are far apart in time.
    def to_time_bin(timestamp: Column) -> Column:
        hours = F.timestamp_diff(
            "HOUR", F.lit("0001-01-01").cast("timestamp_ntz"), timestamp
        )
        return F.floor(hours / (2 * within_hours + 1))

    def range_join(shipments_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        lower_bound = F.col("shipped_at") - tolerance
        upper_bound = F.col("shipped_at") + tolerance
        shipments_df = shipments_df.withColumn(
            "period",
            F.explode(F.sequence(to_time_bin(lower_bound), to_time_bin(upper_bound))),
        )
        joined = shipments_df.join(
            lines_df.withColumn("period", to_time_bin(F.col("updated_at"))),
            [*ITEM_KEY, "period"],
        )
        joined = joined.filter(F.col("updated_at").between(lower_bound, upper_bound))
        return joined.select("shipment_seq", "line_seq", *ITEM_KEY, "net_amt")

    def write_batch(batch: DataFrame, version: Version) -> None:
        batch = sink.stage(batch)
        new_shipments = batch.filter(F.isnotnull("shipment_seq")).select(
            *shipment_stream.columns
        )
        valid_shipments = new_shipments.dropna()
        new_lines = batch.filter(F.isnotnull("line_seq")).select(*line_stream.columns)
        matches = [range_join(valid_shipments, new_lines)]
        unmatched = [new_shipments.withColumn("is_new", F.lit(True))]
        if version.number:
            bucket_filter = build_bucket_filter(batch, "order_id")
            matches.append(
                range_join(
                    valid_shipments,
                    store.read_upserted("offers", line_key, bucket_filter),
                )
            )
            matches.append(
                range_join(
                    store.read_upserted("shipments", shipment_key, bucket_filter),
                    new_lines,
                )
            )
            unmatched.append(
                store.read_upserted("unmatched", shipment_key, bucket_filter).filter(
                    "waiting"
                )
            )
        version.write("prices", union_all(matches))

        match_counts = (
            version.read("prices")
            .groupBy("shipment_seq")
            .agg(F.count("*").alias("prices"))
        )
        unmatched = lookup_join(
            union_all(unmatched), match_counts, ["shipment_seq"]
        ).withColumn("waiting", F.isnull("prices"))
        status_changes = unmatched.filter(
            F.col("waiting") == F.isnotnull("is_new")
        ).select("shipment_seq", *ITEM_KEY, "waiting")
        run_concurrently(
            store.spark,
            lambda: version.upsert("unmatched", status_changes, shipment_key),
            lambda: version.upsert("shipments", valid_shipments, shipment_key),
            lambda: version.upsert("offers", new_lines, line_key),
        )

    sink.run(union_all([shipment_stream, line_stream]), write_batch)
    pending_shipments = (
        store.read_upserted("unmatched", shipment_key).filter("waiting").drop("waiting")
    )
    return union_all([store.read_appended("prices"), pending_shipments])
