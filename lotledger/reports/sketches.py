"""Approximate reports based on mergeable sketches and Bloom filters."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.labels import ALL
from lotledger.functions.numbers import is_finite
from lotledger.functions.routing import NO_REGION, route_by_prefix
from lotledger.operators.relational import lookup_join, union_all
from lotledger.operators.shipments import PARCEL_KEY
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.storage.store import Store

# Sketches with 2**14 entries estimate distinct counts with a standard error below 1%.
_LOG2_SKETCH_SIZE = 14
# Quantiles have a relative rank error of at most 1/2000.
_QUANTILE_ACCURACY = 2_000
# This many counters keeps the frequency error below 0.04% of the total row count.
_FREQUENCY_COUNTERS = 10_000
# Three parcels per 64-bit word, at seven bits each, give a false positive rate of about 0.2%.
_PARCELS_PER_WORD, _BITS_PER_PARCEL = 3, 7
_WORDS_PER_SHARD = 1 << 16

FILTER_SETTING = "spark.lotledger.filterBytes"
DEFAULT_FILTER_BYTES = 64 << 20


def build_order_sketches(
    shipments: DataFrame, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Build a HyperLogLog sketch of shipped ``orders`` per region and month. Sketches from later loads can be appended."""
    region = route_by_prefix(F.col("fc"), rules, otherwise=NO_REGION)
    month = F.date_format(F.col("shipped_at").cast("date"), "yyyy-MM")
    return (
        shipments.dropna(subset=["order_id", "shipped_at"])
        .groupBy(region.alias("region"), month.alias("ship_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg(_order_hash(), _LOG2_SKETCH_SIZE).alias("orders"),
        )
    )


def estimate_distinct_orders(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct orders per region and month, with subtotals and a grand total."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("orders"))
    return (
        sketches.cube("region", "ship_month")
        .agg(F.sum("line_count").alias("line_count"), estimate.alias("orders_estimate"))
        .fillna(ALL, ["region", "ship_month"])
    )


def estimate_order_overlap(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each pair of tables, use theta sketches to estimate the distinct orders in each and in their intersection."""
    sketch = F.theta_sketch_agg(_order_hash(), _LOG2_SKETCH_SIZE)
    sketches = union_all(
        df.filter(F.col("order_id").isNotNull()).agg(sketch.alias(name))
        for name, df in tables.items()
    )
    pairs = [
        F.struct(
            F.lit(a).alias("table_a"),
            F.lit(b).alias("table_b"),
            F.theta_sketch_estimate(a).alias("orders_a"),
            F.theta_sketch_estimate(b).alias("orders_b"),
            F.theta_sketch_estimate(F.theta_intersection(a, b)).alias("orders_both"),
        )
        for a, b in combinations(sorted(tables), 2)
    ]
    return sketches.agg(*[F.max(name).alias(name) for name in tables]).select(
        F.inline(F.array(*pairs))
    )


def _order_hash() -> Column:
    """Hash the order ID, because sketches ignore empty strings and those are valid IDs."""
    return F.xxhash64("order_id")


def estimate_discount_quantiles(
    lines: DataFrame, percentiles: tuple[int, ...] = (1, 10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the discount rate (discount / gross value) per region."""
    rate = F.col("discount") / F.col("gross")
    quantiles = F.percentile_approx(
        rate, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    rate_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "rates")
    return (
        lines.filter((F.col("gross") > 0) & is_finite(F.col("gross")))
        .groupBy("region")
        .agg(F.count("*").alias("line_count"), quantiles.alias("rates"))
        .select(
            "*", F.explode(rate_by_percentile).alias("percentile_no", "rate_estimate")
        )
        .select("region", "percentile_no", "line_count", "rate_estimate")
    )


def estimate_frequent_listings(
    shipments: DataFrame, rules: BillingRules = DEFAULT_RULES, support: float = 0.0045
) -> DataFrame:
    """Estimate which listings make up at least a ``support`` fraction of their region's lines, using a fixed-size sketch."""
    top_k = F.call_function(
        "approx_top_k",
        F.col("sku"),
        F.lit(int(2 / support)),
        F.lit(_FREQUENCY_COUNTERS),
    )
    return (
        shipments.select(route_by_prefix(F.col("fc"), rules).alias("region"), "sku")
        .dropna()
        .groupBy("region")
        .agg(F.count("*").alias("region_lines"), top_k.alias("most"))
        .select("*", F.inline("most").alias("sku", "lines_estimate"))
        .filter(F.col("lines_estimate") >= support * F.col("region_lines"))
        .select("region", "sku", "region_lines", "lines_estimate")
    )


def publish_history_filter(billed: DataFrame, store: Store) -> None:
    """Build and publish a Bloom filter of the billing history.

    All bits for a parcel fall in one 64-bit word, so the filter can be built with an aggregation. It is stored as
    shards of consecutive words and takes under three bytes per history row.
    """
    num_words = 1 + billed.count() // _PARCELS_PER_WORD
    zero_masks = store.spark.range(num_words).select(
        F.col("id").alias("word"), F.lit(0).cast("bigint").alias("mask")
    )
    masks = (
        _with_filter_bits(billed, num_words).select("word", "mask").union(zero_masks)
    )
    bits = masks.groupBy("word").agg(F.bit_or("mask").alias("bits"))
    shards = bits.groupBy(F.floor(F.col("word") / _WORDS_PER_SHARD).alias("shard")).agg(
        _collect_sorted_bits("word").alias("bits")
    )
    size_df = store.spark.range(1, numPartitions=1).select(
        F.lit(num_words).alias("words")
    )
    with store.publish() as version:
        version.write_all(filter_shards=shards, filter_size=size_df)


def screen_shipments(shipments: DataFrame, store: Store) -> DataFrame:
    """Probe the stored Bloom filter to add ``maybe_billed``. False means the shipment is definitely not in its history.

    A filter no larger than ``spark.lotledger.filterBytes`` is sent to every executor to avoid shuffling shipments.
    A larger filter is joined on the word index.
    """
    version = store.latest()
    num_words = version.read("filter_size").first().words
    shards = version.read("filter_shards")
    probes = _with_filter_bits(shipments, num_words)
    if 8 * num_words <= int(
        store.spark.conf.get(FILTER_SETTING, str(DEFAULT_FILTER_BYTES))
    ):
        bloom_filter = shards.agg(F.flatten(_collect_sorted_bits("shard"))).scalar()
        probed = probes.withColumn(
            "bits", F.get(bloom_filter, F.col("word").cast("int"))
        )
    else:
        word_index = (F.col("shard") * _WORDS_PER_SHARD + F.col("pos")).alias("word")
        bits_by_word = shards.select(
            "shard", F.posexplode("bits").alias("pos", "bits")
        ).select(word_index, "bits")
        probed = lookup_join(probes, bits_by_word, ["word"])
    all_bits_set = F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    return probed.select(*shipments.columns, all_bits_set.alias("maybe_billed"))


def _collect_sorted_bits(order_by: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_by, "bits")))["bits"]


def _with_filter_bits(parcels: DataFrame, num_words: int) -> DataFrame:
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    parcels = parcels.withColumn(
        "hash", F.xxhash64(*PARCEL_KEY, *[F.col(name).isNull() for name in PARCEL_KEY])
    )
    # shiftleft uses only the low six bits of the shift distance.
    one = F.lit(1).cast("bigint")
    bits = [
        F.call_function("shiftleft", one, F.hash("hash", F.lit(seed)))
        for seed in range(_BITS_PER_PARCEL)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return parcels.withColumns({"word": F.pmod("hash", F.lit(num_words)), "mask": mask})
