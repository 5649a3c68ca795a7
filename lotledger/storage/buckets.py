"""Cluster a table by hash bucket, so that lookups of a few keys skip Parquet pages that can't contain them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.storage.scratch import materialize

BUCKET_COLUMN = "key_bucket"
NUM_BUCKETS = 4_096


def cluster_by_bucket(rows: DataFrame, key: Column | str) -> DataFrame:
    """Add the key's bucket id, then rebalance and sort within partitions by it for writing."""
    return (
        rows.withColumn(BUCKET_COLUMN, _bucket_id(key))
        .hint("rebalance", BUCKET_COLUMN)
        .sortWithinPartitions(BUCKET_COLUMN)
    )


def build_bucket_filter(rows: DataFrame, key: Column | str) -> Column:
    """Build a predicate that prunes a clustered table to the buckets of the keys in ``rows``."""
    bucket_ids = rows.agg(F.collect_set(_bucket_id(key))).first()[0]
    if len(bucket_ids) > NUM_BUCKETS // 2:
        return F.lit(True)
    return F.expr(f"{BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids or [-1]))})")


class IndexedTable:
    """A table materialized once and clustered by bucket, for repeated lookups of a few keys."""

    def __init__(self, rows: DataFrame, key: Column | str) -> None:
        self.key = key
        self.rows = materialize(cluster_by_bucket(rows, key), "indexed")

    def within(self, bucket_filter: Column) -> DataFrame:
        return self.rows.filter(bucket_filter).drop(BUCKET_COLUMN)

    def near(self, rows: DataFrame) -> DataFrame:
        """Prune the table by bucket, returning a superset of the matches for the keys in ``rows``."""
        return self.within(build_bucket_filter(rows, self.key))


def _bucket_id(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(NUM_BUCKETS)).cast("int")
