"""Compute connected components by recursive graph contraction.

Edges are hash-partitioned into buckets of bounded size. Union-find runs within each bucket, each node
takes its minimum-rank label across buckets, and the remaining edges between labels form a smaller graph.
Labels are ranked by a hash that changes at each level, so even one long chain shrinks by a constant
factor per level (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
Contractions", 2018).
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.relational import lookup_join, repartition_across_cores
from lotledger.operators.running import get_hot_group_threshold
from lotledger.storage.scratch import materialize


def connected_components(
    edges: DataFrame, scope: Sequence[str], level: int = 0, max_edges: int | None = None
) -> DataFrame:
    """Label every node in ``edges`` with a representative node of its component.

    ``edges`` has the ``scope`` columns, which separate independent graphs, and the non-null endpoints
    ``a`` and ``b``. It is read more than once. Returns the scope columns, ``node`` and ``component``.
    Passing an upper bound on the edge count as ``max_edges`` skips the count if the edges fit in one bucket.
    """
    edges_per_bucket = get_hot_group_threshold(edges.sparkSession)
    if max_edges is None or max_edges >= edges_per_bucket:
        max_edges = edges.groupBy(*scope).count().agg(F.max("count")).first()[0] or 0
    num_buckets = 1 + max_edges // edges_per_bucket
    local_labels = _merge_within_buckets(edges, scope, num_buckets, level)
    if num_buckets == 1:
        return local_labels

    rank = F.struct(F.xxhash64("component", F.lit(level)), "component")
    labels = local_labels.groupBy(*scope, "node").agg(
        F.min_by("component", rank).alias("label")
    )
    labels = materialize(labels, "labels")
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, labels.withColumnRenamed("node", endpoint), [*scope, endpoint]
        )
        edges = edges.drop(endpoint).withColumnRenamed("label", endpoint)
    contracted = edges.where(F.col("a") != F.col("b"))
    contracted = contracted.select(
        *scope, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()

    components = connected_components(
        materialize(contracted, "edges"), scope, level + 1
    )
    return lookup_join(
        labels, components.withColumnRenamed("node", "label"), [*scope, "label"]
    ).select(*scope, "node", F.coalesce("component", "label").alias("component"))


def _merge_within_buckets(
    edges: DataFrame, scope: Sequence[str], num_buckets: int, level: int
) -> DataFrame:
    """Run union-find per bucket, labeling each node with the minimum-rank node reachable within that bucket."""

    def label_bucket(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        parents = {}

        def find_root(node: tuple) -> tuple:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[parent]
            return node

        for a, b in zip(zip(pdf["rank_a"], pdf["a"]), zip(pdf["rank_b"], pdf["b"])):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
        labels = {
            "node": [node for _, node in parents],
            "component": [find_root(node)[1] for node in parents],
        }
        return pd.DataFrame(dict(zip(scope, key)) | labels)

    bucketed_edges = edges.withColumns(
        {
            "bucket": F.pmod(F.xxhash64("a", "b", F.lit(level)), F.lit(num_buckets)),
            "rank_a": F.xxhash64("a", F.lit(level)),
            "rank_b": F.xxhash64("b", F.lit(level)),
        }
    )
    schema = edges.select(
        *scope, F.col("a").alias("node"), F.col("a").alias("component")
    ).schema
    return (
        repartition_across_cores(bucketed_edges, [*scope, "bucket"])
        .groupBy(*scope, "bucket")
        .applyInPandas(label_bucket, schema)
    )
