"""Skew-tolerant helpers for joins, deduplication and per-key ranking."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.session import is_single_process

# Columns or column names to sort by, in order of precedence (ascending, nulls first).
SortOrder = Sequence[Column | str]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` with null-safe equality. ``lookup_df`` must have at most one row per key.

    Spark broadcasts the lookup table only if it is small. Otherwise the null-safe comparison forces a
    shuffle on each side, even right after an aggregation on the same keys. This plan shape
    lets adaptive query execution (AQE) split a hot key in ``df`` across multiple tasks.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder = ("seq",)
) -> DataFrame:
    """Deduplicate by key, keeping the first row. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(
        df, keys, F.min_by(non_key_struct(df, keys), sort_key(order_by))
    )


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder = ("seq",)
) -> DataFrame:
    """Deduplicate by key, keeping the last row."""
    return _deduplicate_by_key(
        df, keys, F.max_by(non_key_struct(df, keys), sort_key(order_by))
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(agg_expr.alias("_kept"))
        .select(*keys, "_kept.*")
        .select(*df.columns)
    )


def non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    """Pack all non-key columns into a struct."""
    return F.struct(*[name for name in df.columns if name not in keys])


def sort_key(order_by: SortOrder) -> Column:
    """Combine the ``order_by`` columns into a single sort key."""
    columns = [
        F.col(column) if isinstance(column, str) else column for column in order_by
    ]
    if len(columns) == 1:
        return columns[0]
    return F.struct(
        *[column.alias(f"key{index}") for index, column in enumerate(columns)]
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with their rank in ``rank_no``.

    Spark applies a limit on ``row_number`` in every task before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", row_number).filter(F.col("rank_no") <= k)


def repartition_across_cores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key across all cores, for work that is compute-heavy relative to its input size."""
    spark = df.sparkSession
    num_partitions = spark.sparkContext.defaultParallelism
    if not is_single_process(spark):
        # A cluster may add executors later, and its shuffle partition count reflects the data volume.
        num_partitions = max(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return df.repartition(num_partitions, *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def has_multiple_values(*col_names: str) -> Column:
    """Return an aggregate that checks for multiple distinct combinations of these columns, including nulls."""
    return F.min(F.struct(*col_names)) != F.max(F.struct(*col_names))


def first_value(col_name: str) -> Column:
    """Return an aggregate for the column's first non-null value by ``seq``, aliased to the same name."""
    return F.min_by(col_name, F.when(F.col(col_name).isNotNull(), F.col("seq"))).alias(
        col_name
    )
