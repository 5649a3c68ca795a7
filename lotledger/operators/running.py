"""Skew-aware running totals over ordered groups of any size.

A window function processes each group in one task, which suits the millions of small groups but
not a hot key such as a best seller. Group sizes are therefore estimated first. Regular groups use
a plain window. Hot groups are range-partitioned into slices of consecutive rows; each slice is
summed, and then runs its own window, offset by the prefix sum of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lotledger.operators.relational import SortOrder, lookup_join, sort_key, union_all
from lotledger.storage.scratch import materialize

HOT_GROUP_SETTING = "spark.lotledger.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

# Caps the number of range boundaries sent to every task and the number of slice totals per group.
MAX_SLICES = 1 << 17
# Boundaries are sampled, so slices vary in size. Smaller slices balance the load across tasks.
_SLICES_PER_LIMIT = 8
# Expected sample size for a group at the threshold. Gives a size estimate accurate to about 3%.
_SAMPLES_PER_LIMIT = 1_000


@dataclass(frozen=True)
class RunningAggregates:
    """Cumulative columns, computed from the start of each group through the current row.

    ``sums`` are running sums and ``latest`` are the last non-null values so far. ``order`` must be
    unique within a group.
    """

    keys: Sequence[str]
    order: SortOrder
    sums: Mapping[str, Column] = field(default_factory=dict)
    latest: Mapping[str, Column] = field(default_factory=dict)

    @property
    def inputs(self) -> dict[str, Column]:
        return {**self.sums, **self.latest}

    def over(
        self, window: WindowSpec, up_to: int = Window.currentRow
    ) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, up_to)
        sums = {name: F.sum(name).over(frame) for name in self.sums}
        return sums | {
            name: F.last(name, ignorenulls=True).over(frame) for name in self.latest
        }


Scan = Callable[[DataFrame, RunningAggregates], DataFrame]


@dataclass(frozen=True)
class SkewAwareGroups:
    """A grouping by ``keys``, with a table of the ``large`` groups if there are any.

    Classifying a group as large only affects how the work is distributed, never the result.
    """

    keys: Sequence[str]
    large: DataFrame | None = None

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], threshold: int | None = None
    ) -> SkewAwareGroups:
        """Find the groups with more than about ``threshold`` rows. Defaults to the hot group threshold."""
        threshold = threshold or get_hot_group_threshold(rows.sparkSession)
        large_groups = estimate_group_sizes(rows, keys, threshold).filter(
            F.col("_rows") > threshold
        )
        return cls(
            keys,
            (
                None
                if large_groups.isEmpty()
                else materialize(large_groups, "large-groups")
            ),
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of the regular groups and of the large groups (``None`` if there are none)."""
        if self.large is None:
            return rows, None
        if not self.keys:
            return rows.filter(F.lit(False)), rows
        return lookup_join(rows, self.large, self.keys, "left_anti"), lookup_join(
            rows, self.large, self.keys, "left_semi"
        )

    def apply(
        self, rows: DataFrame, transform: Callable[[DataFrame, Scan], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to regular and large groups separately, passing the appropriate scan function.

        Regular groups are shuffled only once, however many scans ``transform`` chains on these keys.
        """
        regular_rows, large_rows = self.split(rows)
        result = transform(regular_rows, window_scan)
        return (
            result
            if large_rows is None
            else result.unionByName(transform(large_rows, sliced_scan))
        )


def estimate_group_sizes(
    rows: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame:
    """Estimate each group's row count as ``_rows`` by sampling. Accurate from about ``threshold`` rows upward."""
    fraction = min(1.0, _SAMPLES_PER_LIMIT / threshold)
    return (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("_rows"))
    )


def running_sums(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **sums: Column
) -> DataFrame:
    """Add running sums per group. ``rows`` is read more than once, so it should be materialized."""
    return SkewAwareGroups.measure(rows, keys).apply(
        rows, lambda df, scan: scan(df, RunningAggregates(keys, order, sums))
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Number each group's rows from 1, without gaps."""
    return running_sums(rows, keys, order, **{output_col: F.lit(1).cast("bigint")})


def lower_median(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact lower median of the non-null column ``value_col``, and its size as ``group_rows``."""
    value_counts = materialize(
        rows.groupBy(*keys, value_col).agg(F.count("*").alias("copies")), "value-counts"
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("copies").alias("group_rows"))
    ranked = lookup_join(
        running_sums(value_counts, keys, [value_col], up_to=F.col("copies")),
        group_sizes,
        keys,
    )
    upper_half = ranked.filter(2 * F.col("up_to") >= F.col("group_rows"))
    return upper_half.groupBy(*keys, "group_rows").agg(
        F.min(value_col).alias(value_col)
    )


def get_hot_group_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def window_scan(rows: DataFrame, running: RunningAggregates) -> DataFrame:
    """Compute each group's running aggregates in a single task. Use only for groups known to be small."""
    window = Window.partitionBy(*running.keys).orderBy(*running.order)
    return rows.withColumns(running.inputs).withColumns(running.over(window))


def sliced_scan(rows: DataFrame, running: RunningAggregates) -> DataFrame:
    """Compute running aggregates for groups of any size, shuffling the rows once."""
    keys = running.keys
    order_key = sort_key(running.order)
    rows = materialize(rows, "hot-groups")
    sliced = with_range_slice(rows, [*keys, *running.order], "_slice").withColumns(
        running.inputs
    )

    slice_totals = sliced.groupBy("_slice", *keys).agg(
        *[F.sum(name).alias(name) for name in running.sums],
        *[
            F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(order_key))).alias(
                name
            )
            for name in running.latest
        ],
    )
    slice_offsets = slice_totals.withColumns(
        running.over(Window.partitionBy(*keys).orderBy("_slice"), up_to=-1)
    )

    # Seed each slice with its offset as a synthetic row that sorts before the data rows.
    seeded = union_all(
        [
            sliced.withColumn("_real", F.lit(True)),
            slice_offsets.withColumn("_real", F.lit(False)),
        ]
    )
    window = Window.partitionBy("_slice", *keys).orderBy("_real", *running.order)
    return (
        seeded.withColumns(running.over(window)).filter("_real").drop("_slice", "_real")
    )


def with_range_slice(rows: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Add a slice index that splits the rows into contiguous ranges of ``order``, without sorting them.

    The index is the number of sampled boundaries at or before the row. The boundaries are materialized, so
    the assignment is deterministic across task retries. ``rows`` is read more than once.
    """
    order_key = sort_key(order)
    row_count = max(rows.count(), 1)
    num_slices = min(
        MAX_SLICES,
        1 + _SLICES_PER_LIMIT * row_count // get_hot_group_threshold(rows.sparkSession),
    )
    boundaries = rows.select(order_key.alias("cut")).sample(
        min(1.0, num_slices / row_count), seed=0
    )
    # The sorted boundaries form a binary search tree. Each level holds those at odd multiples of its stride.
    strides = F.explode(
        F.lit([1 << bit for bit in range(MAX_SLICES.bit_length() + 1)])
    ).alias("stride")
    stride = F.col("stride")
    tree = (
        boundaries.agg(F.sort_array(F.collect_list("cut")).alias("cuts"))
        .select(strides, "cuts")
        .filter(stride <= F.size("cuts"))
        .withColumn(
            "cuts",
            F.filter("cuts", lambda _, index: (index + 1) % (2 * stride) == stride),
        )
    )
    tree = materialize(tree, "cut-points")

    rows = rows.withColumns({output_col: F.lit(0), "_position": order_key})
    node = F.col(output_col)
    for bit in reversed(range(tree.count())):
        level = tree.filter(stride == 1 << bit).select("cuts").scalar()
        rows = rows.withColumn(
            output_col,
            2 * node + F.when(F.get(level, node) <= F.col("_position"), 1).otherwise(0),
        )
    return rows.drop("_position")
