"""Find strings within an edit distance of one, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_pairs_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the string pairs with an edit ``distance`` of 0 or 1. Each input is one column of distinct strings.

    Two strings are within one edit if and only if they share the prefix and suffix around some edit position,
    which is either a character or a gap between characters. Each string gets one blocking key per position,
    so an equi-join on those keys produces only true matches.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    # Force a sort-merge join: the planner underestimates the size of the exploded keys and might broadcast them.
    pairs = (
        _build_blocking_keys(left, right)
        .hint("merge")
        .join(_build_blocking_keys(right, left), "spot")
        .select(left_col, right_col)
        .distinct()
    )
    # Verify the distance to rule out hash collisions. levenshtein returns -1 above the threshold.
    return pairs.withColumn("distance", F.levenshtein(left_col, right_col, 1)).filter(
        F.col("distance") >= 0
    )


def _build_blocking_keys(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Build keys only for strings whose length is within one of a length in ``other_df``, to skip long outliers."""
    text = F.col(df.columns[0])
    other_length = F.length(other_df.columns[0])
    candidate_lengths = other_df.select(
        F.explode(F.sequence(other_length - 1, other_length + 1)).alias("length")
    ).distinct()
    # Even steps are gaps between characters and odd steps are characters.
    prefix_length = F.floor(F.col("step") / 2).cast("int")
    suffix_offset = F.ceil(F.col("step") / 2).cast("int")
    return (
        df.join(candidate_lengths, F.length(text) == F.col("length"), "left_semi")
        .withColumn("step", F.explode(F.sequence(F.lit(0), 2 * F.length(text))))
        .select(
            text,
            F.xxhash64(
                F.left(text, prefix_length), F.substr(text, suffix_offset + 1)
            ).alias("spot"),
        )
    )
