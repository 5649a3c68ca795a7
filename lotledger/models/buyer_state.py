"""Predict the buyer's state from the postal code.

Postal codes are hierarchical: the longer their common prefix, the closer two codes are. The model stores the
most frequent training state per prefix, and predicts from a code's longest prefix with enough support.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.relational import lookup_join
from lotledger.storage.scratch import materialize

# Prefix lengths from the whole country down to the sorting district. The full code is one level below these.
_POSTAL_PREFIX_LENGTHS = (0, 1, 2, 3)
# A full code overrides its district only if its top state has at least this many rows and a strict majority.
_MIN_VOTES_FOR_CODE = 4


def predict_states(df: DataFrame, is_training: Column) -> DataFrame:
    """Add ``predicted_state`` based on ``postal_code``, using the training rows' ``known_state`` as labels."""
    state = F.when(is_training, F.col("known_state")).alias("state")
    votes_df = materialize(
        df.groupBy("postal_code", state).agg(F.count("*").alias("votes")), "state-votes"
    )

    postal_code = F.replace("postal_code", F.lit(" "))
    prefixes = [F.left(postal_code, F.lit(length)) for length in _POSTAL_PREFIX_LENGTHS]
    areas = F.posexplode(F.array(*prefixes, postal_code)).alias("level", "area")
    has_support = (F.col("votes") >= _MIN_VOTES_FOR_CODE) & (
        2 * F.col("votes") > F.col("turnout")
    )
    modes_df = (
        votes_df.filter(F.col("state").isNotNull())
        .select(areas, "state", "votes")
        .groupBy("area", "level", "state")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("area", "level")
        .agg(
            F.min_by("state", F.struct(-F.col("votes"), "state")).alias("state"),
            F.max("votes").alias("votes"),
            F.sum("votes").alias("turnout"),
        )
        .filter((F.col("level") < len(_POSTAL_PREFIX_LENGTHS)) | has_support)
    )
    predictions_df = (
        lookup_join(
            votes_df.select("postal_code").distinct().select("*", areas),
            modes_df,
            ["area", "level"],
            "inner",
        )
        .groupBy("postal_code")
        .agg(F.max_by("state", "level").alias("predicted_state"))
    )
    return lookup_join(df, predictions_df, ["postal_code"])
