"""Build label columns from named conditions. Null conditions are treated as false."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a rolled-up grouping column in total rows.
ALL = "ALL"


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions, in input order."""
    joined_labels = F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )
    # Unlike array_compact, these functions support whole-stage code generation.
    return F.array_remove(F.split(joined_labels, ","), "")
