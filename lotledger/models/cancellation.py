"""Predict order item cancellations from features available at purchase time."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.money import AMOUNT_COLUMNS
from lotledger.functions.numbers import parse_amount_or_zero
from lotledger.operators.orders import latest_versions
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.storage.scratch import materialize

CANCELLED = "Cancelled"

_HOURS_PER_DAY_PART = 3
# The precision of the normal prior on each standardised weight.
_PRIOR_STRENGTH = 10


def build_purchases(
    order_lines_df: DataFrame, rules: BillingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each item's latest version with parsed amounts and a ``cancelled`` label, which is null while open."""
    status = F.col("status")
    latest_df = latest_versions(
        order_lines_df, ["status", "qty", "purchased_at", *AMOUNT_COLUMNS]
    )
    return latest_df.filter(F.col("purchased_at").isNotNull()).withColumns(
        {
            "cancelled": F.when(status == CANCELLED, True).when(
                status.isin(*rules.shipped_statuses), False
            ),
            **{name: parse_amount_or_zero(F.col(name)) for name in AMOUNT_COLUMNS},
        }
    )


def predict_cancellations(purchases_df: DataFrame, is_training: Column) -> DataFrame:
    """Add a cancellation ``risk`` to the output of :func:`build_purchases`, using logistic regression.

    Regularization is stronger for smaller training sets. Fitting is skipped only if a class is missing from
    the training rows, in which case every item gets the smoothed cancellation rate.
    """
    purchases_df = materialize(purchases_df, "purchases")
    train_df = purchases_df.filter(is_training & F.col("cancelled").isNotNull())
    n_cancelled, n_labelled = train_df.agg(
        F.count_if("cancelled"), F.count("*")
    ).first()
    if n_cancelled in (0, n_labelled):
        return purchases_df.withColumn(
            "risk", F.lit((n_cancelled + 1) / (n_labelled + 2))
        )

    features = _features()
    examples_df = train_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("cancelled").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_PRIOR_STRENGTH / n_labelled, tol=1e-4).fit(
        examples_df
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        (feature * weight for feature, weight in zip(features, weights)),
        F.lit(model.intercept),
    )
    return purchases_df.withColumn("risk", 1 / (1 + F.exp(-log_odds)))


def _features() -> list[Column]:
    """Build the features: log price and quantity, charge and promotion flags, time of day and a weekend flag."""
    size_features = [
        F.log1p(F.greatest(F.col(name), F.lit(0))) for name in ("item_price", "qty")
    ]
    amount_flags = [F.col(name) > 0 for name in AMOUNT_COLUMNS]
    day_part = F.floor(F.hour("purchased_at") / _HOURS_PER_DAY_PART)
    time_flags = [day_part == part for part in range(24 // _HOURS_PER_DAY_PART)] + [
        F.weekday("purchased_at") >= 5
    ]
    return [
        feature.cast("double") for feature in size_features + amount_flags + time_flags
    ]
