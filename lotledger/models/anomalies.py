"""Detect anomalous billable lines from their quantity, price, discount and route.

The model is the mean and covariance of these four features, with price and discount relative to the SKU's
median. A line's score is its Mahalanobis distance from the mean. This detects both a single extreme feature
and unusual combinations of normal values, such as a high price with a deep discount.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.labels import all_matching_labels
from lotledger.functions.numbers import finite_or_null
from lotledger.functions.text import normalize_state
from lotledger.operators.relational import lookup_join
from lotledger.operators.shipments import ITEM_KEY
from lotledger.storage.scratch import materialize

FEATURES = ("quantity", "price", "discount", "route")

# Added to the covariance diagonal, so that the matrix is invertible even if a feature is constant.
_VARIANCE_FLOOR = 1e-4
_CUTOFF_ACCURACY = 10_000


def score_lines(lines_df: DataFrame, outlier_fraction: float = 0.01) -> DataFrame:
    """Return booked billable lines with a ``score`` in standard deviations and its top feature, ``oddest_trait``.

    ``unusual`` flags the highest scores, on at most ``outlier_fraction`` of the lines. The model is refitted
    without the outliers from the first fit, so that outliers don't mask each other. ``undefined_traits`` lists
    the features that are null for a line, e.g. due to a negative price; they don't contribute to the score.
    """
    facts_df = lines_df.select(
        "region",
        *ITEM_KEY,
        "lot_seq",
        normalize_state("ship_state").alias("buyer_state"),
        F.try_divide("qty", "moq").alias("packs"),
        finite_or_null(F.col("net_amt") / F.col("allocated")).alias("unit_price"),
        finite_or_null(F.try_divide("discount", "gross")).alias("discount_rate"),
    )
    features_df = materialize(
        _with_features(materialize(facts_df, "line-facts")), "line-traits"
    )
    inliers_df = features_df
    for _ in range(2):
        terms = _fit_distance_terms(inliers_df)
        scored_df = features_df.withColumn(
            "score", F.sqrt(F.greatest(sum(terms), F.lit(0.0)))
        )
        quantile = min(1.0, 1 - outlier_fraction + 1 / _CUTOFF_ACCURACY)
        cutoff = scored_df.agg(
            F.percentile_approx("score", quantile, _CUTOFF_ACCURACY)
        ).first()[0]
        scored_df = scored_df.withColumn("unusual", F.col("score") > F.lit(cutoff))
        inliers_df = scored_df.filter(~F.col("unusual"))
    top_term = F.greatest(
        *[
            F.struct(term.alias("part"), F.lit(name).alias("name"))
            for term, name in zip(terms, FEATURES)
        ]
    )
    null_features = all_matching_labels({name: F.isnull(name) for name in FEATURES})
    return scored_df.withColumns(
        {"oddest_trait": top_term["name"], "undefined_traits": null_features}
    ).drop(*FEATURES)


def _with_features(facts_df: DataFrame) -> DataFrame:
    medians_df = facts_df.groupBy("sku").agg(
        F.percentile_approx("unit_price", 0.5, 1_000).alias("usual_price"),
        F.percentile_approx("discount_rate", 0.5, 1_000).alias("usual_discount_rate"),
    )
    route_key = ["buyer_state", "region"]
    routes_df = facts_df.groupBy(*route_key).agg(
        (F.count("*") / max(facts_df.count(), 1)).alias("route_share")
    )
    feature_exprs = (
        F.log("packs"),
        F.log(F.try_divide("unit_price", "usual_price")),
        F.asinh(F.col("discount_rate") - F.col("usual_discount_rate")),
        F.log10("route_share"),
    )
    features = dict(zip(FEATURES, map(finite_or_null, feature_exprs)))
    return lookup_join(
        lookup_join(facts_df, medians_df, ["sku"]), routes_df, route_key
    ).withColumns(features)


def _fit_distance_terms(features_df: DataFrame) -> list[Column]:
    """Fit on rows with no null features and return each feature's term of the squared Mahalanobis distance."""
    means = F.array(*[F.avg(name) for name in FEATURES])
    covariances = F.array(
        *[F.array(*[F.covar_pop(a, b) for b in FEATURES]) for a in FEATURES]
    )
    moments = features_df.dropna(subset=list(FEATURES)).agg(means, covariances).first()
    mean, covariance = (
        np.nan_to_num(np.array(moment, dtype=float)) for moment in moments
    )
    precision = np.linalg.inv(covariance + _VARIANCE_FLOOR * np.eye(len(FEATURES)))
    deviations = [
        F.zeroifnull(F.col(name) - feature_mean)
        for name, feature_mean in zip(FEATURES, mean.tolist())
    ]
    return [
        deviation * sum(other * weight for other, weight in zip(deviations, weights))
        for deviation, weights in zip(deviations, precision.tolist())
    ]
