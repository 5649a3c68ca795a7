"""Forecast each pool's demand for the next period.

Most pools sell only a few units a month, so their last period alone is a noisy predictor. The forecast combines
it with more stable features: the pool's long-run rate, and the item's total sales scaled by the region's share.
The weights are fitted on rolling backtests of the last few periods, each using only the history before it.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.numbers import sum_where
from lotledger.operators.relational import lookup_join
from lotledger.reports.stock import POOL_KEY
from lotledger.storage.scratch import materialize

FEATURES = ("pool_last", "pool_rate", "item_last", "item_rate")

_BACKTESTS = 3
# Strength of the shrinkage towards equal weights; roughly equivalent to ten small pools.
_PRIOR_STRENGTH = 10.0


def forecast_units(daily_sales_df: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return ``forecast_units`` for the ``days`` days from ``start``, for each pool with earlier sales.

    ``last_units`` and ``actual_units`` are the sales in the previous period and the forecast period. Only sales
    before ``start`` are used for the forecast.
    """
    features_df = materialize(
        _build_features(daily_sales_df, start, days), "forecast-guides"
    )
    weights = _fit_weights(features_df.filter(F.col("periods_back") > 0))
    prediction = sum(F.col(name) * weight for name, weight in zip(FEATURES, weights))
    return features_df.filter(F.col("periods_back") == 0).select(
        *POOL_KEY,
        F.col("pool_last").alias("last_units"),
        F.col("outcome").alias("actual_units"),
        F.greatest(prediction, F.lit(0.0)).alias("forecast_units"),
    )


def _build_features(daily_sales_df: DataFrame, start: date, days: int) -> DataFrame:
    """Build each pool's point-in-time features and target ``outcome``, for ``start`` and each backtest period."""
    age_days = F.datediff(F.lit(start), "ship_day") - F.col("periods_back") * days
    pools_df = (
        daily_sales_df.withColumn(
            "periods_back", F.explode(F.sequence(F.lit(0), F.lit(_BACKTESTS)))
        )
        .groupBy("periods_back", *POOL_KEY)
        .agg(
            sum_where("units", age_days > 0).alias("sold"),
            sum_where("units", age_days.between(1, days)).alias("pool_last"),
            sum_where("units", age_days.between(1 - days, 0)).alias("outcome"),
            F.max(age_days).alias("history_days"),
        )
        .filter(F.col("sold") > 0)
    )
    pools_df = materialize(pools_df, "pool-history")

    # In both windows, each partition has at most one row per configured region.
    period_window = Window.partitionBy("periods_back")
    item_window = Window.partitionBy("stock_sku", "periods_back")
    regions_df = (
        pools_df.groupBy("periods_back", "region")
        .agg(F.sum("sold").alias("sold"), F.max("history_days").alias("history_days"))
        .select(
            "periods_back",
            "region",
            (F.col("sold") / F.sum("sold").over(period_window)).alias("region_share"),
            (F.max("history_days").over(period_window) / days).alias("periods"),
        )
    )
    return lookup_join(pools_df, regions_df, ["periods_back", "region"]).withColumns(
        {
            "pool_rate": F.col("sold") / F.col("periods"),
            "item_last": F.sum("pool_last").over(item_window) * F.col("region_share"),
            "item_rate": F.sum("sold").over(item_window)
            * F.col("region_share")
            / F.col("periods"),
        }
    )


def _fit_weights(backtests_df: DataFrame) -> list[float]:
    """Fit a ridge regression towards equal weights. Poisson-style row weights keep best sellers from dominating."""

    def weighted_moment(a: str, b: str) -> Column:
        return sum_where(F.col(a).cast("double") * F.col(b) / (1 + F.col("pool_rate")))

    agg_exprs = [
        F.array(*[weighted_moment(name, other) for other in (*FEATURES, "outcome")])
        for name in FEATURES
    ]
    moments = np.array(
        backtests_df.filter(F.col("periods") >= 1).agg(*agg_exprs).first()
    )
    regularized_gram = moments[:, :-1] + _PRIOR_STRENGTH * np.eye(len(FEATURES))
    return np.linalg.solve(
        regularized_gram, moments[:, -1] + _PRIOR_STRENGTH / len(FEATURES)
    ).tolist()
