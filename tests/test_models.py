"""Evaluate the models against simple baselines on held-out rows and check for data leakage."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger.models.anomalies import score_lines
from lotledger.queries import estimates
from lotledger.queries.billing import bill_lines
from lotledger.sources.tables import BILLING_TABLES
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_numbered_rows,
    read_rows,
    write_tables,
)

PREDICTIONS = {
    "forecast_pool_demand": "forecast_units",
    "estimate_missing_amounts": "estimate",
    "cancellation_risk": "risk",
    "unusual_billable_lines": "score",
}


@pytest.fixture(params=["sample_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_forecast_beats_last_period_baseline(spark, data_dir):
    pools = estimates.forecast_pool_demand(spark, data_dir).toPandas()
    assert len(pools) >= 500
    assert (pools.forecast_units - pools.actual_units).abs().sum() < (
        pools.last_units - pools.actual_units
    ).abs().sum()


def test_forecast_reports_actual_totals(spark, awkward_dir):
    daily_units = run_sql_definition("daily_pool_units", awkward_dir)

    def sum_units(pool: tuple, start_date: date, end_date: date) -> int:
        return sum(
            row[3]
            for row in daily_units
            if row[:2] == pool and start_date <= row[2] <= end_date
        )

    expected = [
        (
            *pool,
            sum_units(pool, date(2025, 5, 6), date(2025, 6, 2)),
            sum_units(pool, date(2025, 6, 3), date(2025, 6, 30)),
        )
        for pool in {row[:2] for row in daily_units if row[2] < date(2025, 6, 3)}
    ]
    assert_same_rows(
        estimates.forecast_pool_demand(spark, awkward_dir).drop("forecast_units"),
        expected,
    )


def test_amount_estimates_halve_median_price_baseline_error(spark, data_dir):
    predictions = estimates.estimate_missing_amounts(spark, data_dir).toPandas()
    train = predictions[predictions.data_role == "train"]
    test = predictions[predictions.data_role == "test"]
    baseline = test.qty * (train.net_amt / train.qty).median()
    assert len(test) >= 500
    assert (test.estimate / test.net_amt - 1).abs().median() <= (
        baseline / test.net_amt - 1
    ).abs().median() / 2


def test_state_predictions_are_as_accurate_as_district_mode_baseline(spark, data_dir):
    predictions = estimates.infer_buyer_state(spark, data_dir).toPandas()
    train = predictions[predictions.data_role == "train"]
    test = predictions[predictions.data_role == "test"]
    mode_by_district = train.groupby(train.postal_code.str[:3]).known_state.agg(
        lambda states: states.mode().min()
    )
    baseline = (
        test.postal_code.str[:3].map(mode_by_district) == test.known_state
    ).mean()
    assert (
        len(test) >= 1_000 and predictions.predicted_state.isin(train.known_state).all()
    )
    assert (test.predicted_state == test.known_state).mean() >= baseline - 0.005


def test_cancellation_risk_ranks_cancelled_items_above_shipped(spark, data_dir):
    test = (
        estimates.cancellation_risk(spark, data_dir)
        .where("data_role = 'test'")
        .toPandas()
    )
    num_cancelled = test.cancelled.sum()
    roc_auc = (test.risk.rank()[test.cancelled].mean() - (num_cancelled + 1) / 2) / (
        len(test) - num_cancelled
    )
    assert roc_auc >= 0.62
    assert test.risk.mean() == pytest.approx(test.cancelled.mean(), rel=0.3)


def test_detects_injected_anomalies(spark, sample_dir):
    # Inject anomalies into a few lines of the best-selling SKU: very low prices or very high quantities.
    lines_df = bill_lines(spark, sample_dir)
    top_sku = lines_df.groupBy("sku").count().orderBy(F.desc("count")).first().sku
    hash_bucket = F.when(
        F.col("sku") == top_sku, F.pmod(F.xxhash64("order_id"), F.lit(200))
    )
    injected_df = lines_df.withColumns(
        {
            "net_amt": F.col("net_amt") / F.when(hash_bucket == 0, 40).otherwise(1),
            "qty": F.col("qty") * F.when(hash_bucket == 1, 300).otherwise(1),
        }
    )
    scored = score_lines(injected_df).withColumn("kind", hash_bucket).toPandas()
    assert 0 < scored.unusual.mean() <= 0.01
    for bucket_id, feature in enumerate(["price", "quantity"]):
        anomalies = scored[scored.kind == bucket_id]
        assert (
            len(anomalies)
            and anomalies.unusual.all()
            and (anomalies.oddest_trait == feature).all()
        )


@pytest.mark.parametrize(
    "name, table, is_held_out, change, prediction",
    [
        (
            "forecast_pool_demand",
            "shipments",
            lambda row: (row["shipped_at"] or datetime.min) >= datetime(2025, 6, 3),
            {"qty": 99},
            "forecast_units",
        ),
        (
            "estimate_missing_amounts",
            "order_lines",
            lambda row: (row["order_id"] or "").endswith(("0", "1")),
            {"item_price": "9e6"},
            "estimate",
        ),
        (
            "infer_buyer_state",
            "tax_b2c",
            lambda row: (row["invoiced_on"] or date.max) >= date(2025, 6, 1),
            {"ship_state": "Nowhere"},
            "predicted_state",
        ),
        (
            "cancellation_risk",
            "order_lines",
            lambda row: (row["purchased_at"] or datetime.min) >= datetime(2025, 5, 15),
            {"status": "Cancelled"},
            "risk",
        ),
    ],
)
def test_held_out_rows_do_not_leak_into_predictions(
    spark, small_dir, tmp_path, name, table, is_held_out, change, prediction
):
    tables = {
        table_name: read_rows(small_dir, table_name) for table_name in BILLING_TABLES
    }
    tables[table] = [row | change if is_held_out(row) else row for row in tables[table]]
    query = getattr(estimates, name)
    original_df = query(spark, small_dir)
    modified_df = query(spark, write_tables(tmp_path, **tables))
    columns = [*original_df.columns[:2], prediction]
    assert_same_rows(modified_df.select(columns), original_df.select(columns))


@pytest.mark.parametrize("name", PREDICTIONS)
def test_predictions_are_finite_for_dirty_input_and_empty_for_empty_input(
    spark, awkward_dir, empty_dir, name
):
    values = getattr(estimates, name)(spark, awkward_dir).toPandas()[PREDICTIONS[name]]
    assert len(values) and np.isfinite(values).all() and (values >= 0).all()
    assert getattr(estimates, name)(spark, empty_dir).collect() == []


def test_predicts_state_for_every_postal_code_unless_untrained(spark, awkward_dir):
    assert (
        estimates.infer_buyer_state(spark, awkward_dir)
        .where("predicted_state IS NULL")
        .isEmpty()
    )
    untrained_df = estimates.infer_buyer_state(
        spark, awkward_dir, as_of=date(2000, 1, 1)
    )
    assert {row.predicted_state for row in untrained_df.collect()} == {None}


def test_models_fit_small_training_sets(spark, tmp_path):
    purchased_at = datetime(2025, 1, 1)
    orders = [
        (
            f"O{n}",
            "K",
            "Cancelled" if n < 2 else "Shipped",
            "900" if n < 2 else "9",
            purchased_at,
        )
        for n in range(6)
    ]
    shipments = [
        ("K", 2**month, "BOM5", datetime(2025, month, 15)) for month in range(1, 6)
    ]
    data_dir = write_tables(
        tmp_path,
        order_lines=make_numbered_rows(
            "order_id sku status item_price purchased_at", orders
        ),
        shipments=make_numbered_rows("sku qty fc shipped_at", shipments),
        products=make_numbered_rows("sku moq stock_sku", [("K", 1, "M")]),
    )
    risks = dict(
        estimates.cancellation_risk(spark, data_dir)
        .select("cancelled", "risk")
        .collect()
    )
    assert risks[True] > risks[False]
    pool = estimates.forecast_pool_demand(spark, data_dir).first()
    assert pool.forecast_units > pool.last_units


def test_flags_undefined_features_and_extreme_scores_do_not_saturate(spark, small_dir):
    # Create synthetic outliers by copying one line and changing its amount.
    lines_df = bill_lines(spark, small_dir)
    line = (
        lines_df.where(F.col("sku") == lines_df.agg(F.mode("sku")).first()[0])
        .first()
        .asDict()
    )
    outliers = [
        line | {"order_id": f"odd{n}", "net_amt": amount}
        for n, amount in enumerate([-5.0, 1e-9, 1e-30])
    ]
    scored_df = score_lines(
        lines_df.union(spark.createDataFrame(outliers, lines_df.schema))
    )
    negative, small, tiny = (
        scored_df.where("order_id LIKE 'odd%'").sort("order_id").collect()
    )
    assert (negative.undefined_traits, small.undefined_traits) == (
        ["price"],
        [],
    ) and tiny.score > 2 * small.score
