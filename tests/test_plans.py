"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from lotledger.operators import lots
from lotledger.operators.relational import lookup_join
from lotledger.plans.billing import Billing
from lotledger.plans.report import build_report_rows
from lotledger.queries import billing, estimates, finance
from lotledger.reports.sketches import FILTER_SETTING
from lotledger.sources.tables import Inputs
from lotledger.storage.buckets import IndexedTable
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    executed_plans,
    measured_work,
    make_numbered_rows,
    scanned_rows,
    settings,
    write_tables,
)

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write synthetic orders, each fulfilled from a single lot. Only the first order has no price."""
    items = [(f"O{i * 7919:09d}", f"FBA-{i % 2_000}") for i in range(10_000)]
    order_lines = [
        (*item, "Shipped", str(100 + index % 97)) for index, item in enumerate(items)
    ]
    stock = [("GUJARAT", f"M{i % 2_000}", f"L{i}", 500.0, 9) for i in range(4_000)]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        shipments=make_numbered_rows(
            "order_id sku qty fc", [(*item, 1, "AMD2") for item in items]
        ),
        billed=make_numbered_rows(
            "order_id sku qty fc", [(*item, 1, "AMD2") for item in items[-500:]]
        ),
        products=make_numbered_rows(
            "sku moq stock_sku", [(f"FBA-{i}", 1, f"M{i}") for i in range(2_000)]
        ),
        order_lines=make_numbered_rows(
            "order_id sku status item_price", order_lines[1:]
        ),
        tax_b2c=make_numbered_rows(
            "order_id ship_state", [(order_id, "Gujarat") for order_id, _ in items]
        ),
        stock=make_numbered_rows("region stock_sku scancode mrp stock", stock),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(billing.build_demand(spark, small_dir), "formatted")
    assert "StringContains(sku,FBA)" in plan and "In(status" in plan
    assert not re.search(
        r"ReadSchema:.*(title|shipped_at|updated_at|invoice_amt)", plan
    )


def test_allocation_uses_expected_physical_operators(spark, small_dir):
    with settings(spark, NO_BROADCAST_CONFIG), executed_plans(spark) as plans:
        billing.allocate_stock(spark, small_dir).collect()
    assert not any(re.search("Broadcast|Cartesian", plan) for plan in plans)
    # Python UDFs only link pools that share lots and split those lots. All demand is allocated in one shuffle.
    assert re.findall(r"\w*(?:Python|Pandas|Arrow)\w*", "".join(plans)) == [
        "FlatMapGroupsInPandas",
        "MapInArrow",
    ]
    assert sum("Window" in plan for plan in plans) == 1


def test_allocation_shuffles_demand_once_with_bounded_job_count(
    spark, small_dir, plan_of
):
    with measured_work(spark) as metrics:
        lines_df = billing.allocate_stock(spark, small_dir)
        assert plan_of(lines_df).count("Exchange hashpartitioning") == 1
        lines_df.collect()
    assert metrics["jobs"] <= 30


def test_compare_billing_options_scans_prices_products_and_lines_once(spark, busy_dir):
    with settings(spark, NO_BROADCAST_CONFIG), scanned_rows(spark) as rows_read:
        totals = billing.compare_billing_options(spark, busy_dir).collect()
    assert_same_rows(totals, run_sql_definition("compare_billing_options", busy_dir))
    assert (rows_read["order_lines"], rows_read["products"], rows_read["lines"]) == (
        9_999,
        2_000,
        9_500,
    )


def test_rebilling_without_corrections_scans_history_once_and_skips_allocation(
    spark, busy_dir
):
    with settings(spark, NO_BROADCAST_CONFIG), scanned_rows(spark) as rows_read:
        corrections_df = billing.rebill_corrections(spark, busy_dir)
        with measured_work(spark) as metrics:
            assert corrections_df.collect() == []
    assert (rows_read["billed"], metrics["shuffled_bytes"]) == (500, 0)
    assert rows_read["demand"] <= 2 * 9_500


def test_linking_does_not_shuffle_pools_without_shared_lots(spark, monkeypatch):
    stock_rows = [
        (seq, "R", pool, "L1", 1.0, 5) for seq, pool in enumerate(["1", "2", None])
    ]
    schema = "seq long, region string, stock_sku string, scancode string, mrp double, stock long"
    monkeypatch.setattr(lots, "FEW_SHARED_LOTS", 2)
    prepared_lots = lots.prepare_lots(spark.createDataFrame(stock_rows, schema))
    df = spark.range(100_000).selectExpr(
        "id", "'R' AS region", "string(nullif(id, 0)) AS stock_sku"
    )
    with settings(spark, NO_BROADCAST_CONFIG), measured_work(spark) as metrics:
        assert_same_rows(prepared_lots.linked(df).select("id"), [(0,), (1,), (2,)])
    assert metrics["shuffled_bytes"] < 10_000


def test_daily_close_avoids_extra_shuffles_for_shipments_and_state_lookup(
    spark, busy_dir
):
    with settings(spark, NO_BROADCAST_CONFIG), executed_plans(spark) as plans:
        report_df = billing.daily_close(spark, busy_dir)
    assert_same_rows(report_df, run_sql_definition("billing_run", busy_dir))
    # Only the demand step joins five inputs. Each is shuffled once, and items are reshuffled for the state and product
    # joins. Product listings need one extra shuffle so that Spark can split the skewed partition of a best-selling SKU.
    assert [
        plan.count("Exchange") for plan in plans if plan.count("Join LeftOuter") == 4
    ] == [8]


def test_report_from_materialized_run_does_not_shuffle(spark, busy_dir):
    with settings(spark, NO_BROADCAST_CONFIG):
        run = Billing(Inputs(spark, busy_dir)).with_states().stored()
        with measured_work(spark) as metrics:
            build_report_rows(run).collect()
    assert metrics["shuffled_bytes"] == 0


def test_export_numbers_rows_without_shuffling_them(spark, busy_dir):
    with settings(
        spark,
        NO_BROADCAST_CONFIG
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        export_df = billing.export_ordered_report(spark, busy_dir)
        with measured_work(spark) as metrics:
            rows = export_df.collect()
    assert_same_rows(rows, run_sql_definition("export_ordered_report", busy_dir))
    assert metrics["shuffled_bytes"] < len(rows)


def test_approximate_billed_check_shuffles_less_than_exact_check(spark, sample_dir):
    with settings(spark, NO_BROADCAST_CONFIG):
        with measured_work(spark) as exact_metrics:
            billing.drop_already_billed(spark, sample_dir).collect()
        with measured_work(spark) as approx_metrics:
            rows = estimates.approx_billed_screen(spark, sample_dir).collect()
    assert approx_metrics["shuffled_bytes"] < exact_metrics["shuffled_bytes"] / 4
    with settings(spark, {FILTER_SETTING: 0}):
        assert_same_rows(estimates.approx_billed_screen(spark, sample_dir), rows)


def test_indexed_table_pushes_down_bucket_filter_for_small_key_set(spark, plan_of):
    pruned_df = IndexedTable(spark.range(50_000), "id").near(spark.range(3))
    assert "PushedFilters: [In(key_bucket" in plan_of(pruned_df, "formatted")
    assert {0, 1, 2} <= {
        row.id for row in pruned_df.collect()
    } and pruned_df.count() < 100


def test_rank_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan_of(finance.top_discounted_skus(spark, small_dir)),
    )


def test_lookup_join_to_aggregate_splits_skewed_partition(spark, plan_of):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(300_000, numPartitions=16).withColumn("key", join_key)
    skew_config = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, NO_BROADCAST_CONFIG | skew_config):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 300_000
        assert "skew=true" in plan_of(joined_df)
