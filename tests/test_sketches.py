"""Tests that approximate results stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from lotledger.operators.shipments import PARCEL_KEY
from lotledger.queries import estimates
from lotledger.queries.billing import bill_lines
from lotledger.reports import sketches
from lotledger.rules import DEFAULT_RULES
from lotledger.sources.tables import Inputs
from lotledger.storage.store import Store
from tests.support import assert_same_rows, read_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_region(fc: str | None) -> str:
    return next(
        (
            region.name
            for region in DEFAULT_RULES.regions
            if (fc or "").startswith(region.fc_prefixes)
        ),
        "NONE",
    )


def test_distinct_orders(spark, data_dir):
    orders = defaultdict(list)
    for row in read_rows(data_dir, "shipments"):
        if row["order_id"] is not None and row["shipped_at"]:
            for key in product(
                [get_region(row["fc"]), "ALL"], [f"{row['shipped_at']:%Y-%m}", "ALL"]
            ):
                orders[key].append(row["order_id"])
    result = estimates.approx_distinct_orders(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in result], [(*key, len(ids)) for key, ids in orders.items()]
    )
    for row in result:
        assert row.orders_estimate == pytest.approx(
            len(set(orders[row[:2]])), rel=0.05, abs=2
        )


def test_merged_sketches_match_single_load(spark, awkward_dir):
    shipments = Inputs(spark, awkward_dir).shipments
    first_df, second_df = (
        sketches.build_order_sketches(shipments.filter(predicate))
        for predicate in ("seq < 3000", "seq >= 3000")
    )
    assert_same_rows(
        sketches.estimate_distinct_orders(first_df.union(second_df)),
        estimates.approx_distinct_orders(spark, awkward_dir),
    )


def test_report_overlap(spark, data_dir):
    table_names = ["billed", "order_lines", "shipments", "tax_b2b", "tax_b2c"]
    orders = {
        name: {row["order_id"] for row in read_rows(data_dir, name)} - {None}
        for name in table_names
    }
    result = estimates.approx_report_overlap(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in result], combinations(table_names, 2))
    for row in result:
        a, b = orders[row.table_a], orders[row.table_b]
        assert (row.orders_a, row.orders_b) == pytest.approx(
            (len(a), len(b)), rel=0.05, abs=2
        )
        assert abs(row.orders_both - len(a & b)) <= max(2, 0.05 * len(a | b))


def test_hot_skus(spark, data_dir):
    lines = [
        (get_region(row["fc"]), row["sku"]) for row in read_rows(data_dir, "shipments")
    ]
    lines = [
        (region, sku) for region, sku in lines if region != "NONE" and sku is not None
    ]
    exact_counts = Counter(lines)
    region_totals = Counter(region for region, _ in lines)
    result = estimates.approx_hot_skus(spark, data_dir).collect()
    assert {row[:2] for row in result} >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * region_totals[key[0]]
    }
    for row in result:
        assert row.region_lines == region_totals[row.region]
        assert exact_counts[row[:2]] >= 0.004 * row.region_lines
        assert (
            abs(row.lines_estimate - exact_counts[row[:2]]) <= 0.001 * row.region_lines
        )


def test_discount_quantiles(spark, data_dir):
    rates = defaultdict(list)
    lines = bill_lines(spark, data_dir).filter("gross > 0")
    for region, rate in sorted(
        lines.selectExpr("region", "discount / gross").collect()
    ):
        rates[region].append(rate)
    result = estimates.approx_discount_quantiles(spark, data_dir).collect()
    expected = [
        (region, percentile, len(rates[region]))
        for region in rates
        for percentile in (1, 10, 50, 90, 99)
    ]
    assert_same_rows([row[:3] for row in result], expected)
    for region, percentile, count, rate in result:
        ranks = range(
            bisect_left(rates[region], rate) + 1, bisect_right(rates[region], rate) + 1
        )
        assert (
            min(abs(rank - percentile * count / 100) for rank in ranks)
            <= 0.01 * count + 1
        )


def test_billed_screen(spark, data_dir, tmp_path):
    billed_keys = {
        tuple(row[name] for name in PARCEL_KEY) for row in read_rows(data_dir, "billed")
    }
    is_billed = {
        row["seq"]: tuple(row[name] for name in PARCEL_KEY) in billed_keys
        for row in read_rows(data_dir, "shipments")
    }
    result = estimates.approx_billed_screen(spark, data_dir, str(tmp_path)).collect()
    outcomes = Counter((is_billed[row.seq], row.maybe_billed) for row in result)
    assert len(result) == len(is_billed) and set(outcomes) <= {
        (True, True),
        (False, False),
        (False, True),
    }
    assert outcomes[False, True] <= max(10, 0.005 * outcomes[False, False])

    screened_df = sketches.screen_shipments(
        Inputs(spark, data_dir).billed, Store(spark, tmp_path)
    )
    assert screened_df.filter("NOT maybe_billed").isEmpty()
