"""Test allocation against a brute-force reference implementation that allocates one unit at a time."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotledger.operators.allocation import allocate, allocate_stock
from lotledger.operators.lots import prepare_lots
from lotledger.operators.running import HOT_GROUP_SETTING
from lotledger.operators.shared_lots import COMPONENT_SETTING
from tests.support import assert_same_rows, settings

DEMAND = "region string, order_id string, sku string, stock_sku string, qty bigint"
STOCK_SCHEMA = (
    "region string, seq bigint, stock_sku string, scancode string, stock bigint"
)
ALLOCATION_COLUMNS = ("region", "order_id", "lot_seq", "shortage", "allocated")
MAX_LONG = 2**63 - 1

STRATEGY_CONFIGS = {
    "whole groups": {},
    "sliced pools": {HOT_GROUP_SETTING: 7},
    "distributed components": {COMPONENT_SETTING: 12},
}


def reference_allocate(demand: list[tuple], stock: list[tuple]) -> list[tuple]:
    allocations = Counter()
    consumed = Counter()
    opening_balances = {}
    for region, order_id, _, stock_sku, qty in sorted(demand, key=lambda row: row[1]):
        lots = sorted(lot for lot in stock if (lot[0], lot[2]) == (region, stock_sku))
        for _ in range(qty):
            for _, seq, _, scancode, on_hand in lots:
                balance_key = (region, scancode or seq)
                opening_balance = opening_balances.setdefault(balance_key, on_hand)
                if opening_balance is None or consumed[balance_key] < opening_balance:
                    consumed[balance_key] += 1
                    allocations[region, order_id, seq, False] += 1
                    break
            else:
                allocations[
                    region, order_id, lots[-1][1] if lots else None, bool(lots)
                ] += (-1 if lots else 1)
    return [(*key, units) for key, units in allocations.items()]


def generate_random_regions(seed: int, regions: int) -> tuple[list[tuple], list[tuple]]:
    """Generate one small, independent test case per region, ranging from unique to heavily shared scancodes."""
    rng = random.Random(seed)
    demand, stock = [], []
    for region in map(str, range(regions)):
        stock_skus = rng.sample(["A", "B", "C", "D", "", None], rng.randint(1, 5))
        scancodes = [None, *(f"L{index}" for index in range(rng.choice([2, 5, 30])))]
        for seq in rng.sample(range(100), rng.randint(0, 12)):
            on_hand = (
                rng.choice([None, 0, 0, -2])
                if rng.random() < 0.15
                else rng.randint(1, 9)
            )
            stock.append(
                (region, seq, rng.choice(stock_skus), rng.choice(scancodes), on_hand)
            )
        for order in rng.sample(range(100), rng.randint(0, 15)):
            demand.append(
                (
                    region,
                    f"O{order:02d}",
                    "K",
                    rng.choice(stock_skus),
                    rng.randint(-1, 7),
                )
            )
    return demand, stock


def create_input_dataframes(spark, demand, stock):
    return spark.createDataFrame(demand, DEMAND), spark.createDataFrame(
        stock, STOCK_SCHEMA
    ).withColumn("mrp", F.lit(1.0))


def get_allocation_lines(spark, demand, stock):
    demand, stock = create_input_dataframes(spark, demand, stock)
    return allocate(demand, prepare_lots(stock)).lines.select(*ALLOCATION_COLUMNS)


@pytest.mark.parametrize("strategy", STRATEGY_CONFIGS)
def test_random_cases_match_reference(spark, strategy):
    demand, stock = generate_random_regions(seed=7, regions=250)
    with settings(spark, STRATEGY_CONFIGS[strategy]):
        assert_same_rows(
            get_allocation_lines(spark, demand, stock),
            reference_allocate(demand, stock),
        )


def test_many_shared_lots_converge_in_few_passes(spark, caplog):
    rng = random.Random(1)
    lots = [(f"L{index}", rng.randint(0, 2)) for index in range(1_000)]
    stock = [
        ("R", 10_000 * pool + seq, "AB"[pool], *lot)
        for pool in range(2)
        for seq, lot in enumerate(lots)
    ]
    stock += [("R", -1, "A", "own", 9), ("R", 20_000, "B", "spare", 30)]
    demand = [
        ("R", f"O{order:03d}", "K", rng.choice("AB"), rng.randint(1, 9))
        for order in range(230)
    ]
    with settings(spark, {COMPONENT_SETTING: 12}), caplog.at_level("INFO", "lotledger"):
        assert_same_rows(
            get_allocation_lines(spark, demand, stock),
            reference_allocate(demand, stock),
        )
    assert 1 <= caplog.text.count("over the large components") <= 4


def test_edge_cases_match_hand_computed_allocations(spark):
    cases = {
        "exact fit": ([("A", 4)], [("A", "L1", 4), ("A", "L2", 5)], [(0, 0, 4)]),
        "sold out": ([("A", 3)], [("A", "L1", 0), ("A", "L2", 0)], [(0, 1, -3)]),
        "no lots": ([("A", 3)], [], [(0, None, 3)]),
        "repeated scancode": (
            [("A", 6)],
            [("A", "L1", 4), ("A", "L1", 9)],
            [(0, 0, 4), (0, 1, -2)],
        ),
        "null scancodes": (
            [("A", 6)],
            [("A", None, 4), ("A", None, 9)],
            [(0, 0, 4), (0, 1, 2)],
        ),
        "shared": (
            [("A", 3), ("B", 3)],
            [("A", "L1", 4), ("B", "L1", 4)],
            [(0, 0, 3), (1, 1, 1), (1, 1, -2)],
        ),
        "first visit opens": (
            [("B", 1), ("A", 2)],
            [("A", "L1", 9), ("B", "L1", 0)],
            [(0, 1, -1), (1, 0, -2)],
        ),
        "huge lots": (
            [("A", 5)],
            [("A", "L1", MAX_LONG), ("A", "L2", MAX_LONG), ("A", "L3", None)],
            [(0, 0, 5)],
        ),
        "huge demand": (
            [("A", MAX_LONG), ("A", MAX_LONG), ("A", 2)],
            [("A", "L1", 7), ("A", "L2", None)],
            [(0, 0, 7), (0, 1, MAX_LONG - 7), (1, 1, MAX_LONG), (2, 1, 2)],
        ),
    }
    demand, stock, expected = [], [], []
    for name, (order_items, lots, expected_lines) in cases.items():
        demand += [
            (name, str(order), "K", *item) for order, item in enumerate(order_items)
        ]
        stock += [(name, seq, *lot) for seq, lot in enumerate(lots)]
        expected += [
            (name, str(order), seq, units < 0, units)
            for order, seq, units in expected_lines
        ]
    assert_same_rows(get_allocation_lines(spark, demand, stock), expected)


@pytest.mark.parametrize("orders, lots", [(30_000, 3), (3, 30_000)])
def test_skewed_pool_is_split_across_partitions(spark, orders, lots):
    units = 60_000
    demand = [
        ("R", f"O{order:05d}", "K", "A", units // orders) for order in range(orders)
    ]
    stock = [("R", seq, "A", f"L{seq}", units // lots) for seq in range(lots)]
    with settings(
        spark,
        {
            HOT_GROUP_SETTING: 1_000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        lines = (
            get_allocation_lines(spark, demand, stock)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    expected_units = Counter(
        (f"O{unit * orders // units:05d}", unit * lots // units)
        for unit in range(units)
    )
    assert_same_rows(
        [line[:-1] for line in lines],
        [("R", *key, False, count) for key, count in expected_units.items()],
    )
    assert max(Counter(line.task for line in lines).values()) < len(lines) / 4


def test_incremental_allocation_matches_single_batch(spark):
    demand_rows, stock_rows = generate_random_regions(seed=11, regions=250)
    demand_df, stock_df = create_input_dataframes(spark, demand_rows, stock_rows)
    lots = prepare_lots(stock_df)
    first = allocate(demand_df.filter("order_id < 'O50'"), lots)
    second = allocate(demand_df.filter("order_id >= 'O50'"), lots.after(first.balances))
    assert_same_rows(
        first.lines.unionByName(second.lines).select(*ALLOCATION_COLUMNS),
        reference_allocate(demand_rows, stock_rows),
    )


def test_sort_order_and_column_names_are_configurable(spark):
    demand_df, stock_df = create_input_dataframes(
        spark,
        [("R", "O1", "K", "A", 2), ("R", "O2", "K", "A", 2)],
        [("R", 1, "A", "L1", 1), ("R", 2, "A", "L2", 2)],
    )
    allocation = allocate_stock(
        demand_df.withColumnRenamed("qty", "wanted"),
        stock_df.withColumnsRenamed({"stock": "held", "scancode": "barcode"}),
        demand_order=[F.col("order_id") != "O2"],
        lot_order=[-F.col("held")],
        need="wanted",
        available="held",
        scancode="barcode",
    )
    expected = [
        ("R", "O2", 2, False, 2),
        ("R", "O1", 1, False, 1),
        ("R", "O1", 1, True, -1),
    ]
    assert_same_rows(allocation.lines.select(*ALLOCATION_COLUMNS), expected)
