"""Test the general-purpose operators against pure Python reference results."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from lotledger.functions.numbers import parse_amount_or_zero, to_whole_number
from lotledger.operators.components import connected_components
from lotledger.operators.running import (
    HOT_GROUP_SETTING,
    RunningAggregates,
    with_row_number,
    sliced_scan,
    window_scan,
)
from lotledger.operators.similarity import find_pairs_within_one_edit
from tests.support import assert_same_rows, settings


def test_parses_amounts_and_whole_numbers(spark):
    cases = [
        ("12", 12.0, 12),
        ("-007.00", -7.0, -7),
        (" \t1.5e1\r\n", 15.0, None),
        ("+.5", 0.5, None),
        ("3.", 3.0, None),
        ("4\n", 4.0, None),
        ("-9223372036854775808", -(2.0**63), -(2**63)),
        ("9223372036854775808", 2.0**63, None),
        *[
            (text, 0.0, None)
            for text in (
                None,
                "",
                "NaN",
                "inf",
                "1e999",
                "12d",
                "0x1p3",
                "1,299",
                "\xa05",
                "٣",
            )
        ],
    ]
    text = F.col("value")
    df = spark.createDataFrame([case[:1] for case in cases], "value string")
    assert_same_rows(
        df.select(text, parse_amount_or_zero(text), to_whole_number(text)), cases
    )


def test_sliced_scan_matches_window_scan(spark):
    rng = random.Random(3)
    prices = [None, float("nan"), float("inf"), -0.0, 0.0, 1.5]
    rows = [
        (
            rng.choice(["hot", "hot", "cold", "", None]),
            rng.choice(prices),
            seq,
            rng.choice([None] * 9 + [-2, 5, 7]),
        )
        for seq in range(600)
    ]
    df = spark.createDataFrame(rows, "key string, price double, seq int, value int")
    aggregates = RunningAggregates(
        ["key"],
        ["price", -F.col("seq")],
        sums={"sum": F.col("value")},
        latest={"last": F.col("value")},
    )
    with settings(spark, {HOT_GROUP_SETTING: 30}):
        assert_same_rows(sliced_scan(df, aggregates), window_scan(df, aggregates))


def test_skewed_group_is_split_across_partitions(spark):
    df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") + 1)
    )
    with settings(
        spark,
        {
            HOT_GROUP_SETTING: 1_000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        numbered = (
            with_row_number(df, ["key"], ["id"], "place")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    skewed_group = numbered[numbered.key == 0].sort_values("id")
    assert skewed_group.place.tolist() == list(range(1, 40_001))
    assert skewed_group.task.value_counts().max() < len(skewed_group) / 4


@pytest.mark.parametrize("bucket_rows", [100_000, 40])
def test_connected_components_of_chains_stars_and_pairs(spark, bucket_rows):
    groups = [
        range(0, 400),
        range(400, 600),
        *[range(start, start + 2) for start in range(600, 700, 2)],
    ]
    edges = [(node, node + 1) for node in range(399)] + [
        (599, node) for node in range(400, 599)
    ]
    edges += [tuple(pair) for pair in groups[2:]]
    rows = [("one", *edge) for edge in edges] + [("other", 0, 699)]
    with settings(spark, {HOT_GROUP_SETTING: bucket_rows}):
        labels_df = connected_components(
            spark.createDataFrame(rows, "graph string, a bigint, b bigint"), ["graph"]
        )
        actual_df = (
            labels_df.groupBy("graph", "component")
            .agg(F.sort_array(F.collect_list("node")))
            .drop("component")
        )
        assert_same_rows(
            actual_df,
            [("one", list(group)) for group in groups] + [("other", [0, 699])],
        )


def test_finds_all_pairs_within_edit_distance_one(spark):
    alphabet = "aé\U0001f600"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    expected = set()
    for text, pos, num_deleted, char in product(
        texts, range(5), (0, 1), ["", *alphabet]
    ):
        edited = text[:pos] + char + text[pos + num_deleted :]
        if len(edited) < 5:
            expected.add((text, edited, int(text != edited)))
    df = spark.createDataFrame(texts, "string")
    assert_same_rows(
        find_pairs_within_one_edit(df.toDF("typed"), df.toDF("meant")), expected
    )
