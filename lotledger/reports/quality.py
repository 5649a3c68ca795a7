"""Data quality checks to run on the inputs before billing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.concurrency import run_concurrently
from lotledger.functions.labels import all_matching_labels, first_matching_label
from lotledger.functions.money import AMOUNT_COLUMNS
from lotledger.functions.numbers import is_finite, parse_amount, sum_where
from lotledger.functions.text import normalize_text, is_padded
from lotledger.operators.relational import lookup_join, union_all, has_multiple_values
from lotledger.operators.running import lower_median
from lotledger.operators.shipments import ITEM_KEY
from lotledger.operators.similarity import find_pairs_within_one_edit
from lotledger.storage.scratch import materialize


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, blank, padded and distinct values in every string column. Each table is scanned once."""
    value, frequency = F.col("value"), F.col("copies")
    is_blank = F.trim(value) == ""
    value_counts = union_all(
        _count_values(df).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        sum_where(frequency).alias("row_count"),
        sum_where(frequency, value.isNull()).alias("null_count"),
        sum_where(frequency, is_blank).alias("blank_count"),
        sum_where(frequency, ~is_blank & is_padded(value)).alias("padded_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
    )


def _count_values(df: DataFrame) -> DataFrame:
    """Count the occurrences (``copies``) of each value per string column.

    A placeholder row per column ensures that empty tables still appear in the profile.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    values = df.select(F.posexplode(F.array(*string_columns)).alias("place", "value"))
    counts = values.groupBy("place", "value").agg(F.count("*").alias("copies"))
    placeholders = df.sparkSession.range(len(string_columns), numPartitions=1).select(
        F.col("id").cast("int").alias("place")
    )
    return union_all([counts, placeholders]).withColumn(
        "column_name", F.get(F.lit(string_columns), "place")
    )


def check_products(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Validate products, returning one row per product row and ``issue``."""
    duplicate_skus = (
        products.filter(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(
            F.count("*").alias("entries"),
            has_multiple_values("moq", "stock_sku").alias("conflicting"),
        )
        .filter(F.col("entries") > 1)
    )
    stocked_skus = (
        stock.select("stock_sku").distinct().withColumn("stocked", F.lit(True))
    )
    issue_conditions = {
        "no_sku": F.col("sku").isNull(),
        "padded_sku": is_padded(F.col("sku")),
        "bad_moq": F.col("moq").isNull() | (F.col("moq") <= 0),
        "no_stock_sku": F.col("stock_sku").isNull(),
        "not_stocked": F.col("stock_sku").isNotNull() & F.col("stocked").isNull(),
        "conflicting_sku": F.col("conflicting"),
        "repeated_sku": ~F.col("conflicting"),
    }
    return lookup_join(
        lookup_join(products, duplicate_skus, ["sku"]), stocked_skus, ["stock_sku"]
    ).select("seq", _explode_issues(issue_conditions), "sku")


def check_stock(stock: DataFrame) -> DataFrame:
    """Validate stock, returning one row per stock row and ``issue``.

    Rows with the same scancode are compared using min/max aggregates.
    """
    with_scancode = stock.filter(F.col("scancode").isNotNull())
    balance_key = ["scancode", "region"]
    listing_key = ["scancode", "region", "stock_sku"]
    balance_issues = (
        with_scancode.groupBy(*balance_key)
        .agg(
            has_multiple_values("stock_sku").alias("shared"),
            has_multiple_values("stock").alias("conflicting"),
        )
        .filter(F.col("shared") | F.col("conflicting"))
    )
    duplicate_lots = (
        with_scancode.groupBy(*listing_key)
        .agg((F.count("*") > 1).alias("repeated"))
        .filter("repeated")
    )
    mrp = F.col("mrp")
    issue_conditions = {
        "no_stock_sku": F.col("stock_sku").isNull(),
        "no_scancode": F.col("scancode").isNull(),
        "no_stock": F.col("stock").isNull(),
        "negative_stock": F.col("stock") < 0,
        "bad_mrp": mrp.isNull() | ~is_finite(mrp) | (mrp <= 0),
        "repeated_lot": F.col("repeated"),
        "shared_lot": F.col("shared"),
        "conflicting_stock": F.col("conflicting"),
    }
    flagged_stock = lookup_join(
        lookup_join(stock, balance_issues, balance_key), duplicate_lots, listing_key
    )
    return flagged_stock.select(
        "seq", _explode_issues(issue_conditions), "region", "stock_sku", "scancode"
    )


def _explode_issues(issue_conditions: Mapping[str, Column]) -> Column:
    return F.explode(all_matching_labels(issue_conditions)).alias("issue")


def find_unparseable_amounts(priced_lines: DataFrame) -> DataFrame:
    """Find non-blank amount strings in priced order lines that fail to parse and therefore default to 0."""
    raw_text = F.col("raw_text")
    return (
        priced_lines.unpivot("seq", list(AMOUNT_COLUMNS), "column_name", "raw_text")
        .filter(raw_text.rlike(r"\S") & parse_amount(raw_text).isNull())
        .groupBy("column_name", "raw_text")
        .agg(F.count("*").alias("line_count"), F.min("seq").alias("first_seq"))
    )


def find_price_outliers(
    priced_lines: DataFrame, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Find order lines whose pack price differs from their listing's median by more than a factor of ``factor``."""
    price = F.col("pack_price")
    median_price = F.col("usual_price")
    lines = priced_lines.filter(F.col("qty") > 0).select(
        "seq", *ITEM_KEY, "net_amt", "qty"
    )
    lines = materialize(lines, "priced-lines").filter(F.col("net_amt") > 0)
    lines = lines.select(
        "seq", *ITEM_KEY, (F.col("net_amt") / F.col("qty")).alias("pack_price")
    )
    medians = lower_median(lines, ["sku"], "pack_price").filter(
        F.col("group_rows") >= min_lines
    )
    direction = first_matching_label(
        {"high": price > factor * median_price, "low": price * factor < median_price}
    )
    return (
        lookup_join(
            lines, medians.select("sku", price.alias("usual_price")), ["sku"], "inner"
        )
        .withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
    )


def suggest_listings(shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Suggest the closest listing within edit distance 1 for each unlisted shipped SKU, ignoring case and padding."""
    listed_skus = products.filter(F.col("sku").isNotNull()).select("sku").distinct()
    shipped_skus = (
        shipments.filter(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.count("*").alias("line_count"))
    )
    unlisted_skus = shipped_skus.join(listed_skus, "sku", "left_anti").withColumn(
        "typed", normalize_text("sku")
    )
    normalized_skus = listed_skus.groupBy(normalize_text("sku").alias("meant")).agg(
        F.count("*").alias("spellings"), F.min("sku").alias("suggestion")
    )
    unknown_skus, known_skus = run_concurrently(
        shipments.sparkSession,
        lambda: materialize(unlisted_skus, "unknown-skus"),
        lambda: materialize(normalized_skus, "known-skus"),
    )
    candidates = (
        lookup_join(
            find_pairs_within_one_edit(
                unknown_skus.select("typed").distinct(), known_skus.select("meant")
            ),
            known_skus,
            ["meant"],
        )
        .groupBy("typed")
        .agg(
            F.sum("spellings").alias("candidate_count"),
            F.min(F.struct("distance", "suggestion")).alias("best"),
        )
    )
    return (
        lookup_join(unknown_skus, candidates, ["typed"])
        .fillna(0, ["candidate_count"])
        .select(
            "sku", "line_count", "candidate_count", "best.suggestion", "best.distance"
        )
    )
