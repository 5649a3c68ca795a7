"""Tests for the stock tables, using an embedded in-memory database."""

from collections import Counter
from dataclasses import replace
from unittest.mock import Mock
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from lotledger.rules import DEFAULT_RULES
from lotledger.sources.database import URL_SETTING, StockDatabase
from lotledger.sources.tables import SCHEMAS
from tests.support import assert_same_rows

EDGE_CASE_LOTS = [
    (-(2**63), "GUJARAT", "", " 007 ", 5e-324, 2**63 - 1),
    (2**63 - 1, "GUJARAT", "x" * 70_000, "\U0001f600'\x00", 1.7e308, -(2**63)),
    (3, "HARYANA", None, None, None, None),
]


@pytest.fixture
def database(spark) -> StockDatabase:
    tables = {
        region: f"{table}_{uuid4().hex}"
        for region, table in DEFAULT_RULES.stock_tables.items()
    }
    return StockDatabase.configured_or_embedded(spark, tables)


@pytest.fixture
def stock(spark):
    return spark.createDataFrame(EDGE_CASE_LOTS, SCHEMAS["stock"].ddl())


def test_extreme_values_round_trip_and_reload_overwrites(spark, database, stock):
    database.replace(stock)
    assert_same_rows(database.read(spark), EDGE_CASE_LOTS)
    database.replace(stock.filter("seq = 3"))
    assert_same_rows(database.read(spark), EDGE_CASE_LOTS[2:])


def test_failed_load_preserves_existing_stock(spark, database, stock):
    database.replace(stock)
    failing_expr = F.when(
        F.col("seq") == 3, F.raise_error("stopped for the test")
    ).otherwise(F.lit(1))
    with pytest.raises(Exception, match="stopped for the test"):
        database.replace(stock.withColumn("stock", failing_expr))
    assert_same_rows(database.read(spark), EDGE_CASE_LOTS)


def test_failed_initial_load_leaves_no_empty_stock_tables(spark, database, stock):
    with pytest.raises(Exception, match="stopped for the test"):
        database.replace(
            stock.withColumn(
                "stock", F.raise_error("stopped for the test").cast("bigint")
            )
        )
    with pytest.raises(Exception, match="does not exist|FAILED_JDBC"):
        database.read(spark)


def test_task_retry_does_not_duplicate_stock_rows(spark, database, stock, monkeypatch):
    original_write = StockDatabase._write
    pending_duplicates = Counter()

    def write_twice(self, df, table, mode):
        original_write(self, df, table, mode)
        if pending_duplicates[table] > 0:
            pending_duplicates[table] -= 1
            original_write(self, df, table, "append")

    monkeypatch.setattr(StockDatabase, "_write", write_twice)
    pending_duplicates[f"{database.tables['HARYANA']}_incoming"] = 1
    database.replace(stock)
    pending_duplicates[f"{database.tables['HARYANA']}_incoming"] = 99
    with pytest.raises(RuntimeError, match="2 rows instead of 1"):
        database.replace(stock.filter("seq = 3"))
    assert_same_rows(database.read(spark), EDGE_CASE_LOTS)


def test_mysql_swaps_all_tables_in_one_statement():
    connection = Mock()
    StockDatabase({"url": "jdbc:mysql://host/db"}, {"A": "a", "B": "db.b"})._swap_in(
        connection
    )
    assert [
        call.args[0]
        for call in connection.createStatement().executeUpdate.call_args_list
    ] == [
        "DROP TABLE IF EXISTS a_replaced, db.b_replaced",
        "RENAME TABLE a TO a_replaced, a_incoming TO a, db.b TO db.b_replaced, db.b_incoming TO db.b",
        "DROP TABLE IF EXISTS a_replaced, db.b_replaced",
    ]


def test_missing_table_or_database_raises(spark, database):
    with pytest.raises(Exception, match="does not exist|FAILED_JDBC"):
        database.read(spark)
    with pytest.raises(Exception, match="not found|FAILED_JDBC"):
        replace(database, options={"url": "jdbc:derby:memory:absent"}).read(spark)
    with pytest.raises(RuntimeError, match=URL_SETTING):
        StockDatabase.from_session(spark, database.tables)
