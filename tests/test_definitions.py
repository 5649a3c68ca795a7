"""Check that each query with a SQL definition returns the same rows as that definition."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from lotledger.operators.running import HOT_GROUP_SETTING
from lotledger.queries import get_all_queries
from lotledger.queries.definitions import load_sql_definition, has_sql_definition
from tests.support import assert_same_rows, run_sql_definition, connect_duckdb, settings

QUERIES = {
    name: query for name, query in get_all_queries().items() if has_sql_definition(name)
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict[str, Future]:
    """Collect each query's columns and rows concurrently, since one query on small data leaves most cores idle."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.columns, result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(run_query, query) for name, query in QUERIES.items()
        }
    return futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(results, data_dir, name):
    columns, rows = results[name].result()
    expected = connect_duckdb(data_dir).execute(load_sql_definition(name))
    assert columns == [column for column, *_ in expected.description]
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize(
    "name",
    [
        "order_invoices",
        "audit_sample",
        "price_outliers",
        "stock_abc_classes",
        "stream_stockout_alerts",
    ],
)
def test_splitting_skewed_groups_preserves_results(spark, sample_dir, name):
    with settings(spark, {HOT_GROUP_SETTING: 40}):
        assert_same_rows(
            QUERIES[name](spark, sample_dir), run_sql_definition(name, sample_dir)
        )
