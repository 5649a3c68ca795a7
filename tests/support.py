"""Test helpers for building input tables, comparing results and capturing Spark execution metrics."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lotledger.queries.definitions import load_sql_definition
from lotledger.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the input table's schema. Missing columns are null."""
    columns = SCHEMAS[table_name].required | SCHEMAS[table_name].extra
    return pa.Table.from_pylist(
        rows,
        pa.schema({column: ARROW_TYPES[dtype] for column, dtype in columns.items()}),
    )


def make_numbered_rows(columns: str, rows: Iterable[tuple]) -> list[dict]:
    """Build row dicts with the given space-separated column names and a 1-based ``seq``."""
    return [
        {"seq": seq, **dict(zip(columns.split(), row))}
        for seq, row in enumerate(rows, 1)
    ]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def run_sql_definition(query_name: str, data_dir: str) -> list[tuple]:
    """Run a query's SQL definition in DuckDB and return the rows."""
    return connect_duckdb(data_dir).execute(load_sql_definition(query_name)).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows are equal as multisets. Doubles use a tolerance because summation order affects rounding."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(expected)


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = repr([value for value in row if not isinstance(value, float)])
        return (
            non_float_key,
            [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)],
            repr(row),
        )

    return sorted(
        map(_to_nested_tuples, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _to_nested_tuples(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _close(a: object, b: object) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def _capture_execution_ids(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the execution ID of every query run inside the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    execution_ids = []

    def run_marker_query() -> int:
        spark.range(0).collect()
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    first_id = run_marker_query() + 1
    yield execution_ids
    execution_ids += range(first_id, run_marker_query())


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final physical plan of every query run inside the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    with _capture_execution_ids(spark) as execution_ids:
        yield plans
    for execution_id in execution_ids:
        plan_tree = (
            status_store.execution(execution_id)
            .get()
            .physicalPlanDescription()
            .partition("\n\n")[0]
        )
        plans.append(plan_tree.partition("== Initial Plan ==")[0])


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict that is populated on exit with the block's ``jobs`` count and ``shuffled_bytes``."""
    spark_context, metrics = spark._jsc.sc(), {}

    def get_totals() -> dict[str, int]:
        spark_context.listenerBus().waitUntilEmpty()
        shuffle_write_bytes = (
            spark_context.statusStore().executorList(True).head().totalShuffleWrite()
        )
        return {
            "jobs": spark_context.dagScheduler().numTotalJobs(),
            "shuffled_bytes": shuffle_write_bytes,
        }

    baseline = get_totals()
    yield metrics
    metrics |= {name: value - baseline[name] for name, value in get_totals().items()}


@contextmanager
def scanned_rows(spark: SparkSession) -> Iterator[Counter[str]]:
    """Yield a counter that is populated on exit with the block's scanned row count per Parquet input or scratch table."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    row_counts = Counter()
    as_java = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": 10_000}
    ), _capture_execution_ids(spark) as execution_ids:
        yield row_counts
    for execution_id in execution_ids:
        metric_values = {
            entry._1(): entry._2()
            for entry in as_java(status_store.executionMetrics(execution_id).toSeq())
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet"):
                table_name = re.search(
                    r"/([\w-]+?)(?:\.parquet|-[0-9a-f]{32})?\], PartitionFilters",
                    node.desc(),
                )[1]
                accumulator_ids = {
                    metric.name(): metric.accumulatorId()
                    for metric in as_java(node.metrics())
                }
                row_counts[table_name] += int(
                    metric_values.get(
                        accumulator_ids["number of output rows"], "0"
                    ).replace(",", "")
                )
