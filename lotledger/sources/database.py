"""Read and write the regional stock tables in a SQL database over JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from lotledger.concurrency import run_concurrently
from lotledger.functions.numbers import finite_or_null
from lotledger.operators.relational import union_all
from lotledger.rules import DEFAULT_RULES
from lotledger.session import is_single_process
from lotledger.sources.tables import SCHEMAS

SETTING_PREFIX = "spark.lotledger.jdbc."
URL_SETTING = f"{SETTING_PREFIX}url"

_LOAD_ATTEMPTS = 3
_STOCK_TYPES = SCHEMAS["stock"].required
_STORED_TYPES = {
    name: dtype for name, dtype in _STOCK_TYPES.items() if name != "region"
}


@dataclass(frozen=True)
class StockDatabase:
    """A stock database with one table per region. Reads and writes use the same table mapping.

    Attributes:
        options: Spark JDBC options: ``url`` and, as needed, ``user``, ``password`` and others.
        tables: the table name for each region.
        connections: the maximum number of concurrent connections per table.
    """

    options: Mapping[str, str] = field(repr=False)
    tables: Mapping[str, str] = field(
        default_factory=lambda: DEFAULT_RULES.stock_tables
    )
    connections: int = 8

    @classmethod
    def from_session(
        cls, spark: SparkSession, tables: Mapping[str, str]
    ) -> StockDatabase:
        """Create an instance from the session's ``spark.lotledger.jdbc.*`` settings."""
        settings = {
            key: value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        if URL_SETTING not in settings:
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        return cls(
            {
                key.removeprefix(SETTING_PREFIX): value
                for key, value in settings.items()
            },
            tables,
        )

    @classmethod
    def configured_or_embedded(
        cls, spark: SparkSession, tables: Mapping[str, str]
    ) -> StockDatabase:
        """Like :meth:`from_session`, but fall back to in-memory Derby in local mode if no URL is configured."""
        if spark.conf.get(URL_SETTING, None) or not is_single_process(spark):
            return cls.from_session(spark, tables)
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls({"url": "jdbc:derby:memory:lotledger;create=true"}, tables)

    def replace(self, stock: DataFrame) -> None:
        """Replace every configured region's table. Rows for other regions are not written.

        Rows are loaded into staging tables and the row counts are verified. The staging tables are then swapped in
        atomically, so a failed load leaves the existing stock unchanged.
        """
        sanitized = stock.withColumn("mrp", finite_or_null(F.col("mrp")))
        load_tasks = [
            partial(
                self._load,
                sanitized.filter(F.col("region") == region),
                f"{table}_incoming",
            )
            for region, table in self.tables.items()
        ]
        run_concurrently(stock.sparkSession, *load_tasks)
        for table in self.tables.values():
            # On the initial load, create an empty target table to swap out.
            self._write(sanitized.limit(0), table, "ignore")
        with closing(self._connect(stock.sparkSession)) as connection:
            self._swap_in(connection)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all regions into one stock DataFrame. Raise if a table is missing."""
        region_dfs = run_concurrently(
            spark,
            *[partial(self._read_region, spark, region) for region in self.tables],
        )
        return union_all(region_dfs).select(*_STOCK_TYPES)

    def _load(self, stock: DataFrame, table: str) -> None:
        """Load a table, retrying on a row count mismatch: a task rerun after executor loss may insert duplicates."""
        expected_count = stock.count()
        for _ in range(_LOAD_ATTEMPTS):
            self._write(stock, table, "overwrite")
            count_reader = self._reader(stock.sparkSession).option(
                "query", f"SELECT COUNT(*) AS loaded FROM {table}"
            )
            if (row_count := count_reader.load().first()[0]) == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {row_count} rows instead of {expected_count}, so the old stock was left in force"
        )

    def _write(self, stock: DataFrame, table: str, mode: str) -> None:
        options = {
            "batchsize": 10_000,
            "numPartitions": self.connections,
            **self.options,
        }
        stock.select(*_STORED_TYPES).write.format("jdbc").options(
            **options, dbtable=table
        ).mode(mode).save()

    def _connect(self, spark: SparkSession) -> JavaObject:
        properties = spark._jvm.java.util.Properties()
        properties.update(
            {key: str(value) for key, value in self.options.items() if key != "url"}
        )
        return spark._jvm.java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )

    def _swap_in(self, connection: JavaObject) -> None:
        connection.setAutoCommit(False)
        try:
            with closing(connection.createStatement()) as statement:
                for sql in self._swap_statements():
                    statement.executeUpdate(sql)
            connection.commit()
        except Exception:
            connection.rollback()
            raise

    def _swap_statements(self) -> Iterator[str]:
        dialect = self.options["url"].split(":")[1]
        tables = self.tables.values()
        if dialect in ("mysql", "mariadb"):
            # These databases auto-commit DDL, but can rename multiple tables in one statement.
            cleanup_sql = "DROP TABLE IF EXISTS " + ", ".join(
                f"{table}_replaced" for table in tables
            )
            swaps = ", ".join(
                f"{table} TO {table}_replaced, {table}_incoming TO {table}"
                for table in tables
            )
            yield from (cleanup_sql, f"RENAME TABLE {swaps}", cleanup_sql)
            return
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if dialect in ("derby", "db2")
            else "ALTER TABLE {} RENAME TO {}"
        )
        for table in tables:
            yield from (
                f"DROP TABLE {table}",
                rename_sql.format(f"{table}_incoming", table.rpartition(".")[2]),
            )

    def _read_region(self, spark: SparkSession, region: str) -> DataFrame:
        table = self.tables[region]
        seq_col = self._dialect(spark).quoteIdentifier("seq")
        bounds_query = (
            f"SELECT MIN({seq_col}) AS lowest, MAX({seq_col}) AS highest FROM {table}"
        )
        lower_bound, upper_bound = (
            self._reader(spark).option("query", bounds_query).load().first()
        )
        partition_options = {
            "partitionColumn": "seq",
            "lowerBound": lower_bound or 0,
            "upperBound": upper_bound or 0,
        }
        df = (
            self._reader(spark)
            .options(dbtable=table, numPartitions=self.connections, **partition_options)
            .load()
        )
        typed_cols = [
            F.col(name).cast(dtype).alias(name) for name, dtype in _STORED_TYPES.items()
        ]
        return df.select(F.lit(region).alias("region"), *typed_cols)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            **{"fetchsize": 10_000, **self.options}
        )

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.options["url"]
        )
