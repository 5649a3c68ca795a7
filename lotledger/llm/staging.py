"""Scratch tables and row keys for operators that make multiple passes over a corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lotledger.llm.tasks import temp_column_name
from lotledger.storage.scratch import materialize, new_scratch_path, scratch_step

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run_staged(
    spark: SparkSession, purpose: str, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the output of ``build_result`` in shared storage and clean up its intermediate scratch tables.

    Every step writes a table, which is used for recovery if an executor is lost. The step's shuffle
    files are then no longer needed, so eager shuffle cleanup is enabled.
    """
    path = new_scratch_path(spark, purpose)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_step(spark):
            result_df = build_result()
            result_df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(result_df.schema).parquet(path)


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique row key, and return the DataFrame and the key column's name.

    Uses ``doc_id`` if it is a unique, non-null integer. Otherwise a surrogate key is generated and
    materialized, so that it is stable across passes.
    """
    key_col = temp_column_name()
    if isinstance(docs.select("doc_id").schema[0].dataType, IntegralType):
        n_rows, n_distinct_ids = docs.agg(
            F.count("*"), F.count_distinct("doc_id")
        ).first()
        if n_rows == n_distinct_ids:
            return docs.withColumn(key_col, F.col("doc_id").cast("long")), key_col
    return (
        materialize(
            docs.withColumn(key_col, F.monotonically_increasing_id()), "numbered"
        ),
        key_col,
    )
