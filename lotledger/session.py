"""SparkSession setup and default job configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # One billing run generates more classes than the default codegen cache holds, so repeated runs would recompile them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# These apply unless the cluster or the caller has set them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A hot SKU can account for a third of all rows; splitting the skewed partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("lotledger").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key in DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, DEFAULT_SETTINGS[key])
    return spark


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share the driver's process, memory and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"
