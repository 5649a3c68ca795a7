"""Ingest raw files from a file system into the two inbox tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.text import normalize_uri
from lotledger.sources.tables import Inputs
from lotledger.storage.files import list_input_files, literal, qualify_path


def read_files(
    spark: SparkSession, path: str, recursive: bool = True, pattern: str = "*"
) -> DataFrame:
    """Read the ``path``, ``modified_at`` and binary ``content`` of a file, or of the files in a directory."""
    scan = spark.read.format("binaryFile").load(
        literal(path), recursiveFileLookup=recursive, pathGlobFilter=pattern
    )
    non_empty = scan.select(
        _strip_scheme(F.col("path")),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )

    # Spark lists empty files but returns no rows for them. Add them back so an empty report isn't treated as missing.
    all_paths = list_input_files(scan).select(
        _strip_scheme(normalize_uri(F.col("uri")))
    )
    empty = all_paths.join(non_empty, "path", "left_anti").withColumns(
        {"modified_at": F.now(), "content": F.lit(b"")}
    )
    return non_empty.unionByName(empty).withColumn(
        "modified_at", F.col("modified_at").cast("timestamp_ntz")
    )


def read_inbox(
    spark: SparkSession, directory: str, recursive: bool = True, pattern: str = "*"
) -> Inputs:
    """Read files into ``report_files`` and ``workbooks``, with paths relative to ``directory``."""
    root = _strip_scheme(F.lit(qualify_path(spark, directory)))
    files = read_files(spark, directory, recursive, pattern).withColumn(
        "path", F.substr("path", F.length(root) + 2)
    )
    is_workbook = F.col("path").endswith(".xlsx")
    report_files = files.filter(~is_workbook).withColumn(
        "content", F.make_valid_utf8(F.col("content").cast("string"))
    )
    return Inputs(spark, report_files=report_files, workbooks=files.filter(is_workbook))


def read_workbooks(spark: SparkSession, folder: str) -> Inputs:
    """Read the workbooks in ``folder`` non-recursively, without opening its potentially large text reports."""
    return read_inbox(spark, folder, recursive=False, pattern="*.xlsx")


def _strip_scheme(path: Column) -> Column:
    return F.regexp_replace(path, r"\A[^/]*/+", "/").alias("path")
