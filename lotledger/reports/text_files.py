"""Record-level validation of raw text reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.delimited import (
    ends_inside_quotes,
    has_valid_quoting,
    split_fields,
    split_records_strict,
)
from lotledger.functions.labels import all_matching_labels
from lotledger.operators.relational import union_all
from lotledger.operators.running import running_sums
from lotledger.storage.scratch import materialize

SEPARATORS = {".csv": ",", ".txt": "\t"}


def find_malformed_records(report_files: DataFrame) -> DataFrame:
    """Return one row per record and ``issue``: invalid quoting, or a field count that differs from the header's.

    ``row_no`` is 0 for the header, and ``line_no`` is the 1-based line on which the record starts. A record with an
    unclosed quote extends to the end of its file and has a null field count.
    """
    records = union_all(
        _find_irregular_records(
            report_files.filter(F.col("path").endswith(suffix)), separator
        )
        for suffix, separator in SEPARATORS.items()
    )
    sums = {"blanks": F.col("blank").cast("int"), "all_breaks": F.col("breaks")}
    records = running_sums(materialize(records, "records"), ["path"], ["place"], **sums)
    issues = {
        "unclosed_quote": F.isnull("field_count"),
        "text_after_quote": F.isnotnull("field_count") & ~F.col("sound"),
        "short_record": F.col("field_count") < F.col("header_fields"),
        "long_record": F.col("field_count") > F.col("header_fields"),
    }
    return records.filter(~F.col("blank")).select(
        "path",
        (F.col("place") - F.col("blanks")).alias("row_no"),
        F.explode(all_matching_labels(issues)).alias("issue"),
        (1 + F.col("place") + F.col("all_breaks") - F.col("breaks")).alias("line_no"),
        "field_count",
        "header_fields",
    )


def _find_irregular_records(files: DataFrame, separator: str) -> DataFrame:
    """Return malformed records, plus the blank lines and multiline records that offset later row and line numbers."""

    def count_fields(column: str) -> Column:
        return F.when(
            ~ends_inside_quotes(F.col(column), separator),
            F.size(split_fields(F.col(column), separator)),
        )

    record = F.col("record")
    return (
        files.select(
            "path", split_records_strict(F.col("content"), separator).alias("records")
        )
        .withColumn("header", F.get(F.array_remove("records", ""), 0))
        .withColumn("header_fields", count_fields("header"))
        .select(
            "path",
            "header_fields",
            F.posexplode_outer("records").alias("place", "record"),
        )
        .withColumns(
            {
                "blank": record == "",
                "breaks": F.size(F.split(record, "\n")) - 1,
                "sound": has_valid_quoting(record, separator),
                "field_count": count_fields("record"),
            }
        )
        .filter("blank OR breaks > 0 OR NOT sound OR field_count <> header_fields")
        .drop("record")
    )
