"""Validate, load and bill the data folders of an inbox, or a single data folder of any size."""

from __future__ import annotations

import logging
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lotledger.concurrency import run_concurrently
from lotledger.operators.relational import lookup_join, union_all
from lotledger.operators.running import with_row_number
from lotledger.plans.billing import Billing
from lotledger.plans.report import publish_report, write_report
from lotledger.plans.report_workbooks import write_report_workbooks
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.sources.csv_files import scan_matching_reports
from lotledger.sources.directory import read_files
from lotledger.sources.inbox import Inbox, rejected_rows
from lotledger.sources.layouts import Layout, get_all_layouts, sheet_region
from lotledger.sources.tables import Inputs, SchemaError
from lotledger.storage.files import exists
from lotledger.storage.scratch import materialize
from lotledger.storage.store import Store, Version

log = logging.getLogger(__name__)

# Row numbers in a workbook have at most nine digits.
_ROWS_PER_PART = 10**9


def validate_files(inbox: Inbox) -> DataFrame:
    """Return one row per folder and expected file, with its ``status`` and, if not 'ok', the ``problem``."""
    layout_structs = [
        F.struct(
            F.lit(layout.table).alias("table"),
            F.lit(layout.file_pattern).alias("file_pattern"),
            F.lit(layout.optional).alias("optional"),
        )
        for layout in inbox.layouts
    ]
    expected_files = (
        inbox.files.select("folder")
        .distinct()
        .select("folder", F.inline(F.array(*layout_structs)))
    )
    is_missing = F.col("path").isNull()
    return lookup_join(expected_files, inbox.files, ["folder", "table"]).select(
        "folder",
        "table",
        "file_pattern",
        "path",
        F.when(is_missing, "missing")
        .when(F.col("problem").isNull(), "ok")
        .otherwise("invalid")
        .alias("status"),
        F.when(is_missing, "is missing").otherwise(F.col("problem")).alias("problem"),
        F.when(is_missing, ~F.col("optional"))
        .otherwise(F.col("problem").isNotNull())
        .alias("blocks_billing"),
    )


def check_folder_readiness(inbox: Inbox) -> DataFrame:
    """Return one row per folder, with the status of each input and whether the folder is ``ready`` for billing."""
    file_status = F.when(F.col("problem").isNull(), "ok").otherwise("invalid")
    status_aggs, ready_conditions = [], []
    for layout in inbox.layouts:
        status_column = f"{layout.table}_status"
        status_aggs.append(
            F.coalesce(
                F.max(F.when(F.col("table") == layout.table, file_status)),
                F.lit("missing"),
            ).alias(status_column)
        )
        ready_conditions.append(
            F.col(status_column) != "invalid"
            if layout.optional
            else F.col(status_column) == "ok"
        )
    return (
        inbox.files.groupBy("folder")
        .agg(*status_aggs)
        .withColumn("ready", reduce(and_, ready_conditions))
    )


def write_file_problems(inbox: Inbox, version: Version) -> None:
    """Write missing and invalid files to ``file_problems``. Executors log each one; the driver logs the counts."""
    version.write(
        "file_problems", validate_files(inbox).filter(F.col("status") != "ok")
    )
    problems = version.read("file_problems")
    counts = problems.groupBy("file_pattern", "status").count()
    _, counts = run_concurrently(
        problems.sparkSession,
        partial(problems.foreach, _log_file_problem),
        counts.collect,
    )
    for file_pattern, status, folder_count in sorted(counts):
        log.warning(
            "%s is %s in %d folders; see %s",
            file_pattern,
            status,
            folder_count,
            version.path("file_problems"),
        )


def _log_file_problem(problem: Row) -> None:
    log.warning("%s: %s %s", problem.folder, problem.file_pattern, problem.problem)


def load_reports(inbox: Inbox, store: Store) -> None:
    """Publish each layout's records as a table, plus ``file_problems`` and a ``quarantine`` table of rejected rows."""
    tables = {layout.table: inbox.records(layout) for layout in inbox.layouts}
    with store.publish() as version:
        run_concurrently(
            store.spark,
            partial(version.write_all, **tables),
            partial(write_file_problems, inbox, version),
        )
        version.write(
            "quarantine",
            union_all(rejected_rows(version.read(table)) for table in tables),
        )


def bill_folders(
    files: Inputs,
    store: Store,
    rules: BillingRules = DEFAULT_RULES,
    as_workbooks: bool = False,
) -> None:
    """Bill each ready folder independently, and publish ``report``, ``file_problems`` and ``quarantine``.

    The folder is an additional key column, so all folders share the same Spark jobs and are published together.
    With ``as_workbooks``, each folder's report is also written as a spreadsheet.
    """
    inbox = Inbox(files, get_all_layouts(rules)).stored()
    ready_folders = materialize(
        check_folder_readiness(inbox).filter("ready").select("folder"), "ready-folders"
    )
    records = {layout.table: inbox.records(layout) for layout in inbox.layouts}
    tables = {
        layout.table: _to_input_table(records[layout.table], layout, rules, "folder")
        for layout in inbox.layouts
    }
    tables["shipments"] = lookup_join(
        tables["shipments"], ready_folders, ["folder"], "left_semi"
    )
    with store.publish() as version:
        run_concurrently(
            store.spark,
            partial(
                write_report,
                Billing(Inputs(store.spark, **tables), rules, scope=["folder"]),
                version,
            ),
            partial(write_file_problems, inbox, version),
            partial(
                version.write,
                "quarantine",
                union_all(map(rejected_rows, records.values())),
            ),
        )
        if as_workbooks:
            write_report_workbooks(version, ready_folders, rules)


def bill_folder(
    folder: str,
    stock: DataFrame | None,
    store: Store,
    rules: BillingRules = DEFAULT_RULES,
) -> None:
    """Bill one folder on a file system, and publish its ``report`` and a ``quarantine`` table of rejected rows."""
    inputs, rejected = read_data_folder(store.spark, folder, rules, stock)
    publish_report(Billing(inputs, rules), store, quarantine=rejected)


def read_data_folder(
    spark: SparkSession,
    folder: str,
    rules: BillingRules = DEFAULT_RULES,
    stock: DataFrame | None = None,
) -> tuple[Inputs, DataFrame]:
    """Read one folder on a file system and return its inputs and rejected rows. Raise if a file is unusable.

    Each input is a file, or a directory of part files ordered by name. Text reports can be of any size.
    If ``stock`` is provided (e.g. from a database), no stock workbook is required.
    """
    layouts = [
        layout
        for layout in get_all_layouts(rules)
        if stock is None or layout.table != "stock"
    ]

    def read_records(layout: Layout) -> DataFrame:
        return (
            scan_matching_reports(spark, folder, layout)
            if layout.separator
            else _scan_sheets(spark, folder, layout)
        )

    records = run_concurrently(
        spark, *[partial(read_records, layout) for layout in layouts]
    )
    tables = {"stock": stock} | {
        layout.table: _to_input_table(df, layout, rules)
        for layout, df in zip(layouts, records)
    }
    return Inputs(spark, **tables), rejected_rows(union_all(records)).drop("folder")


def _scan_sheets(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Read the records of a workbook or its part files, treating each part as a separate data folder."""
    if not exists(spark, f"{folder}/{layout.file_pattern}"):
        raise FileNotFoundError(f"{folder} has no {layout.file_pattern}")
    parts = read_files(spark, f"{folder}/{layout.file_pattern}")
    parts = parts.withColumn("path", F.concat("path", F.lit(f"/{layout.file_pattern}")))
    inbox = Inbox(Inputs(spark, workbooks=parts), [layout])
    part_count, problem = inbox.files.agg(
        F.count("*"), F.min(F.concat("folder", F.lit(" "), "problem"))
    ).first()
    if problem or not part_count:
        raise SchemaError(problem or f"{folder}/{layout.file_pattern} has no parts")
    part_numbers = with_row_number(
        inbox.files.select("table", "folder"), ["table"], ["folder"], "part_no"
    ).drop("table")
    records = lookup_join(inbox.records(layout), part_numbers, ["folder"]).withColumn(
        "path", F.col("folder")
    )
    return records.withColumn(
        "seq", (F.col("part_no") - 1) * _ROWS_PER_PART + F.col("row_no")
    )


def _to_input_table(
    records: DataFrame, layout: Layout, rules: BillingRules, *scope: str
) -> DataFrame:
    """Project accepted records to the input table schema, using ``row_no`` as ``seq`` if that column is absent."""
    seq = "seq" if "seq" in records.columns else F.col("row_no").alias("seq")
    region_columns = (
        [sheet_region(rules).alias("region")] if layout.table == "stock" else []
    )
    return records.filter(~F.col("rejected")).select(
        *scope, seq, *region_columns, *layout.columns
    )
