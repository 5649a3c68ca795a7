"""Read the input files of many data folders at once.

The inbox is two tables with one row per file: ``report_files`` for text and ``workbooks`` for .xlsx
content. The number of Spark jobs does not depend on the number of folders.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.delimited import (
    field_value,
    first_record,
    split_fields,
    split_records,
)
from lotledger.functions.labels import first_matching_label
from lotledger.functions.text import file_name, folder_name
from lotledger.operators.relational import keep_first, lookup_join, union_all
from lotledger.sources.layouts import Layout
from lotledger.sources.tables import Inputs
from lotledger.sources.workbooks import read_sheet_rows
from lotledger.storage.scratch import materialize

# Text records are repartitioned in chunks of this size, so a large file doesn't cause task skew.
CHUNK_RECORDS = 5_000

_SOURCE_COLUMNS = ("table", "path", "modified_at")


class Inbox:
    """Reader for the files of the given layouts. Only the first file by path is used per folder and layout.

    With ``headers_only``, workbooks are validated but produce no records.
    """

    def __init__(
        self, inputs: Inputs, layouts: Sequence[Layout], headers_only: bool = False
    ) -> None:
        self._inputs = inputs
        self._headers_only = headers_only
        self.layouts = list(layouts)
        self._text_layouts = [layout for layout in layouts if layout.separator]
        self._workbook_layouts = [layout for layout in layouts if not layout.separator]

    @cached_property
    def files(self) -> DataFrame:
        """Each file's ``folder``, ``table``, ``path`` and validation error (``problem``), if any.

        A folder's first unmatched file is included with a null ``table``, so every folder is represented.
        """
        files_df = []
        if self._text_layouts:
            files_df.append(self._text_files.select("table", "path", "problem"))
        if self._workbook_layouts:
            unmatched_df = _with_table_name(
                self._inputs.table("workbooks"), self._workbook_layouts
            ).filter(F.col("table").isNull())
            files_df += [
                self._workbook_problems(),
                unmatched_df.select("table", "path"),
            ]
        files_df = union_all(files_df).withColumn("folder", folder_name(F.col("path")))
        return materialize(
            keep_first(files_df, ["folder", "table"], ["path"]), "inbox-files"
        )

    @property
    def refused(self) -> DataFrame:
        """The files that failed validation, with the reason."""
        return self.files.filter(F.col("problem").isNotNull())

    def records(self, layout: Layout) -> DataFrame:
        """Return the typed data rows from a layout's valid files.

        Each row has its ``folder``, ``path``, ``modified_at``, ``sheet`` and ``row_no``, plus the columns from
        :meth:`Layout.parse_numbers`. Text records are numbered from 1; sheet rows keep their original numbers.
        """
        value_cols = [
            F.get("values", index).alias(name)
            for index, name in enumerate(layout.columns)
        ]
        rows_df = self._values.filter(F.col("table") == layout.table)
        folder = folder_name(F.col("path")).alias("folder")
        return layout.parse_numbers(
            rows_df.select(
                folder, "path", "modified_at", "sheet", "row_no", *value_cols
            )
        )

    def accepted(self, layout: Layout) -> DataFrame:
        return (
            self.records(layout)
            .filter(~F.col("rejected"))
            .drop("rejected", "raw_numbers")
        )

    def stored(self) -> Inbox:
        """Parse all files once and materialize the records, for callers that read them repeatedly."""
        self._values = materialize(
            self._values, "inbox-records", partition_by=["table"]
        )
        return self

    @cached_property
    def _values(self) -> DataFrame:
        """All data rows, each with a ``values`` array in its layout's header order."""
        valid_paths_df = self.files.filter(
            F.col("table").isNotNull() & F.col("problem").isNull()
        ).select("path")
        dfs = []
        if self._text_layouts:
            dfs.append(
                self._text_values(
                    lookup_join(self._text_files, valid_paths_df, ["path"], "left_semi")
                )
            )
        if self._workbook_layouts:
            dfs.append(
                self._sheet_values(
                    lookup_join(self._sheet_rows, valid_paths_df, ["path"], "left_semi")
                )
            )
        return union_all(dfs)

    @cached_property
    def _text_files(self) -> DataFrame:
        layouts = self._text_layouts
        header_record = _per_separator(
            layouts, lambda separator: first_record(F.col("content"), separator)
        )
        fields = _per_separator(
            layouts, lambda separator: split_fields(F.col("first"), separator)
        )
        validation_error = F.when(F.col("first") == "", "is empty").otherwise(
            _describe_missing("headers", _required_headers(layouts), "header")
        )
        return (
            _with_table_name(self._inputs.table("report_files"), layouts)
            .withColumn("first", header_record)
            .withColumn("header", F.transform(fields, field_value))
            .withColumn("problem", validation_error)
        )

    def _text_values(self, files_df: DataFrame) -> DataFrame:
        layouts = self._text_layouts
        records = _per_separator(
            layouts, lambda separator: split_records(F.col("content"), separator)
        )
        chunk_starts = F.sequence(F.lit(1), F.size("records"), F.lit(CHUNK_RECORDS))
        chunks = F.transform(
            chunk_starts, lambda start: F.slice("records", start, CHUNK_RECORDS)
        )
        fields = _per_separator(
            layouts, lambda separator: split_fields(F.col("record"), separator)
        )
        max_columns = max(len(layout.headers) for layout in layouts)
        value_cols = [
            field_value(F.get("fields", F.get("places", index)))
            for index in range(max_columns)
        ]
        return (
            files_df.select(
                *_SOURCE_COLUMNS, _header_indices(layouts), records.alias("records")
            )
            .select(
                *_SOURCE_COLUMNS,
                "places",
                F.posexplode_outer(chunks).alias("chunk_no", "chunk"),
            )
            .repartition("path", "chunk_no")
            .select(
                *_SOURCE_COLUMNS,
                "places",
                "chunk_no",
                F.posexplode_outer("chunk").alias("offset", "record"),
            )
            .withColumn(
                "row_no",
                F.col("chunk_no").cast("bigint") * CHUNK_RECORDS + F.col("offset"),
            )
            .withColumn("fields", fields)
            .filter(F.col("row_no") > 0)
            .select(
                *_SOURCE_COLUMNS,
                F.lit(None).cast("string").alias("sheet"),
                "row_no",
                F.array(*value_cols).alias("values"),
            )
        )

    @cached_property
    def _sheet_rows(self) -> DataFrame:
        """The header row of every sheet, and the data rows projected to the columns the layouts require."""
        layouts = self._workbook_layouts
        workbooks_df = _with_table_name(
            self._inputs.table("workbooks"), layouts
        ).filter(F.col("table").isNotNull())
        is_required_sheet = _per_layout(
            layouts,
            lambda layout: (
                F.col("sheet").isin(*layout.sheets)
                if layout.sheets
                else F.col("sheet_no") == 1
            ),
        )
        requests = [
            (layout.name_regex, layout.sheets, list(layout.headers))
            for layout in layouts
        ]
        rows_df = read_sheet_rows(
            workbooks_df,
            partial(_get_requested_headers, [] if self._headers_only else requests),
        )
        return materialize(
            _with_table_name(rows_df, layouts).withColumn("wanted", is_required_sheet),
            "sheet-rows",
        )

    def _workbook_problems(self) -> DataFrame:
        layouts = self._workbook_layouts
        header_error = F.concat(
            F.lit("sheet "),
            "sheet",
            F.lit(" "),
            _describe_missing("headers", _required_headers(layouts), "cells"),
        )
        required_sheets = _per_layout(
            layouts, lambda layout: F.lit(list(layout.sheets)).cast("array<string>")
        )
        validation_error = F.coalesce(
            F.concat(F.lit("is unreadable: "), "error"),
            _describe_missing("sheets", required_sheets, "sheets"),
            "header_problem",
        )
        return (
            self._sheet_rows.filter((F.col("row_no") == 1) | F.col("error").isNotNull())
            .groupBy("table", "path")
            .agg(
                F.min("error").alias("error"),
                F.collect_set(F.when(F.col("wanted"), F.col("sheet"))).alias("sheets"),
                F.min(F.when(F.col("wanted"), header_error)).alias("header_problem"),
            )
            .select("table", "path", validation_error.alias("problem"))
        )

    def _sheet_values(self, rows_df: DataFrame) -> DataFrame:
        data_rows_df = rows_df.filter(F.col("wanted") & (F.col("row_no") > 1))
        return data_rows_df.select(
            *_SOURCE_COLUMNS, "sheet", "row_no", F.col("cells").alias("values")
        )


def rejected_rows(records: DataFrame) -> DataFrame:
    """Return the source location and raw numeric strings of each rejected record."""
    return records.filter("rejected").select(
        "folder", "path", "sheet", "row_no", "raw_numbers"
    )


def _get_requested_headers(
    requests: Sequence[tuple], path: str, sheet_no: int, sheet: str
) -> list[str]:
    for name_regex, sheets, headers in requests:
        if re.fullmatch(name_regex, path.rpartition("/")[2]):
            return headers if (sheet in sheets if sheets else sheet_no == 1) else []
    return []


def _with_table_name(files_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    name = file_name(F.col("path"))
    return files_df.withColumn(
        "table",
        first_matching_label(
            {layout.table: layout.matches(name) for layout in layouts}
        ),
    )


def _per_layout(
    layouts: Sequence[Layout], build_expr: Callable[[Layout], Column]
) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("table") == layout.table, build_expr(layout))
            for layout in layouts
        ]
    )


def _per_separator(
    layouts: Sequence[Layout], build_expr: Callable[[str], Column]
) -> Column:
    tables_by_separator = {}
    for layout in layouts:
        tables_by_separator.setdefault(layout.separator, []).append(layout.table)
    return F.coalesce(
        *[
            F.when(F.col("table").isin(names), build_expr(separator))
            for separator, names in tables_by_separator.items()
        ]
    )


def _required_headers(layouts: Sequence[Layout]) -> Column:
    return _per_layout(layouts, lambda layout: F.lit(list(layout.headers)))


def _header_indices(layouts: Sequence[Layout]) -> Column:
    """Return the zero-based index of the first occurrence of each required header."""
    indices = F.transform(
        _required_headers(layouts),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    return indices.alias("places")


def _describe_missing(kind: str, required: Column, actual_col: str) -> Column:
    missing = F.array_except(required, actual_col)
    return F.when(
        F.array_size(missing) > 0,
        F.concat(F.lit(f"lacks the {kind} "), F.array_join(missing, ", ")),
    )
