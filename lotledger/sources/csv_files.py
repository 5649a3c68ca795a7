"""Read delimited files of any size in parallel, preserving row order."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain, pairwise
from operator import or_
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.functions.delimited import field_value, has_valid_quoting, split_fields
from lotledger.functions.text import normalize_uri
from lotledger.operators.relational import lookup_join
from lotledger.sources.layouts import Layout
from lotledger.sources.tables import SchemaError
from lotledger.storage.files import list_input_files, list_names, literal
from lotledger.storage.scratch import materialize

log = logging.getLogger(__name__)

# Write nulls as empty fields and empty strings as "", and preserve all other strings exactly.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The possible initial states of a file block, mapped to whether a quote is open.
_QUOTE_STATES = {"outside": False, "inside": True}
_RECORD_KEY = ("path", "row_no", "is_header")


class MalformedQuotingError(ValueError):
    """Raised when an unbalanced quote would merge a report's subsequent rows into one field."""


def write_lossless_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    df.write.options(**_LOSSLESS_CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def read_lossless_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Recursively read the files written by :func:`write_lossless_csv` under ``path``."""
    # Spark reads empty strings as null unless nullValue is a sentinel that doesn't occur in the data.
    options = {
        "nullValue": uuid4().hex,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return (
        spark.read.schema(schema)
        .options(**_LOSSLESS_CSV_OPTIONS, **options, recursiveFileLookup=True)
        .csv(path)
    )


def number_in_file_order(
    scan: DataFrame, output_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file name and then by position in the file.

    Numbering is partitioned by the ``per`` columns, which must be constant within a file. Each file block is read
    sequentially by one task, so a running total of block row counts is enough and the rows need no sorting.
    """
    block_key = ["_file", "_block_start"]
    indexed = scan.withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            "_block_start": F.col("_metadata.file_block_start"),
            "_place": F.monotonically_increasing_id(),
        }
    )
    indexed = materialize(indexed, "file-rows", compact=True)
    preceding = (
        Window.partitionBy(*per)
        .orderBy(*block_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        indexed.groupBy(*per, *block_key)
        .agg(F.count("*").alias("rows"), F.min("_place").alias("first_place"))
        .select(
            *block_key,
            (
                F.coalesce(F.sum("rows").over(preceding), F.lit(0))
                + 1
                - F.col("first_place")
            ).alias("_shift"),
        )
    )
    # Broadcast explicitly: Spark can't estimate that there is only one offset per block and would shuffle all rows.
    with_offsets = lookup_join(indexed, F.broadcast(offsets), block_key)
    return with_offsets.select(
        *scan.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def scan_reports(
    spark: SparkSession, paths: Sequence[str], layout: Layout
) -> DataFrame:
    """Read CSV or TSV files, or directories of them, resolving columns from each file's own header.

    ``row_no`` numbers records across all files in file name order. Files are split across tasks even if they contain
    quoted line breaks. Raises an error if a file lacks a required header or malformed quoting would merge rows.
    """
    scan = spark.read.text([literal(path) for path in paths], lineSep="\n")
    separator = layout.separator
    records = _assemble_records(scan, separator)
    header = F.transform(split_fields(F.col("record"), separator), field_value).alias(
        "header"
    )
    files = list_input_files(scan).select(normalize_uri(F.col("uri")).alias("path"))
    headers = materialize(
        lookup_join(
            files, records.filter("is_header").select("path", header), ["path"]
        ),
        "headers",
    )

    required = F.lit(list(layout.headers))
    missing = F.coalesce(F.array_except(required, "header"), required).alias("missing")
    if (
        invalid_file := headers.select("path", missing)
        .filter(F.size("missing") > 0)
        .orderBy("path")
        .first()
    ):
        raise SchemaError(
            f"{invalid_file.path} lacks the headers {invalid_file.missing}"
        )

    positions = [
        F.array_position("header", name).cast("int").alias(column)
        for name, column in layout.headers.items()
    ]
    df = lookup_join(
        records.filter(~F.col("is_header")),
        headers.select("path", *positions),
        ["path"],
    )
    # Unquoting each column separately would exceed the JVM's code size limit for compilation, and few records still have quotes.
    fields = split_fields(F.col("record"), separator)
    has_quotes = F.col("record").contains('"')
    df = df.withColumn(
        "fields", F.when(has_quotes, F.transform(fields, field_value)).otherwise(fields)
    )
    raw_values = {
        column: F.try_element_at("fields", column) for column in layout.columns
    }
    values = [
        F.when(value != "", value).alias(column) for column, value in raw_values.items()
    ]
    # Spark pushes filters down through a plain projection, which would re-split the record for every field reference.
    return layout.parse_numbers(
        df.select(F.inline_outer(F.array(F.struct(*values))), "path", "row_no")
    )


def _assemble_records(scan: DataFrame, separator: str) -> DataFrame:
    """Assemble the lines of a text scan into records with ``path``, ``row_no``, ``is_header`` and ``record``.

    A task can't know whether its file block starts inside quotes, so it evaluates both initial states. One summary
    row per block is then enough to resolve the actual state.
    """
    metrics = Observation()
    lines = _with_both_quote_states(scan, separator).observe(
        metrics, F.count_if("open_from_outside").alias("open")
    )
    lines = materialize(lines, "lines")
    state_cols = [
        "open_from_outside",
        "open_from_inside",
        "begun_from_outside",
        "begun_from_inside",
    ]
    blocks = lines.filter(F.isnotnull("uri")).withColumn(
        "path", normalize_uri(F.col("uri"))
    )
    blocks = blocks.select("block_id", "path", "block", *state_cols)
    file_window = Window.partitionBy("path").orderBy("block")
    global_window = Window.orderBy("path", "block")
    blocks = _accumulate_quote_states(blocks, file_window)
    blocks = blocks.withColumn(
        "inside", F.lag("open_from_outside", 1, False).over(file_window)
    )
    blocks = blocks.withColumn(
        "before_in_file",
        F.sum(_select_by_quote_state("begun")).over(file_window)
        - _select_by_quote_state("begun"),
    )
    header_count = F.dense_rank().over(Window.orderBy("path"))
    blocks = blocks.withColumn(
        "before",
        F.sum(_select_by_quote_state("begun")).over(global_window)
        - _select_by_quote_state("begun")
        - header_count,
    )
    blocks = materialize(blocks.drop(*state_cols[1:]), "blocks")

    # A header is the first record of its block. This redundant predicate lets header lookups skip the other lines.
    maybe_header = (F.col("begun_from_outside") <= 1) | (
        F.col("begun_from_inside") <= 1
    )
    is_header = maybe_header & (
        F.col("before_in_file") + _select_by_quote_state("begun") == 1
    )
    lines = lookup_join(lines, blocks.drop("block", "open_from_outside"), ["block_id"])
    lines = lines.withColumns(
        {
            "row_no": F.col("before") + _select_by_quote_state("begun"),
            "is_header": is_header,
        }
    )
    single_line = lines.filter(
        ~_select_by_quote_state("open")
        & ~_select_by_quote_state("continues")
        & ~_is_blank()
    )
    single_line = single_line.select(*_RECORD_KEY, _strip_trailing_cr(F.col("line")))
    # Files start outside quotes, so multiline records exist only if some line leaves a quote open from that state.
    return (
        single_line.unionByName(_assemble_multiline_records(lines, blocks, separator))
        if metrics.get["open"]
        else single_line
    )


def _assemble_multiline_records(
    lines: DataFrame, blocks: DataFrame, separator: str
) -> DataFrame:
    """Assemble records that span multiple lines. Raise if a quote is unclosed or malformed quoting merges rows."""
    final_states = blocks.groupBy("path").agg(
        F.max_by("open_from_outside", "block").alias("open")
    )
    if unclosed := final_states.filter("open").orderBy("path").first():
        raise MalformedQuotingError(f"{unclosed.path} has a quote that never closes")

    # This predicate doesn't depend on the join to the blocks, so it can be pushed down to the scan.
    maybe_multiline = reduce(
        or_,
        [
            F.col(f"open_from_{state}") | F.col(f"continues_from_{state}")
            for state in _QUOTE_STATES
        ],
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "place", "line")))
    records = lines.filter(
        maybe_multiline
        & (_select_by_quote_state("open") | _select_by_quote_state("continues"))
    ).groupBy(*_RECORD_KEY)
    records = materialize(
        records.agg(_strip_trailing_cr(F.array_join(sorted_lines["line"], "\n"))),
        "long-records",
    )
    if (
        malformed := records.filter(~has_valid_quoting(F.col("record"), separator))
        .select(*_RECORD_KEY)
        .orderBy(*_RECORD_KEY)
        .first()
    ):
        raise MalformedQuotingError(
            f"{malformed.path} has a quote in record {malformed.row_no} that runs on into later rows"
        )
    return records


def _with_both_quote_states(scan: DataFrame, separator: str) -> DataFrame:
    """Add parser state for both initial quote states of a block: whether each line leaves a quote ``open``,
    whether it ``continues`` a record, and the running count of records started (``begun``).

    Lines in a block share a ``block_id``. Only the last keeps its ``uri``, so filtering on it skips the others.
    """
    lines = scan.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.make_valid_utf8("value").alias("line"),
    )
    state_ddl = [
        f"open_from_{state} boolean, continues_from_{state} boolean, begun_from_{state} bigint"
        for state in _QUOTE_STATES
    ]
    schema = ", ".join(
        [
            "uri string, block bigint, place bigint, line string",
            *state_ddl,
            "block_id bigint",
        ]
    )
    return lines.withColumn("blank", _is_blank()).mapInArrow(
        partial(_propagate_block_quote_states, separator), schema
    )


def _propagate_block_quote_states(
    separator: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Like :func:`_accumulate_quote_states`, but within each block. Tasks read lines in order, so no shuffle is needed.

    Also strips the quotes from single-line records that don't need them, which makes splitting much cheaper.
    """
    prev_block = None
    patterns = _build_line_patterns(separator)
    for (block, lines), (next_block, _) in pairwise(
        chain(_split_batches_by_block(batches), [(None, None)])
    ):
        if block != prev_block:
            prev_block, block_id = block, lines["place"][0]
            running_states = {
                state: (is_open, 0) for state, is_open in _QUOTE_STATES.items()
            }
        columns = dict(zip(lines.schema.names, lines.columns))
        indices = np.arange(len(lines))
        line, is_blank = columns["line"], np.asarray(columns.pop("blank"))
        from_outside, from_inside, can_unquote = (
            np.asarray(pc.match_substring_regex(line, pattern)) for pattern in patterns
        )
        parity = np.logical_xor.accumulate(from_outside & ~from_inside)
        last_reset = np.maximum.accumulate(
            np.where(from_outside == from_inside, indices, -1)
        )
        for state, (was_open, prev_count) in running_states.items():
            is_open = (
                np.where(last_reset < 0, was_open, (from_outside != parity)[last_reset])
                != parity
            )
            is_continuation = np.append(was_open, is_open[:-1])
            counts = prev_count + np.cumsum(
                ~is_continuation & ~is_blank, dtype=np.int64
            )
            columns |= {
                f"open_from_{state}": is_open,
                f"continues_from_{state}": is_continuation,
                f"begun_from_{state}": counts,
            }
            running_states[state] = is_open[-1], counts[-1]
            can_unquote = can_unquote & ~is_continuation
        line = pc.if_else(can_unquote, pc.replace_substring(line, '"', ""), line)
        uri = pc.if_else(
            (indices == indices[-1]) & (next_block != block), lines["uri"][0], None
        )
        yield pa.record_batch(
            columns
            | {"uri": uri, "line": line, "block_id": pa.repeat(block_id, len(lines))}
        )


def _build_line_patterns(separator: str) -> tuple[str, str, str]:
    """Build three patterns for Arrow's linear-time regex engine: a line that ends inside quotes when starting outside
    them, a line that does so when starting inside them, and a line with multiple fields, none of which needs quoting.
    """
    quoted = '(?:[^"]|"")*'
    field_end = f'(?:[^"{separator}][^{separator}]*)?[{separator}]'
    open_quote_prefix = f'(?:(?:"{quoted}")?{field_end})*"'
    simple_field = rf'(?:"[^"{separator}\r]*"|[^"{separator}\r]*)'
    return (
        rf"\A{open_quote_prefix}{quoted}\z",
        rf'\A(?:{quoted}"{field_end}{open_quote_prefix})?{quoted}\z',
        rf"\A{simple_field}(?:[{separator}]{simple_field})+\r?\z",
    )


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split record batches at file block boundaries."""
    for batch in batches:
        boundaries = np.union1d(
            *[pc.run_end_encode(batch[name]).run_ends for name in ("uri", "block")]
        ).tolist()
        for start, end in pairwise([0, *boundaries]):
            yield (batch["uri"][start].as_py(), batch["block"][start].as_py()), batch[
                start:end
            ]


def _accumulate_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over ``window``.

    Each row preserves, toggles or resets the state, so the result is the last reset value XOR the parity of later toggles.
    """
    from_outside = F.col("open_from_outside")
    from_inside = F.col("open_from_inside")
    df = df.withColumn(
        "flipped", F.count_if(from_outside & ~from_inside).over(window) % 2 == 1
    )
    base_state = F.last(
        F.when(from_outside == from_inside, from_outside != F.col("flipped")),
        ignorenulls=True,
    ).over(window)
    cumulative_states = {
        name: F.coalesce("unflipped", F.lit(initial_state)) != F.col("flipped")
        for name, initial_state in (
            ("open_from_outside", False),
            ("open_from_inside", True),
        )
    }
    return (
        df.withColumn("unflipped", base_state)
        .withColumns(cumulative_states)
        .drop("flipped", "unflipped")
    )


def _select_by_quote_state(prefix: str) -> Column:
    return F.when(F.col("inside"), F.col(f"{prefix}_from_inside")).otherwise(
        F.col(f"{prefix}_from_outside")
    )


def _is_blank() -> Column:
    return F.col("line").isin("", "\r")


def _strip_trailing_cr(text: Column) -> Column:
    return (
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("record")
    )


def scan_matching_reports(
    spark: SparkSession, folder: str, layout: Layout, first_only: bool = True
) -> DataFrame:
    """Read the reports in ``folder`` whose names match the layout, or just the first by name if ``first_only`` is set.

    If none match, log a warning and return an empty DataFrame for an optional report, or raise for a required one.
    """
    names = [
        name
        for name in list_names(spark, folder)
        if re.fullmatch(layout.name_regex, name)
    ]
    if names:
        paths = [f"{folder}/{name}" for name in (names[:1] if first_only else names)]
        return scan_reports(spark, paths, layout)
    if not layout.optional:
        raise FileNotFoundError(f"{folder} has no {layout.file_pattern}")
    log.warning("%s has no %s", folder, layout.file_pattern)
    columns = ", ".join(f"{name} string" for name in layout.columns)
    return layout.parse_numbers(
        spark.createDataFrame([], f"{columns}, row_no bigint, path string")
    )
