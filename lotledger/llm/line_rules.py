"""Rule-based text cleaning that removes low-quality lines, then rejects documents that lost too much text.

The rules are Spark expressions over each text's array of lines, so nothing is exploded or shuffled.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    run_starts_and_lengths,
)
from lotledger.llm.tasks import (
    Columns,
    with_computed_columns,
    as_utf8_text,
    temp_column_name,
)
from lotledger.llm.words import TokenizedTexts

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
SENTENCE_END = r"""[.!?…]["'”’»)\]]?(?:\s|$)|[。！？।؟]"""
# Doubled punctuation that is unusual in prose, and separators between navigation menu entries.
DOUBLED_MARKS = ("!!", "??", "##", "**", "$$", "%%", "&&", "==", "~~", "__")
MENU_SEPARATORS = ("|", " > ", " › ", " · ", " • ", " / ")
# Patterns for navigation-only lines, and for phrases found in legal and technical notices.
MENU_ENTRY = (
    r"(?i)^\W*+(?:home|menu|search|next(?: page)?|previous(?: page)?|back to top|read more|click here"
    r"|skip to (?:main )?content|(?:log|sign) ?(?:in|out|up)|share this(?: \w+)?|contact us|about us)\W*+$"
)
BOILERPLATE_NOTICE = (
    r"(?i)all rights reserved|©|copyright (?:\(c\)|\d{4})|(?:licensed|released) under|spdx-license-identifier"
    r"|privacy policy|terms of (?:use|service)|cookie (?:policy|settings)|uses? cookies|enable javascript"
    r"|subscribe to our|lorem ipsum"
)
REPEAT_WINDOW = 5


class LineRules(NamedTuple):
    """Thresholds for the cleaning rules. Lengths are in characters."""

    max_sentence_length: int = 1_000
    min_length_per_doubled_mark: int = 40
    max_menu_entry_length: int = 30
    max_notice_length: int = 200
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add the cleaned text, a document-level pass/fail flag and the underlying quality metrics.

    Lines are split on LF and labelled with the first rule they fail: ``navigation`` (a menu or a single menu
    entry), ``boilerplate`` (a short legal or technical notice) or ``punctuation`` (too few sentence terminators,
    or too much doubled punctuation). ``clean_text`` contains the remaining lines, ``n_<rule>_lines`` counts the
    failures, and ``lost_share`` is the fraction of characters removed, excluding line feeds.

    The base metrics are computed on the input text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated 5-gram).
    ``base_failed`` flags too few words or too many repeated words. ``kept`` is true if the base checks pass
    and ``lost_share`` is at most ``max_lost_share``. A value exactly at any threshold passes.

    Texts are not truncated. Null or empty texts get counts of 0 and are not kept. Duplicate rows get the same
    result, existing columns are preserved unless an output column replaces them, and empty input gives empty output.
    """
    lines_col = temp_column_name()
    labelled_lines = F.transform(
        F.split(as_utf8_text(), "\n"),
        lambda line: F.struct(
            line.alias("text"), _first_failed_rule(line, rules).alias("rule")
        ),
    )
    docs = with_computed_columns(
        docs,
        as_utf8_text(),
        _word_counts,
        "n_words long, word_chars long, n_repeat_words long",
    )
    docs = docs.withColumn(lines_col, labelled_lines)

    def count_chars(lines: Column) -> Column:
        return F.aggregate(
            lines, F.lit(0), lambda acc, line: acc + F.length(line["text"])
        )

    def count_failures(rule: str) -> Column:
        return F.size(F.filter(lines_col, lambda line: line["rule"] == rule))

    non_blank_lines = F.filter(
        F.col(lines_col)["text"], lambda line: line.rlike(WORD_CHARACTER)
    )
    removed_chars = count_chars(
        F.filter(lines_col, lambda line: line["rule"].isNotNull())
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metrics_df = docs.withColumns(
        {
            "n_symbols": _count_occurrences(as_utf8_text(), SYMBOLS).cast("long"),
            "n_dup_lines": (
                F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))
            ).cast("long"),
            "base_failed": (F.col("n_words") < rules.min_words) | too_repetitive,
            **{
                f"n_{rule}_lines": count_failures(rule)
                for rule in ("navigation", "boilerplate", "punctuation")
            },
            "lost_share": F.coalesce(
                F.try_divide(removed_chars, count_chars(F.col(lines_col))), F.lit(0.0)
            ),
            "clean_text": F.array_join(
                F.filter(lines_col, lambda line: line["rule"].isNull())["text"], "\n"
            ),
        }
    )
    passes_checks = ~F.col("base_failed") & (
        F.col("lost_share") <= rules.max_lost_share
    )
    return metrics_df.drop(lines_col).withColumn("kept", passes_checks)


def _first_failed_rule(line: Column, rules: LineRules) -> Column:
    """Return the name of the first rule the line fails, or null. Blank lines always pass."""
    length = F.length(line)
    n_separators = _count_occurrences(line, MENU_SEPARATORS)
    is_menu = (n_separators >= 2) & (
        length <= rules.max_menu_entry_length * (n_separators + 1)
    )
    is_menu_entry = (length <= rules.max_menu_entry_length) & line.rlike(MENU_ENTRY)
    lacks_punctuation = length > rules.max_sentence_length * F.regexp_count(
        line, F.lit(SENTENCE_END)
    ).cast("long")
    is_noisy = length < rules.min_length_per_doubled_mark * _count_occurrences(
        line, DOUBLED_MARKS
    )
    return (
        F.when(~line.rlike(WORD_CHARACTER), F.lit(None))
        .when(is_menu | is_menu_entry, "navigation")
        .when(
            (length <= rules.max_notice_length) & line.rlike(BOILERPLATE_NOTICE),
            "boilerplate",
        )
        .when(is_noisy | lacks_punctuation, "punctuation")
    )


def _count_occurrences(text: Column, substrings: tuple[str, ...] | str) -> Column:
    """Count the total occurrences of the given substrings in the text."""
    return sum(
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(s))))
        / len(s.encode())
        for s in substrings
    )


def _word_counts(texts: pa.Array) -> Columns:
    """Count each text's words, word characters, and words covered by a shingle repeated within that text."""
    words = TokenizedTexts.split(texts)
    shingles, shingle_counts = words.shingles(REPEAT_WINDOW)
    row_salted_shingles = (
        shingles
        + mix64(np.arange(len(texts), dtype=np.uint64))[
            lengths_to_row_indices(shingle_counts)
        ]
    )
    order = np.argsort(row_salted_shingles)
    _, run_lengths = run_starts_and_lengths(run_start_mask(row_salted_shingles[order]))
    repeat_starts = concat_ranges(words.offsets[:-1], shingle_counts)[
        order[np.repeat(run_lengths > 1, run_lengths)]
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    char_counts = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    return words.lengths, *(
        np.diff(lengths_to_offsets(per_word)[words.offsets])
        for per_word in (char_counts, is_repeated)
    )
