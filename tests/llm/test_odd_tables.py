"""Test that all operators that add columns handle null ids, duplicate rows, extra columns and empty tables."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lotledger.llm import bpe
from lotledger.llm.decontamination import find_leaks
from lotledger.llm.language import fit_languages, identify_language
from lotledger.llm.line_rules import clean_lines
from lotledger.llm.main_text import extract_main_text
from lotledger.llm.quality import score_quality
from lotledger.llm.queries import quality_model, read_table
from lotledger.llm.secret_scan import find_secrets
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_prose
from tests.support import assert_same_rows

OPERATORS = {
    "leaks": (
        find_leaks,
        lambda spark, data_dir: [read_table(spark, data_dir, "benchmark")],
    ),
    "tokens": (
        lambda docs, vocab: bpe.decode(bpe.encode(docs, vocab), vocab),
        lambda *_: [bpe.Vocabulary.load()],
    ),
    "lines": (clean_lines, lambda *_: []),
    "secrets": (find_secrets, lambda *_: []),
    "pages": (extract_main_text, lambda *_: []),
    "language": (
        identify_language,
        lambda *args: [fit_languages(read_table(*args, "documents"), steps=20)],
    ),
    "quality": (score_quality, lambda *args: [quality_model(*args)]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_extra_columns_without_shuffle(
    spark, small_dir, capsys, name
):
    operator, build_args = OPERATORS[name]
    args = build_args(spark, small_dir)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, generate_prose(random.Random(1), 50))]
    docs = (
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
        .coalesce(2)
        .union(spark.sql("SELECT 9, CAST(X'61FF' AS STRING)"))
    )
    docs = docs.withColumnRenamed("text", "html" if name == "pages" else "text")
    baseline_df = operator(docs, *args)
    added_columns = [
        column for column in baseline_df.columns if column not in docs.columns
    ]
    expected = baseline_df.select("doc_id", *added_columns).collect()
    assert len(expected) == len(rows) + 1 and all(
        None not in row[1:] for row in expected
    )

    conflicting_df = docs.union(docs).withColumns(
        {column: F.lit("x") for column in [*added_columns, "a.b", "label", "row"]}
    )
    result = operator(conflicting_df, *args)
    assert sorted(result.columns) == sorted(conflicting_df.columns)
    assert_same_rows(
        result.select("doc_id", *added_columns, "`a.b`"),
        [(*row, "x") for row in expected * 2],
    )
    assert operator(spark.createDataFrame([], docs.schema), *args).collect() == []

    baseline_df.filter(F.col(added_columns[-1]).isNotNull()).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and len(re.findall("ArrowEvalPython", plan)) == 1 + (
        name == "tokens"
    )
