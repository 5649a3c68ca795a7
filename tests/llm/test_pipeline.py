"""Test the pipeline stages on documents with injected defects. The password is made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotledger.llm.queries import read_table
from lotledger.storage import scratch
from tests.llm.corpus import collect_by_doc_id
from tests.support import read_rows


@pytest.fixture(scope="module")
def planted(spark, sample_dir):
    high_quality_ids = {
        row["doc_id"] for row in read_rows(sample_dir, "labels") if row["quality"]
    }
    benchmark_items = [row["text"] for row in read_rows(sample_dir, "benchmark")]
    texts = [
        row["text"]
        for row in read_rows(sample_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    texts = [
        text
        for text in texts
        if len(text) > 2_000
        and "=" not in text
        and not any(item in text for item in benchmark_items)
    ]
    a, b, c, d, *rest = dict.fromkeys(texts)
    rows = [
        (1, a),
        (1, a),
        (2, f"{a} More."),
        (3, "spam " * 200),
        (4, f"{b} {benchmark_items[0]}"),
        (5, f"{c} pwd='x9!k2#m'"),
    ]
    rows += [(6, None), (7, ""), (8, "\n".join(rest)), (None, d)]
    schema = read_table(spark, sample_dir, "documents").schema
    docs = spark.createDataFrame(
        [(doc_id, text, None, None, text and len(text) or 0) for doc_id, text in rows],
        schema,
    )
    return docs.withColumns(
        {name: F.lit("x") for name in ("score", "kept", "leaks", "original", "secrets")}
    )


def test_each_stage_returns_expected_rows_and_preserves_columns(
    spark, sample_dir, planted
):
    docs, doc_ids_by_stage = planted, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sample_dir)
        assert result.dtypes == planted.dtypes
        rows = result.collect()
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in rows))
        docs = spark.createDataFrame(rows, planted.schema)
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 4, 5, 8],
        [0, 1, 4, 5, 8],
        [0, 1, 5, 8],
        [0, 1, 5, 8],
    ]
    assert [row.doc_id for row in rows if row.text.endswith("pwd='[REDACTED]'")] == [5]
    assert all(row.n_chars == len(row.text) and row[-5:] == ("x",) * 5 for row in rows)
    encoded = corpus_pipeline.tokenize(spark, docs, sample_dir).collect()
    assert [
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    ] == [True] * 4


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_blank_texts_and_empty_table(
    spark, small_dir, planted, name, stage
):
    expected = [] if name == "quality_classifier" else [None, ""]
    assert (
        collect_by_doc_id(
            stage(spark, planted.filter("doc_id IN (6, 7)"), small_dir), "text"
        )
        == expected
    )
    assert (
        stage(spark, spark.createDataFrame([], planted.schema), small_dir).collect()
        == []
    )


def test_run_on_sample_data(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert [table.name.partition("-")[0] for table in tmp_path.glob("*/*")] == ["bpe"]
    benchmark_items = [row["text"] for row in read_rows(sample_dir, "benchmark")]
    assert 700 < len(rows) == len({row.text for row in rows}) < 850
    assert all(row.round_trip and 'token = "' not in row.text for row in rows)
    assert not any(item in row.text for row in rows for item in benchmark_items)
