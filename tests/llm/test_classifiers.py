"""Test the toxicity, quality and language classifiers against reference calculations and on held-out data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotledger.llm import queries
from lotledger.llm.arrays import lengths_to_offsets
from lotledger.llm.block_max import BlockMaxIndex, SparseRows
from lotledger.llm.byte_cnn import ByteCnn
from lotledger.llm.examples import sample_labelled_examples
from lotledger.llm.language import fit_languages, identify_language
from lotledger.llm.quality import (
    SHAPES,
    fit_quality,
    score_quality,
    term_counts,
    word_shapes,
)
from lotledger.llm.toxicity import score_toxicity
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    make_documents,
    generate_prose,
)
from tests.support import assert_same_rows, read_rows

LABELS_SCHEMA = "doc_id long, label int"
# Classifier name -> (query, label table, label column, held-out fold, number of folds).
QUERIES = {
    "toxicity": (queries.toxicity_scores, "labels", "toxic", 2, 4),
    "quality": (queries.quality_scores, "labels", "quality", 1, 3),
    "language": (queries.languages, "documents", "lang", 2, 4),
}


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(
        lengths_to_offsets((dense > 0).sum(axis=1)),
        np.nonzero(dense)[1],
        dense[dense > 0],
    ).normalised()


def held_out(spark, data_dir: str, name: str):
    query, table, column, _, _ = QUERIES[name]
    truth_df = queries.read_table(spark, data_dir, table).select(
        "doc_id", F.col(column).alias("truth")
    )
    return query(spark, data_dir).where("held_out").join(truth_df, "doc_id").toPandas()


@pytest.mark.parametrize("terms, density", [(4, 0.4), (60, 0.05), (60, 0.6)])
def test_block_max_search_matches_brute_force_including_ties(terms, density):
    rng = np.random.default_rng(terms)
    indexed, probes = (
        rng.integers(1, 3, (n, terms)) * (rng.random((n, terms)) < density)
        for n in (700, 200)
    )
    neighbours, cosines = BlockMaxIndex(
        to_sparse_rows(indexed), terms, block_size=16
    ).nearest(to_sparse_rows(probes), 5)
    indexed, probes = (
        rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1)
        for rows in (indexed, probes)
    )
    exact_cosines = (probes @ indexed.T).round(12)
    top_k = np.argsort(-exact_cosines, axis=1, kind="stable")[:, :5]
    assert np.allclose(cosines, np.take_along_axis(exact_cosines, top_k, 1))
    assert (neighbours == np.where(cosines > 0, top_k, -1)).all()


def test_block_max_search_prunes_low_scoring_blocks(monkeypatch):
    index = BlockMaxIndex(to_sparse_rows(np.array([[1.0, 9]] * 640 + [[1, 0]] * 5)), 2)
    calls = []
    score_blocks = index._score_blocks
    monkeypatch.setattr(
        index, "_score_blocks", lambda *args: calls.append(1) or score_blocks(*args)
    )
    assert index.nearest(to_sparse_rows(np.array([[1.0, 0]])), 5)[0].tolist() == [
        [640, 641, 642, 643, 644]
    ]
    assert len(calls) == 1


def test_cnn_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 256, (6, 16))
    classes = rng.integers(0, 3, 6)
    network = ByteCnn(
        *(param.astype(float) for param in ByteCnn.train(windows, classes, 3, steps=2))
    )

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), classes]).mean()

    for weights, gradient in zip(network, network.gradients(windows, classes)):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        weights[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient[max_index], rel=1e-3
        )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = spark.range(5_000).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    labels = spark.range(9_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 50 == 0).cast("int").alias("label")
    )
    sample, class_counts = sample_labelled_examples(docs, labels, 100)
    assert (
        class_counts == {0: 4_900, 1: 100}
        and sample.count() == 100
        and 35 < sample.where("label = 1").count() < 65
    )
    assert_same_rows(
        sample_labelled_examples(docs.repartition(3), labels.repartition(5), 100)[0],
        sample,
    )


def test_toxicity_returns_evidence_and_handles_edge_case_rows(spark):
    rng = random.Random(1)
    # "Grobnik" is an insult made up for the test.
    train_rows = [
        (n, generate_prose(rng, 30) + " Grobnik!" * (n % 5 == 0)) for n in range(100)
    ]
    test_rows = [
        (200, generate_prose(rng, 100_000) + " grobniks"),
        (201, None),
        (202, ""),
        (203, generate_prose(rng, 30)),
    ]
    docs = spark.createDataFrame(
        [*train_rows, *test_rows, (None, "grobnik"), (None, "grobnik")],
        DOCUMENTS_SCHEMA,
    )
    docs = docs.withColumns({name: F.lit("x") for name in ("score", "label", "terms")})
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(100)] * 2 + [(None, 1), (203, None)],
        LABELS_SCHEMA,
    )
    scored = (
        score_toxicity(docs, labels)
        .where("doc_id IS NULL OR doc_id >= 200")
        .sort("doc_id")
        .collect()
    )
    assert [row.score > 0.8 for row in scored] == [True] * 3 + [False] * 3 and scored[
        0
    ] == scored[1]
    assert scored[2].evidence == [
        (n, 1, pytest.approx(0.7, abs=0.02)) for n in range(0, 75, 5)
    ]
    assert {(row.score < 0.05, len(row.evidence)) for row in scored[3:]} == {(True, 0)}


def test_word_shapes_match_regex_replacement():
    rng = random.Random(1)
    characters = [
        chr(codepoint)
        for codepoint in range(0x20000)
        if codepoint != ord(" ") and not 0xD800 <= codepoint < 0xE000
    ]
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 9)))
        for alphabet in [characters, "AÉaß0٣-.\x00"] * 5_000
    ]
    words = expected = pa.array(["Route-66", *characters, *words])
    for symbol, pattern in SHAPES.items():
        expected = pc.replace_substring_regex(expected, f"{pattern}+", symbol)
    assert expected[0].as_py() == "Aa-0"
    assert word_shapes(words) == word_shapes(words.cast(pa.large_string())) == expected
    assert len(word_shapes(words[:0])) == 0


def test_quality_score_matches_brute_force_knn_vote(spark):
    rng = random.Random(2)
    texts = [
        generate_prose(rng, 50).replace(" ", " | " if n % 3 == 0 else " ")
        for n in range(120)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 3 > 0) ^ (n % 7 == 0)) for n in range(90)] + [(91, None)],
        LABELS_SCHEMA,
    )
    docs = make_documents(spark, [*texts, None, " ", generate_prose(rng, 200_000)])
    model = fit_quality(docs, labels)
    cosines = model.embed(term_counts(pa.array(texts))) @ model.vectors.T
    nearest = np.argsort(-cosines, axis=1)[:, :15]
    expected = np.average(
        model.labels[nearest], axis=1, weights=np.take_along_axis(cosines, nearest, 1)
    )
    *scores, long_doc_score = collect_by_doc_id(score_quality(docs, model), "score")
    assert scores == pytest.approx([*expected, 0, 0]) and long_doc_score > 0.5
    tied_model = model._replace(
        vectors=model.vectors[[0] * 4], labels=np.array([0.0, 1, 1, 1])
    )
    assert tied_model.vote(
        term_counts(pa.array(texts[:1])), neighbours=1
    ) == pytest.approx([0.75])


def test_quality_idf_includes_unlabelled_documents(spark):
    rng = random.Random(4)
    texts = (
        [generate_prose(rng, rng.randint(1, 80)) for _ in range(200)]
        + ["Same text."] * 100
        + [None]
    )
    model = fit_quality(
        make_documents(spark, texts),
        spark.createDataFrame([(0, 0), (1, 1)], LABELS_SCHEMA),
    )
    doc_frequency = (term_counts(pa.array([text or "" for text in texts])) > 0).sum(
        axis=0
    )
    assert model.idf == pytest.approx(
        1 + np.log((1 + len(texts)) / (1 + doc_frequency))
    )


def test_language_identification_uses_full_text(spark):
    rng = random.Random(3)
    alphabets = {"aa": "abcde", "bb": "äöüxyz", None: "abcde"}
    rows = [
        (n, generate_prose(rng, 30, alphabets[lang]), lang)
        for n, lang in enumerate([*alphabets] * 10)
    ] + [(99, None, "cc")]
    model = fit_languages(
        spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, lang string"), steps=100
    )
    texts = [
        "DEAD",
        "ÖXY",
        generate_prose(rng, 20_000, "abcde") + generate_prose(rng, 100_000, "äöüxyz"),
        None,
        "",
        "12 + 3!",
    ]
    predictions = collect_by_doc_id(
        identify_language(make_documents(spark, texts), model), "lang_pred", "score"
    )
    assert model.languages == ["aa", "bb"] and [
        lang for lang, _ in predictions[:3]
    ] == ["aa", "bb", "bb"]
    assert predictions[3:] == [("und", 0.0)] * 3


def test_classifiers_handle_empty_training_set_or_input(spark):
    docs = make_documents(spark, ["Some text."])
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    assert collect_by_doc_id(score_toxicity(docs, labels), "score", "evidence") == [
        (0.0, [])
    ]
    assert collect_by_doc_id(
        score_quality(docs, fit_quality(docs, labels)), "score"
    ) == [0.5]
    unlabelled_df = docs.withColumn("lang", F.lit(None).cast("string"))
    assert collect_by_doc_id(
        identify_language(docs, fit_languages(unlabelled_df)), "lang_pred"
    ) == ["und"]
    assert score_toxicity(make_documents(spark, []), labels).collect() == []


def test_held_out_toxicity_is_accurate_and_calibrated(spark, large_dir):
    rows = held_out(spark, large_dir, "toxicity")
    assert (
        rows.predicted[rows.truth == 1].mean() >= 0.8
        and rows.truth[rows.predicted == 1].mean() >= 0.9
    )
    for _, group in rows.groupby("predicted"):
        assert group.score.mean() == pytest.approx(group.truth.mean(), abs=0.05)


def test_held_out_quality_and_language_are_accurate(spark, sample_dir):
    quality = held_out(spark, sample_dir, "quality")
    language = held_out(spark, sample_dir, "language")
    assert (quality.predicted == quality.truth).mean() >= 0.98
    assert (
        language.lang_pred == language.truth
    ).mean() >= 0.97 and language.score.between(0, 1).all()


@pytest.mark.parametrize("name", QUERIES)
def test_scores_are_independent_of_held_out_labels_and_source(
    spark, sample_dir, tmp_path, name
):
    query, table, column, fold, n_folds = QUERIES[name]
    tables = {table: read_rows(sample_dir, table) for table in ("documents", "labels")}
    held_out_ids = {
        row["doc_id"]
        for row in tables["documents"]
        if zlib.crc32(b"%d" % row["doc_id"]) % n_folds == fold
    }
    for row in tables[table]:
        if row["doc_id"] in held_out_ids:
            row[column] = "xx" if column == "lang" else 1 - row[column]
    tables["documents"] = [row | {"source": "other"} for row in tables["documents"]]
    for table, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{table}.parquet")
    original = query(spark, sample_dir).collect()
    assert {row.doc_id for row in original if row.held_out} == held_out_ids
    assert_same_rows(query(spark, str(tmp_path)), original)
