"""Queries that run each corpus operator on a full table from a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``NAME.parquet``. The classifiers
exclude one fold of the documents from training and flag it as ``held_out``, so that their accuracy can be
evaluated on the result. Long outputs are reported as SHA-256 digests; the operators return them in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import bpe
from lotledger.llm.decontamination import find_leaks
from lotledger.llm.jaccard_join import near_duplicate_groups
from lotledger.llm.language import fit_languages, identify_language
from lotledger.llm.line_rules import clean_lines
from lotledger.llm.main_text import extract_main_text
from lotledger.llm.quality import QualityModel, fit_quality, score_quality
from lotledger.llm.repeats import remove_repeats
from lotledger.llm.secret_scan import BASE_KINDS, find_secrets
from lotledger.llm.toxicity import score_toxicity

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled neighbours it is based on."""
    held_out = _in_fold(2, of=4)
    labels = _training_labels(spark, data_dir, "toxic", held_out)
    scored = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select(
        "doc_id", held_out, "score", _predicted_label(TOXICITY_THRESHOLD), "evidence"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum similarity."""
    leak_results = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    similarity = F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias(
        "similarity"
    )
    return leak_results.select("doc_id", "contaminated", similarity, "leaks")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by dropping all duplicate substrings of at least 200 bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(
            "spans",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token IDs and the decoded text."""
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    )
    return bpe.decode(encoded.drop("text"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, number of lines removed per cleaning rule, and ``kept`` flag."""
    cleaned = clean_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "lost_share",
            "n_navigation_lines",
            "n_boilerplate_lines",
            "n_punctuation_lines",
        ),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of those detected by format."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates, identified by its smallest document ID."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_language(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the weighted fraction of its nearest neighbours that are labelled good."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _in_quality_holdout(), "score", _predicted_label(QUALITY_THRESHOLD)
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on a data directory, excluding the labels of the held-out fold."""
    labels = _training_labels(spark, data_dir, "quality", _in_quality_holdout())
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def _in_quality_holdout() -> Column:
    return _in_fold(1, of=3)


def _in_fold(fold: int, of: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
