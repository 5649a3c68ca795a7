"""Prepare training tokens from raw documents: filter by quality, deduplicate, decontaminate, redact and tokenize.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous one, and all but the last preserve their input columns,
regardless of column names. Text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import bpe
from lotledger.llm.decontamination import find_leaks
from lotledger.llm.jaccard_join import drop_near_duplicates
from lotledger.llm.quality import score_quality
from lotledger.llm.queries import QUALITY_THRESHOLD, quality_model, read_table
from lotledger.llm.secret_scan import redact_secrets
from lotledger.llm.tasks import filter_by_annotation, temp_column_name
from lotledger.session import build_session
from lotledger.storage.scratch import materialize, scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including null and blank text. A tied vote keeps a document."""
    model = quality_model(spark, sf_dir)
    return filter_by_annotation(
        docs, lambda df: score_quality(df, model), F.col("score") >= QUALITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest ID per group. All blank texts are kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return filter_by_annotation(
        docs, lambda df: find_leaks(df, benchmark_df), ~F.col("contaminated")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and update ``n_chars`` for modified texts. No rows are dropped."""
    original_text_col = temp_column_name()
    redacted_df = redact_secrets(docs.withColumn(original_text_col, F.col("text")))
    if "n_chars" in docs.columns:
        length = F.when(
            F.col("text") != F.col(original_text_col), F.length("text")
        ).otherwise(F.col("n_chars"))
        redacted_df = redacted_df.withColumn("n_chars", length)
    return redacted_df.drop(original_text_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the IDs decode to the text, or to '' for null)."""
    encoded_df = bpe.encode_with_round_trip_check(docs, bpe.Vocabulary.load())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory.

    Each stage writes Parquet to a new subfolder of the shared scratch folder. The subfolder is deleted once
    the next stage has been written, so at most two stages' outputs are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        with scratch_folder(spark) as folder:
            docs = materialize(stage(spark, docs, sf_dir), name)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a folder that doesn't exist yet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
