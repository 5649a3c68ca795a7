"""Draw size-limited samples of labelled documents for training the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.tasks import as_utf8_text
from lotledger.storage.scratch import materialize

MAX_CLASSES = 1_000


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, dict]:
    """Return up to ``max_examples`` rows of ``doc_id``, ``label`` and ``text``, and the class sizes before sampling.

    ``labels`` has columns ``doc_id`` and ``label``. Sampling is deterministic by id and roughly balanced across
    classes, so rare classes stay represented. Labels that are null or have no matching document are ignored.
    Texts are deduplicated within each label. If an id has several texts, the lexicographically
    greatest one is used.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_sizes = dict(
        valid_labels.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} classes")

    class_size = F.coalesce(
        *[F.when(F.col("label") == label, size) for label, size in class_sizes.items()],
        F.lit(0),
    )
    # Expected rank of the row within its class when ordered pseudo-randomly by id hash.
    expected_rank = (
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52) * class_size
    )
    sampled = (
        valid_labels.filter(expected_rank < 2 * max_examples)
        .orderBy(expected_rank, "doc_id", "label")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", as_utf8_text().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return (
        materialize(
            texts.groupBy("label", "text").agg(F.min("doc_id").alias("doc_id")),
            "examples",
        ),
        class_sizes,
    )
