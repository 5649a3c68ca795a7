"""Document quality scoring using k-nearest neighbours in a latent semantic space.

Each text is represented as a TF-IDF vector over words and word-shape bigrams, since low-quality text often has
normal vocabulary but abnormal formatting. Document frequencies are computed over the whole corpus, and a
truncated SVD of the labelled examples' vectors defines the latent space. The example embeddings are broadcast,
and documents are compared against all of them in blocks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    run_start_mask,
    flatten_lists,
    list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from lotledger.llm.examples import sample_labelled_examples
from lotledger.llm.tasks import (
    Columns,
    with_computed_columns,
    map_chunks,
    broadcast_model,
    as_utf8_text,
)
from lotledger.llm.words import HASH_MULTIPLIER, TokenizedTexts, hash_strings
from lotledger.operators.relational import repartition_across_cores

# Words and shape bigrams are each hashed into this many buckets.
BUCKETS = 512
BLOCK_ROWS = 128
# Cosine similarities within this tolerance are tied, so that rounding errors don't affect neighbour selection.
TIE_TOLERANCE = 1e-9
# A word's shape collapses each run of uppercase letters, other letters or digits into a single character.
SHAPES = {"A": r"\p{Lu}", "a": r"[\p{Ll}\p{Lo}\p{Lm}\pM]", "0": r"\pN"}


class QualityModel(NamedTuple):
    """IDF weights, SVD components, and the L2-normalized embeddings and labels of the training examples."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _l2_normalize(_tf_idf(counts, self.idf) @ self.axes)

    def vote(self, counts: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each row's nearest neighbours."""
        scores = np.full(len(counts), 0.5)
        if len(self.labels):
            similarities = self.embed(counts) @ self.vectors.T
            kth = -min(neighbours, len(self.labels))
            min_similarity = np.maximum(
                np.partition(similarities, kth, axis=1)[:, kth] - TIE_TOLERANCE,
                TIE_TOLERANCE,
            )
            rows, examples = np.nonzero(similarities >= min_similarity[:, None])
            weights = similarities[rows, examples]
            positive_weight, total_weight = (
                np.bincount(rows, w, len(counts))
                for w in (weights * self.labels[examples], weights)
            )
            np.divide(positive_weight, total_weight, out=scores, where=total_weight > 0)
        return np.where(counts.any(axis=1), scores, 0.0)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_components: int = 48,
    max_examples: int = 6_000,
) -> QualityModel:
    """Fit the model on at most ``max_examples`` documents whose ``label`` in ``labels`` is 1 (good) or 0.

    All rows of ``docs``, labelled or not, contribute to the IDF weights. Other label values, including nulls,
    and examples without words are ignored.
    """
    examples, _ = sample_labelled_examples(
        docs, labels.filter(F.col("label").isin(0, 1)), max_examples
    )
    features = with_computed_columns(
        repartition_across_cores(examples, ["doc_id"]),
        F.col("text"),
        _sparse_counts,
        "terms array<int>, n array<int>",
    )
    features = (
        features.drop("text").filter(F.size("terms") > 0).toArrow().sort_by("doc_id")
    )
    terms, offsets = flatten_lists(features["terms"].combine_chunks())
    counts = np.zeros((len(features), 2 * BUCKETS), np.int32)
    counts[lengths_to_row_indices(np.diff(offsets)), terms.to_numpy()] = (
        features["n"].combine_chunks().flatten()
    )

    idf = _compute_idf(docs)
    gram = np.zeros((2 * BUCKETS, 2 * BUCKETS))
    for block in _iter_blocks(counts, 8 * BLOCK_ROWS):
        tf_idf = _tf_idf(block, idf)
        gram += tf_idf.T @ tf_idf
    components = np.linalg.eigh(gram)[1][:, ::-1][
        :, : min(n_components, len(counts))
    ].copy()
    model = QualityModel(
        idf,
        components,
        np.zeros((0, components.shape[1])),
        features["label"].to_numpy().astype(float),
    )
    return model._replace(
        vectors=np.vstack([model.vectors, *map(model.embed, _iter_blocks(counts))])
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Add ``score``, the fraction of a text's nearest neighbours labelled good, weighted by cosine similarity.

    Examples tied with the last of the ``neighbours`` are also included. Texts are not truncated. Null or blank
    texts score 0. Other texts score 0.5 if no example is similar or the model has no labels. Duplicate rows get
    the same score, existing columns other than ``score`` are preserved, and empty input gives empty output.
    """
    get_model = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> Columns:
        return [
            np.concatenate(
                [
                    get_model().vote(block, neighbours)
                    for block in _iter_blocks(term_counts(texts))
                ]
            )
        ]

    return with_computed_columns(docs, as_utf8_text(), score_batch, "score double")


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix with counts of hashed words and hashed shape bigrams."""
    words = TokenizedTexts.split(texts)
    rows = lengths_to_row_indices(words.lengths)
    word_buckets = hash_strings(pc.utf8_lower(words.vocabulary)) % np.uint64(BUCKETS)
    shapes = word_shapes(words.vocabulary).dictionary_encode()
    shapes = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][words.codes]

    # Use a sentinel shape for a word that repeats the previous word.
    shapes[~run_start_mask(rows, words.codes)] = 1
    prev_shapes = np.where(run_start_mask(rows), np.uint64(0), np.roll(shapes, 1))
    bigram_buckets = mix64(prev_shapes * HASH_MULTIPLIER + shapes) % np.uint64(BUCKETS)
    flat_indices = (
        rows * BUCKETS + terms.astype(np.int64)
        for terms in (word_buckets[words.codes], bigram_buckets)
    )
    return np.hstack(
        [
            np.bincount(indices, minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)
            for indices in flat_indices
        ]
    )


def word_shapes(words: pa.Array) -> pa.Array:
    """Return the shape of each word, such as ``Aa-0`` for ``Route-66``. Each distinct character is classified once."""
    joined = pc.binary_join(list_array([0, len(words)], words.cast(pa.string())), " ")[
        0
    ].as_py()
    code_points = _code_points(joined)
    shape_lookup = np.bincount(code_points).astype(np.uint32)
    distinct_code_points = np.flatnonzero(shape_lookup)
    symbols = pa.scalar("".join(map(chr, distinct_code_points)))
    for symbol, pattern in SHAPES.items():
        symbols = pc.replace_substring_regex(symbols, pattern, symbol)
    shape_lookup[distinct_code_points] = _code_points(symbols.as_py())
    code_points = shape_lookup[code_points]
    code_points = code_points[
        run_start_mask(code_points)
        | ~np.isin(code_points, _code_points("".join(SHAPES)), kind="sort")
    ]
    return pc.split_pattern(code_points.tobytes().decode("utf-32-le"), " ").values[
        : len(words)
    ]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute each term's smoothed IDF over all documents. Each task shuffles one count per term, regardless of input size."""

    def count_documents(batch: pa.RecordBatch) -> Columns:
        # Append a sentinel term, present in every document, to get the total document count.
        return np.arange(2 * BUCKETS + 1), np.append(
            np.count_nonzero(term_counts(batch["text"]), axis=0), len(batch)
        )

    partial_counts = map_chunks(
        docs.select(as_utf8_text().alias("text")),
        count_documents,
        "term long, documents long",
    )
    doc_freq = np.zeros(2 * BUCKETS + 1)
    for term, n_docs in partial_counts.groupBy("term").sum("documents").collect():
        doc_freq[term] = n_docs
    return 1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))


def _sparse_counts(texts: pa.Array) -> Columns:
    counts = term_counts(texts)
    rows, terms = np.nonzero(counts)
    offsets = lengths_to_offsets(np.count_nonzero(counts, axis=1))
    return list_array(offsets, terms.astype(np.int32)), list_array(
        offsets, counts[rows, terms].astype(np.int32)
    )


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalized TF-IDF vectors.

    Square-root scaling dampens frequent terms while keeping the vector's direction independent of text length.
    """
    return _l2_normalize(np.sqrt(counts) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(
        vectors, norms, out=np.zeros_like(vectors), where=norms > TIE_TOLERANCE
    )


def _iter_blocks(
    rows: np.ndarray, block_size: int = BLOCK_ROWS
) -> Iterator[np.ndarray]:
    return (
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    )
