"""Score toxicity with k-nearest neighbours by TF-IDF cosine similarity, returning the neighbours as evidence.

Toxicity depends on only a few words, so neighbours over the full vocabulary would just share a topic.
Vectors are therefore restricted to terms associated with the toxic label. Document frequencies are computed
over the whole corpus, and the search is exact.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    flatten_lists,
    list_array,
    mix64,
    lengths_to_offsets,
    find_sorted_indices,
    lengths_to_row_indices,
)
from lotledger.llm.block_max import BlockMaxIndex, SparseRows
from lotledger.llm.examples import sample_labelled_examples
from lotledger.llm.tasks import (
    Columns,
    with_computed_columns,
    map_chunks,
    broadcast_model,
    as_utf8_text,
)
from lotledger.llm.words import TokenizedTexts, hash_strings
from lotledger.operators.relational import repartition_across_cores
from lotledger.storage.scratch import materialize

# Long words also emit a prefix of this length as a stem, so that inflected forms share a term.
STEM_LENGTH = 5
# Minimum G statistic for selecting a term; about 1 in 100,000 terms reaches it by chance.
MIN_ASSOCIATION = 18.0
# Minimum ratio of a term's rate in toxic vs. clean texts. In large samples, common words also pass the G-test.
MIN_LIFT = 8
TERMS_SCHEMA = "terms array<int>, counts array<int>"
SCORE_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, toxic: int, similarity: double>>"
)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 15,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
) -> DataFrame:
    """Estimate each document's probability of being toxic, training on ``labels`` (``doc_id``, ``label`` 0 or 1).

    At most ``max_examples`` labelled documents are used to select up to ``max_terms`` terms and are indexed.
    The ``n_neighbours`` nearest examples cast a similarity-weighted vote, which is calibrated to a probability
    by Platt scaling fitted on the examples' leave-one-out votes.

    Returns one row per input row: ``doc_id``, ``score`` and ``evidence``, the neighbours by descending
    similarity, with ties broken by ascending ID. Texts are not truncated. A text that is null, empty or has no
    selected terms has no evidence and is scored as a zero vote; without examples, every score is 0. Duplicate
    rows get identical scores, null labels and other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    examples_df, class_sizes = sample_labelled_examples(
        docs, labels.filter(F.col("label").isin(0, 1)), max_examples
    )
    examples_df = repartition_across_cores(examples_df, ["doc_id"])
    vocabulary = _select_toxic_terms(examples_df, max_terms)
    count_terms = partial(_term_counts, vocabulary)

    corpus_df = with_computed_columns(
        docs.select("doc_id", "text"), as_utf8_text(), count_terms, TERMS_SCHEMA
    )
    corpus_df = materialize(corpus_df.drop("text"), "term-counts")
    doc_freq = np.zeros(len(vocabulary))
    for term, count in (
        corpus_df.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_freq[term] = count
    idf = 1 + np.log((1 + corpus_df.count()) / (1 + doc_freq))

    train_table = (
        with_computed_columns(examples_df, F.col("text"), count_terms, TERMS_SCHEMA)
        .drop("text")
        .toArrow()
    )
    voters = broadcast_model(
        spark, Voters.fit(train_table.sort_by("doc_id"), idf, class_sizes, n_neighbours)
    )
    scored_df = with_computed_columns(
        corpus_df,
        F.arrays_zip("terms", "counts"),
        partial(_score_chunk, voters),
        SCORE_SCHEMA,
    )
    return scored_df.drop("terms", "counts")


class Voters(NamedTuple):
    """Fitted k-nearest-neighbours model. ``ids`` and ``labels`` end with a sentinel for missing neighbours."""

    index: BlockMaxIndex
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    curve: np.ndarray

    @classmethod
    def fit(
        cls, examples: pa.Table, idf: np.ndarray, class_sizes: dict, n_neighbours: int
    ) -> "Voters":
        terms, offsets = flatten_lists(examples["terms"].combine_chunks())
        vectors = _tf_idf(
            offsets, terms, examples["counts"].combine_chunks().flatten(), idf
        )
        index = BlockMaxIndex(vectors, len(idf))
        ids, labels = (
            np.append(examples[name].to_numpy(), 0).astype(np.int64)
            for name in ("doc_id", "label")
        )

        votes = np.zeros(len(examples))
        for start in range(0, len(examples), 2_000):
            hits, cosines = index.nearest(
                vectors._replace(offsets=offsets[start : start + 2_001]),
                n_neighbours + 1,
            )
            held_out = hits == start + np.arange(len(hits))[:, None]
            held_out[:, -1] |= ~held_out.any(axis=1)
            votes[start : start + 2_000] = _weighted_vote(
                labels[hits], np.where(held_out, 0, cosines)
            )
        return cls(
            index,
            idf,
            ids,
            labels,
            n_neighbours,
            _calibrate(votes, labels[:-1], class_sizes),
        )


def _score_chunk(voters: Callable[[], Voters], counted: pa.ListArray) -> Columns:
    index, idf, ids, labels, n_neighbours, coefs = voters()
    entries, offsets = flatten_lists(counted)
    hits, cosines = index.nearest(
        _tf_idf(offsets, entries.field("terms"), entries.field("counts"), idf),
        n_neighbours,
    )
    is_valid = hits >= 0
    evidence = [
        ids[hits[is_valid]],
        labels[hits[is_valid]].astype(np.int32),
        cosines[is_valid],
    ]
    evidence = pa.StructArray.from_arrays(evidence, ["doc_id", "toxic", "similarity"])
    score = _sigmoid(coefs[0] + coefs[1] * _weighted_vote(labels[hits], cosines))
    return score, list_array(lengths_to_offsets(is_valid.sum(axis=1)), evidence)


def _weighted_vote(labels: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Return the weighted fraction of toxic neighbours. One clean pseudo-vote keeps distant ones from dominating."""
    weights = cosines**2
    return (weights * labels).sum(axis=1) / (weights.sum(axis=1) + 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(votes: np.ndarray, labels: np.ndarray, class_sizes: dict) -> np.ndarray:
    """Fit the Platt scaling intercept and slope, reweighting classes to their proportions before sampling."""
    if not len(labels):
        return np.array([-np.inf, 0])
    sample_sizes = np.bincount(labels, minlength=2)
    weights = (
        np.array([class_sizes.get(0, 0), class_sizes.get(1, 0)])
        / np.maximum(sample_sizes, 1)
    )[labels]
    weights /= weights.mean()
    targets = np.where(labels, 1 - 1 / (sample_sizes[1] + 2), 1 / (sample_sizes[0] + 2))
    design = np.column_stack([np.ones(len(votes)), votes])
    ridge = 1e-2
    coefs = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(design @ coefs)
        gradient = design.T @ (weights * (probs - targets)) + ridge * coefs
        step = np.linalg.solve(
            (design.T * weights * probs * (1 - probs)) @ design + ridge * np.eye(2),
            gradient,
        )
        coefs -= step / max(1, np.abs(step).max())
    return coefs


def _tf_idf(
    offsets: np.ndarray, terms: pa.Array, counts: pa.Array, idf: np.ndarray
) -> SparseRows:
    terms = terms.to_numpy()
    return SparseRows(
        offsets, terms, (1 + np.log(counts.to_numpy())) * idf[terms]
    ).normalised()


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted hashes of a chunk's words and stems, plus the row index and hash index of each occurrence."""
    tokens = TokenizedTexts.folded(texts)
    rows = lengths_to_row_indices(tokens.lengths)
    has_stem = pc.utf8_length(tokens.vocabulary).to_numpy() >= STEM_LENGTH
    stems = pc.utf8_slice_codeunits(
        tokens.vocabulary, 0, STEM_LENGTH
    ).dictionary_encode()
    hashes = np.concatenate(
        [hash_strings(tokens.vocabulary), mix64(hash_strings(stems.dictionary))]
    )
    hashes, hash_indices = np.unique(hashes, return_inverse=True)
    stem_mask = has_stem[tokens.codes]
    stem_codes = (
        len(tokens.vocabulary) + stems.indices.to_numpy()[tokens.codes[stem_mask]]
    )
    return (
        hashes,
        np.concatenate([rows, rows[stem_mask]]),
        hash_indices[np.concatenate([tokens.codes, stem_codes])],
    )


def _term_counts(vocabulary: np.ndarray, texts: pa.Array) -> Columns:
    hashes, rows, hash_indices = _extract_terms(texts)
    terms = find_sorted_indices(vocabulary, hashes)[hash_indices]
    row_term_keys, counts = np.unique(
        rows[terms >= 0] << 32 | terms[terms >= 0], return_counts=True
    )
    offsets = lengths_to_offsets(np.bincount(row_term_keys >> 32, minlength=len(texts)))
    return list_array(offsets, row_term_keys.astype(np.int32)), list_array(
        offsets, counts.astype(np.int32)
    )


def _select_toxic_terms(examples_df: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted hashes of the terms most strongly associated with toxic examples by the G-test."""

    def count_docs_by_label(batch: pa.RecordBatch) -> Columns:
        hashes, rows, hash_indices = _extract_terms(batch["text"])
        row_term_keys, _ = np.unique(rows << 32 | hash_indices, return_counts=True)
        hash_indices, is_toxic = (
            row_term_keys.astype(np.int32),
            batch["label"].to_numpy()[row_term_keys >> 32] == 1,
        )
        counts_by_label = (
            np.bincount(hash_indices[mask], minlength=len(hashes))
            for mask in (is_toxic, ~is_toxic)
        )
        return hashes.view(np.int64), *counts_by_label

    def log_likelihood(count: Column, total: int) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / max(total, 1))).otherwise(0)
            for n in (count, total - count)
        )

    n_toxic, n_clean = examples_df.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    counts_df = map_chunks(
        examples_df, count_docs_by_label, "term long, toxic long, clean long"
    )
    counts_df = counts_df.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    per_class_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(
        clean, n_clean
    )
    g_statistic = 2 * (
        per_class_log_likelihood - log_likelihood(toxic + clean, n_toxic + n_clean)
    )
    significant_df = counts_df.filter(
        (toxic * n_clean > MIN_LIFT * clean * n_toxic)
        & (g_statistic >= MIN_ASSOCIATION)
    )
    terms = (
        significant_df.orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .select("term")
        .toArrow()
    )
    return np.sort(terms["term"].to_numpy().view(np.uint64))
