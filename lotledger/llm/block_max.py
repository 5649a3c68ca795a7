"""Exact top-k cosine search over an inverted index that stores each term's maximum weight per block of vectors.

The maxima give an upper bound on each block's scores. A query visits blocks in descending order of bound
and stops once its k-th result beats the next bound (Mallia, Suel and Tonellotto, "Faster Learned Sparse
Retrieval with Block-Max Pruning", 2024). Each step is vectorized across all queries in a chunk.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lotledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)

# Round similarities to this many decimals so that floating-point error does not affect tie-breaking.
DECIMALS = 12


class SparseRows(NamedTuple):
    """Sparse vectors with positive weights, in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def normalised(self) -> SparseRows:
        row_indices = lengths_to_row_indices(np.diff(self.offsets))
        return self._replace(
            weights=self.weights
            / np.sqrt(np.bincount(row_indices, self.weights**2))[row_indices]
        )


class BlockMaxIndex:
    """Inverted index over unit vectors, with a posting list per term and block."""

    def __init__(
        self, vectors: SparseRows, vocabulary_size: int, block_size: int = 64
    ) -> None:
        self.block_size = block_size
        self.blocks = -(-(len(vectors.offsets) - 1) // block_size)
        block_ids, positions = np.divmod(
            lengths_to_row_indices(np.diff(vectors.offsets)), block_size
        )
        posting_keys = vectors.terms.astype(np.int64) * self.blocks + block_ids
        order = np.argsort(posting_keys, kind="stable")
        self.places = positions[order]
        self.weights = vectors.weights[order]
        self.starts = lengths_to_offsets(
            np.bincount(posting_keys, minlength=vocabulary_size * self.blocks)
        )
        self.maxima = np.zeros((vocabulary_size, self.blocks))
        np.maximum.at(self.maxima, (vectors.terms, block_ids), vectors.weights)

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` vector IDs and cosine similarities, highest first, breaking ties by ID.

        Vectors that share no terms with a query are excluded. Results are padded with ID -1 and similarity 0.
        """
        lengths = np.diff(queries.offsets)
        upper_bounds = np.zeros((len(lengths), self.blocks))
        for term_pos in range(lengths.max(initial=0)):
            query_ids = np.flatnonzero(lengths > term_pos)
            entries = queries.offsets[query_ids] + term_pos
            upper_bounds[query_ids] += (
                queries.weights[entries, None] * self.maxima[queries.terms[entries]]
            )
        upper_bounds = upper_bounds.round(DECIMALS)

        top_ids = np.full((len(lengths), k), -1)
        top_scores = np.zeros((len(lengths), k))
        active = np.arange(len(lengths))
        for next_blocks in np.argsort(-upper_bounds, axis=1, kind="stable").T:
            block_ids = next_blocks[active]
            bound = upper_bounds[active, block_ids]
            kth_score = top_scores[active, -1]
            can_improve = (bound > kth_score) | (
                (bound == kth_score)
                & (block_ids * self.block_size < top_ids[active, -1])
            )
            active = active[can_improve]
            block_ids = block_ids[can_improve]
            if not len(active):
                break
            candidate_ids = np.hstack(
                [
                    top_ids[active],
                    block_ids[:, None] * self.block_size + np.arange(self.block_size),
                ]
            )
            scores = np.hstack(
                [top_scores[active], self._score_blocks(queries, active, block_ids)]
            )
            top_k = np.lexsort((candidate_ids, -scores))[:, :k]
            top_ids[active], top_scores[active] = np.take_along_axis(
                candidate_ids, top_k, 1
            ), np.take_along_axis(scores, top_k, 1)
        return top_ids, top_scores

    def _score_blocks(
        self, queries: SparseRows, active: np.ndarray, block_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity between each active query and every vector in its current block."""
        lengths = np.diff(queries.offsets)[active]
        entries = concat_ranges(queries.offsets[active], lengths)
        posting_keys = queries.terms[entries].astype(
            np.int64
        ) * self.blocks + np.repeat(block_ids, lengths)
        counts = self.starts[posting_keys + 1] - self.starts[posting_keys]
        postings = concat_ranges(self.starts[posting_keys], counts)
        score_indices = (
            np.repeat(lengths_to_row_indices(lengths), counts) * self.block_size
            + self.places[postings]
        )
        products = np.repeat(queries.weights[entries], counts) * self.weights[postings]
        return (
            np.bincount(score_indices, products, len(active) * self.block_size)
            .reshape(len(active), -1)
            .round(DECIMALS)
        )
