"""PartEnum signatures for Jaccard joins (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Similar sets have similar sizes, so each pair is searched for only in the size band of its smaller set, where
the Jaccard threshold bounds the Hamming distance between the two. Each band hash-partitions the feature
domain into groups of three parts. A signature hashes a set's features in two of a group's three parts, and all
three such subsets are enumerated. A single differing feature leaves one signature of its group unchanged, and
each band has enough groups that a similar pair cannot have two differences in every group.

Bands have more groups than strictly required, so each set can also drop its empty and most frequent signatures.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lotledger.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    run_starts_and_lengths,
)

PARTS = 3
# Band b contains the sets with at most 2**b features that do not fit in a lower band.
FIRST_BAND = 7
MIN_GROUPS = 32
# The minimum is 0.5 groups per unit of allowed Hamming distance; this value adds slack.
GROUPS_PER_DIFFERENCE = 0.625


class Signatures(NamedTuple):
    """Signatures for a batch of sets. A *listing* is a (set, band) pair; each set has one or two."""

    owner: np.ndarray
    tolerance: np.ndarray
    strength: np.ndarray
    listing: np.ndarray
    group: np.ndarray
    value: np.ndarray

    @classmethod
    def of(
        cls, features: np.ndarray, sizes: np.ndarray, threshold_pct: int
    ) -> Signatures:
        """Compute signatures for concatenated sets of 64-bit features at a Jaccard threshold given in percent.

        For each listing, ``owner`` is the set index, ``tolerance`` is the maximum Hamming distance to a similar
        set, and ``strength`` is the minimum distance that could change all its signatures. The other fields
        have one entry per signature.
        """
        primary_band = _size_band(sizes)
        lowest_band = _size_band(-(-sizes * threshold_pct // 100))
        non_empty_sets = np.flatnonzero(sizes)
        cross_band_sets = np.flatnonzero(lowest_band < primary_band)
        set_indices = np.concatenate([non_empty_sets, cross_band_sets])
        band = np.concatenate(
            [primary_band[non_empty_sets], lowest_band[cross_band_sets]]
        )
        max_candidate_size = np.concatenate(
            [
                sizes[non_empty_sets] * 100 // threshold_pct,
                1 << lowest_band[cross_band_sets],
            ]
        )
        n_features = sizes[set_indices]
        max_distance = (
            (n_features + max_candidate_size)
            * (100 - threshold_pct)
            // (100 + threshold_pct)
        )

        n_groups = np.ceil(
            (1 << band) * (100 - threshold_pct) / threshold_pct * GROUPS_PER_DIFFERENCE
        ).astype(np.int64)
        n_groups = np.maximum(n_groups, MIN_GROUPS)
        part_offsets = lengths_to_offsets(n_groups * PARTS)
        listing_features = features[
            concat_ranges(lengths_to_offsets(sizes)[set_indices], n_features)
        ]
        part_indices = (listing_features >> np.uint64(33)).astype(np.int64) * np.repeat(
            n_groups * PARTS, n_features
        ) >> 31
        part_hashes = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(
            part_hashes,
            np.repeat(part_offsets[:-1], n_features) + part_indices,
            listing_features,
        )
        part_hashes = part_hashes.reshape(-1, PARTS)
        subset_hashes = part_hashes.sum(axis=1, keepdims=True) - part_hashes

        group, excluded_part = np.nonzero(subset_hashes)
        listing = lengths_to_row_indices(n_groups)[group]
        signature_hashes = mix64(
            subset_hashes[group, excluded_part]
            + (band[listing] * PARTS + excluded_part).astype(np.uint64)
        )
        hamming_coverage = np.bincount(
            listing[_adds_hamming_coverage(group)], minlength=len(set_indices)
        )

        # Rarely, sets fill too few parts to safely drop their empty signatures. These share one fallback signature.
        fallback_listings = np.flatnonzero(hamming_coverage <= max_distance)
        return cls(
            set_indices,
            max_distance,
            hamming_coverage,
            np.concatenate([listing, fallback_listings]),
            np.concatenate([group, np.full(len(fallback_listings), -1)]),
            np.concatenate(
                [signature_hashes, mix64(band[fallback_listings].astype(np.uint64))]
            ),
        )

    def spare(self, n_sets: int) -> np.ndarray:
        """Return how many signatures each set can share with others while still guaranteed to have no similar set."""
        slack = np.full(n_sets, np.iinfo(np.int64).max)
        np.minimum.at(slack, self.owner, self.strength - self.tolerance - 1)
        return slack

    def rarest(self, frequency: np.ndarray, tiebreaker: np.ndarray) -> np.ndarray:
        """Return a prefix-filter mask: just enough of each listing's rarest signatures that any similar set shares one.

        All sets use the same signature ordering, so both sets of a similar pair retain their rarest shared signature.
        """
        order = np.lexsort((tiebreaker, frequency, self.listing))
        listing = self.listing[order]
        group = self.group[order]
        group_order = np.argsort(group, kind="stable")
        adds_coverage = np.zeros(len(order), bool)
        adds_coverage[group_order] = _adds_hamming_coverage(group[group_order])
        prefix_coverage = lengths_to_offsets(adds_coverage)[:-1]
        starts, lengths = run_starts_and_lengths(run_start_mask(listing))
        prefix_mask = np.zeros(len(order), bool)
        prefix_mask[order] = (
            prefix_coverage - np.repeat(prefix_coverage[starts], lengths)
            <= self.tolerance[listing]
        )
        return prefix_mask


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes - 1.0)[1], FIRST_BAND).astype(np.int64)


def _adds_hamming_coverage(group: np.ndarray) -> np.ndarray:
    """Flag the signatures that increase the Hamming distance needed to change every signature so far.

    Input must be sorted by group. One difference can change two of a group's signatures; all three require two.
    """
    index_in_group = concat_ranges(0, run_starts_and_lengths(run_start_mask(group))[1])
    return ((index_in_group == 0) | (index_in_group == PARTS - 1)) & (group >= 0)
