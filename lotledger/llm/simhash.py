"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius."""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np

from lotledger.llm.arrays import lengths_to_offsets, concat_ranges

# The (bit offset, width) of each block of a 64-bit fingerprint.
BLOCKS = ((0, 21), (21, 21), (42, 22))


def cumulative_bit_counts(hashes: np.ndarray, max_window_size: int) -> np.ndarray:
    """Return prefix sums of the set bits at each of the 64 positions. Overflow is safe: only differences are used."""
    prefix_sums = np.zeros((len(hashes) + 1, 64), np.min_scalar_type(max_window_size))
    prefix_sums[1:] = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    # Summing 64-bit words updates several counters at once; carries between counters cancel out on subtraction.
    packed_sums = prefix_sums.view(np.uint64)
    np.cumsum(packed_sums, axis=0, out=packed_sums)
    return prefix_sums


def window_fingerprints(prefix_sums: np.ndarray, window_size: int) -> np.ndarray:
    """Return the SimHash (bitwise majority) of each sliding window of ``window_size`` hashes."""
    packed_sums = prefix_sums.view(np.uint64)
    counts = (packed_sums[window_size:] - packed_sums[:-window_size]).view(
        prefix_sums.dtype
    )
    return np.packbits(counts > window_size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).

    Fingerprints within ``radius`` bits of each other differ by at most ``radius // 3`` bits in at least one of
    the three blocks. Each block's table indexes a fingerprint under every value within that distance, so there
    are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self.fingerprints = fingerprints
        self.radius = radius
        self.tables = []
        for offset, width in BLOCKS:
            flip_counts = range(radius // len(BLOCKS) + 1)
            masks = [
                sum(1 << bit for bit in bits)
                for n in flip_counts
                for bits in combinations(range(width), n)
            ]
            self.tables.append(
                _BlockTable(
                    _extract_block(fingerprints, offset, width)[:, None]
                    ^ np.array(masks),
                    width,
                )
            )

    @staticmethod
    def entries_per_fingerprint(radius: int) -> int:
        return sum(
            comb(width, n_flips)
            for _, width in BLOCKS
            for n_flips in range(radius // len(BLOCKS) + 1)
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius. Pairs are not deduplicated."""
        candidates = (
            table.look_up(_extract_block(queries, *block))
            for block, table in zip(BLOCKS, self.tables)
        )
        query_indices, candidate_indices = map(np.concatenate, zip(*candidates))
        within_radius = (
            np.bitwise_count(
                queries[query_indices] ^ self.fingerprints[candidate_indices]
            )
            <= self.radius
        )
        return query_indices[within_radius], candidate_indices[within_radius]


class _BlockTable:
    """Inverted index from block values to rows. A bitmap marks indexed values; a value's rank locates its rows."""

    def __init__(self, values_by_row: np.ndarray, width: int) -> None:
        values, counts = np.unique(values_by_row, return_counts=True)
        self.rows = (
            np.argsort(values_by_row, axis=None) // values_by_row.shape[1]
        ).astype(np.int32)
        self.starts = lengths_to_offsets(counts).astype(np.int32)
        self.bitmap = np.zeros(1 << width - 6, np.int64)
        np.bitwise_or.at(self.bitmap, values >> 6, 1 << (63 - (values & 63)))
        self.used_up_to = np.cumsum(
            np.bitwise_count(self.bitmap.view(np.uint64)), dtype=np.int32
        )

    def look_up(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shifted_words = self.bitmap.take(values >> 6) << (values & 63)
        hits = np.flatnonzero(shifted_words < 0)
        rank = self.used_up_to[values[hits] >> 6] - np.bitwise_count(
            shifted_words[hits].view(np.uint64)
        )
        counts = self.starts[rank + 1] - self.starts[rank]
        return (
            np.repeat(hits, counts),
            self.rows[concat_ranges(self.starts[rank], counts)],
        )


def _extract_block(fingerprints: np.ndarray, offset: int, width: int) -> np.ndarray:
    return fingerprints.view(np.int64) >> offset & ((1 << width) - 1)
