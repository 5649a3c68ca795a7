"""Tokenize chunks of text, with dictionary encoding so that string operations run once per distinct token."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lotledger.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Any odd multiplier with well-distributed bits works for combining hashes; this is 2**64 over the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
OTHER_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]+"


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` consists of ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace."""
        tokens, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(non_empty)[offsets],
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase texts and split them into alphanumeric tokens."""
        data, offsets = flatten_bytes(
            pc.replace_substring_regex(pc.utf8_lower(texts), OTHER_PUNCTUATION, " ")
        )
        normalized = pa.py_buffer(data.tobytes().translate(ASCII_PUNCTUATION_TO_SPACE))
        return cls.split(
            pa.LargeStringArray.from_buffers(
                len(texts), pa.py_buffer(offsets), normalized
            )
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``size``-token shingle hashes and their count per text. A shorter, non-empty text is one shingle."""
        lengths = self.lengths
        starts = lengths_to_offsets(lengths + size)
        padded = np.zeros(starts[-1] + size, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = self.hashes()
        window_hashes = padded[:-size]
        for shift in range(1, size):
            window_hashes = (
                window_hashes * HASH_MULTIPLIER + padded[shift : shift - size]
            )
        counts = np.maximum(lengths - size + 1, lengths > 0)
        return mix64(window_hashes[concat_ranges(starts[:-1], counts)]), counts
