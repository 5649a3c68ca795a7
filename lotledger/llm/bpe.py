"""Byte-level BPE encoding and decoding with a given vocabulary.

Word-by-word encoding repeatedly scans each word for its best pair. Instead, this module concatenates the
distinct words of a large batch within a partition, indexes the positions of every mergeable pair, and
applies each merge once across all positions, in ascending rank order.
"""

import heapq
import json
import os
from collections import defaultdict
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    run_start_mask,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    find_sorted_indices,
    concat_ranges,
    run_starts_and_lengths,
)
from lotledger.llm.bpe_words import find_stand_ins, split_words
from lotledger.llm.tasks import (
    BATCH_BYTES,
    CHUNK_SIZE,
    with_computed_columns,
    chunk_ranges,
    broadcast_model,
    as_utf8_text,
)

# Bytes of text per pair index. Bounds task memory regardless of partition size.
INDEX_BYTES = BATCH_BYTES
DECODED_TOKENS = CHUNK_SIZE // 4
NONE = -1


class Vocabulary(NamedTuple):
    """Tokens and merges as arrays. ``pairs`` holds sorted ``left << 32 | right`` keys, aligned with ``ranks``."""

    token_bytes: np.ndarray
    token_offsets: np.ndarray
    byte_tokens: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merges: np.ndarray
    special: dict[str, int]
    stand_ins: dict[int, str]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
            ).read_bytes()
        )
        _validate_byte_level_bpe(spec)
        vocab = spec["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token not in special
        }
        id_to_bytes |= {token_id: token.encode() for token, token_id in special.items()}
        tokens = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = np.array(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ],
            int,
        ).reshape(-1, 3)
        rank_by_token = np.full(len(tokens), NONE)
        rank_by_token[merges[:, 2]] = np.arange(len(merges))
        if (rank_by_token[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
            raise ValueError(
                "every merge must rank after the merges that make its parts"
            )
        pairs, ranks = np.unique(merges[:, 0] << 32 | merges[:, 1], return_index=True)
        byte_tokens = np.array([vocab[char] for char in byte_chars])
        return cls(
            *flatten_bytes(tokens),
            byte_tokens,
            pairs,
            ranks,
            merges,
            special,
            find_stand_ins()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        # Reserve the first word IDs for special tokens. They are split out first, so no other word can collide.
        word_to_id = defaultdict(
            count(len(self.special)).__next__, zip(self.special, count())
        )
        word_ids = [
            np.fromiter(map(word_to_id.__getitem__, words), np.int32, len(words))
            for words in split_words(texts, self.special, self.stand_ins)
        ]

        data, offsets = flatten_bytes(
            pa.array(list(word_to_id)[len(self.special) :], pa.large_string())
        )
        special_ids = pa.array(
            [[token_id] for token_id in self.special.values()], pa.list_(pa.int32())
        )
        encoded = pa.concat_arrays(
            [special_ids, PairIndex(self, self.byte_tokens[data], offsets).merge_all()]
        )
        word_tokens = encoded.take(np.concatenate(word_ids))
        return list_array(
            word_tokens.offsets.to_numpy()[
                lengths_to_offsets([len(ids) for ids in word_ids])
            ],
            word_tokens.values,
        )

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        ids, offsets = flatten_lists(token_ids)
        ids = ids.fill_null(NONE).to_numpy()
        is_valid = (ids >= 0) & (ids < len(self.token_offsets) - 1)
        ids = np.where(is_valid, ids, 0)
        lengths = np.diff(self.token_offsets)[ids] * is_valid
        data = self.token_bytes[
            concat_ranges(self.token_offsets[ids], lengths)
        ].tobytes()
        byte_offsets = lengths_to_offsets(lengths)[offsets].tolist()
        return [
            data[start:end].decode(errors="replace")
            for start, end in zip(byte_offsets, byte_offsets[1:])
        ]


class PairIndex:
    """Words stored as linked lists of tokens, with candidate pair positions indexed by pending merge rank."""

    def __init__(
        self, vocabulary: Vocabulary, tokens: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.vocabulary = vocabulary
        self.offsets = offsets
        # Append a sentinel for the links at word boundaries to point to.
        self.tokens = np.append(tokens, NONE)
        self.after = np.arange(1, len(tokens) + 2)
        self.before = np.arange(-1, len(tokens))
        self.after[offsets - 1] = self.before[offsets] = NONE
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self._add(np.arange(len(tokens)))

    def merge_all(self) -> pa.ListArray:
        """Apply all merges and return the tokens of each word."""
        while self.active:
            rank = heapq.heappop(self.active)
            self._merge(
                np.sort(np.concatenate(self.occurrences.pop(rank))),
                *self.vocabulary.merges[rank]
            )
        has_token = self.tokens != NONE
        return list_array(
            lengths_to_offsets(has_token)[self.offsets],
            self.tokens[has_token].astype(np.int32),
        )

    def _merge(self, positions: np.ndarray, left: int, right: int, merged: int) -> None:
        positions = positions[
            (self.tokens[positions] == left)
            & (self.tokens[self.after[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            # Pairs overlap in a run of identical tokens, so merge every other pair, starting from the left.
            _, lengths = run_starts_and_lengths(
                np.append(True, self.after[positions[:-1]] != positions[1:])
            )
            positions = positions[concat_ranges(0, lengths) % 2 == 0]
        right_positions = self.after[positions]
        self.tokens[positions], self.tokens[right_positions] = merged, NONE
        self.after[positions] = next_positions = self.after[right_positions]
        self.before[next_positions] = positions
        prev_positions = self.before[positions]
        prev_positions[1:][prev_positions[1:] == positions[:-1]] = NONE
        self._add(np.concatenate([prev_positions, positions]))

    def _add(self, positions: np.ndarray) -> None:
        """Index the pairs starting at these positions by merge rank."""
        pairs = self.tokens[positions] << 32 | self.tokens[self.after[positions]]
        indices = find_sorted_indices(self.vocabulary.pairs, pairs)
        entries = np.sort(
            self.vocabulary.ranks[indices[indices >= 0]] << 32 | positions[indices >= 0]
        )
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self.occurrences:
                self.occurrences[rank] = []
                heapq.heappush(self.active, rank)
            self.occurrences[rank].append(positions[start:end])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full text into ``token_ids``. Special tokens are recognized in the text but never inserted.

    Overlapping identical pairs merge leftmost first. Null or empty text yields no tokens, duplicate rows encode
    identically, and empty input yields empty output. Input columns are preserved, except an existing ``token_ids``.
    """
    get_vocab = broadcast_model(docs.sparkSession, vocabulary)
    return with_computed_columns(
        docs,
        as_utf8_text(),
        lambda texts: [get_vocab().encode(texts)],
        "token_ids array<int>",
        INDEX_BYTES,
    )


def encode_with_round_trip_check(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like ``encode``, but also add ``round_trip`` (whether the IDs decode to the text) in the same Python worker."""
    get_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def encode_and_verify(texts: pa.Array) -> tuple[pa.Array, list[bool]]:
        ids = get_vocab().encode(texts)
        decoded_texts = (
            text
            for chunk in chunk_ranges(ids, DECODED_TOKENS)
            for text in get_vocab().decode(ids.slice(*chunk))
        )
        return ids, [
            decoded == text.as_py() for decoded, text in zip(decoded_texts, texts)
        ]

    return with_computed_columns(
        docs,
        as_utf8_text(),
        encode_and_verify,
        "token_ids array<int>, round_trip boolean",
        INDEX_BYTES,
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` column.

    Null lists are treated as empty, null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    Input columns are preserved, except an existing ``decoded``.
    """
    get_vocab = broadcast_model(df.sparkSession, vocabulary)
    return with_computed_columns(
        df,
        F.col("token_ids"),
        lambda ids: [get_vocab().decode(ids)],
        "decoded string",
        DECODED_TOKENS,
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its character in a vocabulary file: itself if visible, otherwise one from U+0100 upward."""
    fallback_code_points = count(256)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without normalisation or further options is supported"
        )
