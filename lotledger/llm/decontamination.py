"""Find the documents that contain a benchmark item, verbatim or lightly edited.

Each text is scanned with sliding windows of about an item's size and a stride of one word. A window whose SimHash
is within a Hamming radius of an item's is a candidate, and is verified by exact weighted shingle overlap.
Words are compared in lower case and without punctuation.

Items of similar length share a window size, so a few sizes cover a whole benchmark. An item is indexed by its
first, middle and last window of that size, so a verbatim copy always has a window at distance zero.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import list_array, mix64
from lotledger.llm.simhash import (
    HammingIndex,
    cumulative_bit_counts,
    window_fingerprints,
)
from lotledger.llm.tasks import (
    Columns,
    with_computed_columns,
    broadcast_model,
    as_utf8_text,
    temp_column_name,
)
from lotledger.llm.words import HASH_MULTIPLIER, TokenizedTexts, hash_strings
from lotledger.operators.relational import lookup_join, union_all
from lotledger.storage.scratch import materialize

LEAKS_TYPE = (
    "array<struct<item_id: long, similarity: double, first_word: int, n_words: int>>"
)
WINDOWS_PER_ITEM = 3
BATCH_WINDOWS = 8_192


class MatchConfig(NamedTuple):
    """Settings for matching text windows against benchmark items.

    Similarity is the fraction of the item's shingle weight that is present in the window. A shingle is a run of
    ``shingle_words`` words, or the whole item if it is shorter. Shingles are weighted by inverse document frequency
    across items to down-weight shared templates. ``radius`` is the maximum Hamming distance between fingerprints.
    A benchmark whose index would exceed ``index_bytes`` is searched in shards, with the same result. A shard
    holds about 500 items by default, 3,000 at radius 8 and 12,000 at radius 5.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    index_bytes: int = 64 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``leaks``, the items of ``benchmark`` (``item_id``, ``text``) found in each text, and ``contaminated``.

    Each leak holds the item id, the similarity, and the offset and length in words of the best window. Ties go to
    the first window, and leaks are sorted by item. Texts are not truncated. Null or empty texts and items never
    match. Duplicate items count once and a null ``item_id`` is reported as null. Duplicate documents get the same
    result. Existing columns are preserved unless named like an output column. Empty input gives empty output.
    """
    spark = docs.sparkSession
    items = materialize(_weighted_items(benchmark, matching), "benchmark")
    fixed_bytes = (
        8 * WINDOWS_PER_ITEM * HammingIndex.entries_per_fingerprint(matching.radius)
    )
    total_bytes = (
        items.agg(F.sum(fixed_bytes + 100 * F.size("words").cast("long"))).first()[0]
        or 0
    )
    n_shards = 1 + total_bytes // matching.index_bytes

    def search_shard(df: DataFrame, shard: int) -> DataFrame:
        index = ItemIndex(
            items.filter(F.pmod("entry", F.lit(n_shards)) == shard).collect(), matching
        )
        return with_computed_columns(
            df,
            as_utf8_text(),
            partial(_search_leaks, broadcast_model(spark, index)),
            f"leaks {LEAKS_TYPE}",
        )

    result = search_shard(docs, 0)
    if n_shards > 1:
        # Each additional shard rescans the texts but materializes only its matches, keyed by text digest.
        digest_col = temp_column_name()
        extra_leaks_col = temp_column_name()
        text_digest = F.sha2(as_utf8_text(), 256).alias(digest_col)
        matches = (
            search_shard(docs.select("text"), shard).select(
                text_digest, F.explode("leaks")
            )
            for shard in range(1, n_shards)
        )
        matches = (
            union_all(materialize(df, "leaks") for df in matches)
            .groupBy(digest_col)
            .agg(F.collect_set("col"))
        )
        result = lookup_join(
            result.select("*", text_digest),
            matches.toDF(digest_col, extra_leaks_col),
            [digest_col],
        )
        result = result.withColumn(
            "leaks", F.concat("leaks", F.coalesce(extra_leaks_col, F.array()))
        ).drop(digest_col, extra_leaks_col)
    return result.withColumns(
        {"leaks": F.sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )


def _weighted_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return one row per item that has words: ``entry`` (its hash), ``item_id``, ``words`` and shingle ``weights``."""

    def tokenize(texts: pa.Array) -> Columns:
        words = TokenizedTexts.folded(texts)
        return [list_array(words.offsets, words.vocabulary.take(words.codes))]

    items = benchmark.select(F.col("item_id").cast("long"), "text")
    items = (
        with_computed_columns(items, as_utf8_text(), tokenize, "words array<string>")
        .drop("text")
        .filter(F.size("words") > 0)
        .distinct()
    )
    items = materialize(
        items.withColumn("entry", F.xxhash64("item_id", "words")), "items"
    )
    shingle_size = F.least(F.size("words"), F.lit(matching.shingle_words))
    starts = F.sequence(F.lit(1), F.size("words") - shingle_size + 1)
    shingles = F.array_distinct(
        F.transform(
            starts,
            lambda start: F.array_join(F.slice("words", start, shingle_size), " "),
        )
    )
    shingles = items.select("entry", F.explode(shingles).alias("shingle"))
    idf = F.log1p(items.count() / F.count("*")).alias("weight")
    weighted = lookup_join(
        shingles, shingles.groupBy("shingle").agg(idf), ["shingle"]
    ).groupBy("entry")
    weighted = weighted.agg(
        F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias("weights")
    )
    return items.join(weighted, "entry")


def window_size(n_features: int) -> int:
    """Round ``n_features`` down to a window size. From 5 on, sizes are odd and grow by about 25% per step."""
    size = min(n_features, 5)
    while size >= 5 and (next_size := (size * 5 // 4) | 1) <= n_features:
        size = next_size
    return size


def _fingerprint_features(hashes: np.ndarray, use_bigrams: bool) -> np.ndarray:
    """Return bigram or unigram hashes. Bigrams keep common words from making all windows look alike."""
    return mix64(hashes[:-1] * HASH_MULTIPLIER + hashes[1:]) if use_bigrams else hashes


class ItemIndex:
    """Benchmark items plus one Hamming index per window size, mapping each fingerprint to its item and offset."""

    def __init__(self, rows: list, matching: MatchConfig) -> None:
        self.matching = matching
        self.items = [(row.item_id, len(row.words), dict(row.weights)) for row in rows]
        entries_by_size = defaultdict(list)
        for item_idx, row in enumerate(rows):
            use_bigrams = len(row.words) > 1
            features = _fingerprint_features(
                hash_strings(pa.array(row.words)), use_bigrams
            )
            size = window_size(len(features))
            fingerprints = window_fingerprints(
                cumulative_bit_counts(features, size), size
            )
            offsets = np.unique(
                np.linspace(0, len(fingerprints) - 1, WINDOWS_PER_ITEM).astype(int)
            )
            entries_by_size[use_bigrams, size].append(
                (fingerprints[offsets], np.full(len(offsets), item_idx), offsets)
            )
        self.indexes = defaultdict(dict)
        for (use_bigrams, size), entries in entries_by_size.items():
            fingerprints, item_indices, offsets = map(np.concatenate, zip(*entries))
            self.indexes[use_bigrams][size] = (
                HammingIndex(fingerprints, matching.radius),
                item_indices,
                offsets,
            )

    def candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, word offset where the item would start) for each window within the radius."""
        for use_bigrams, indexes_by_size in self.indexes.items():
            max_size = max(indexes_by_size)
            # Pad between texts so a window can overhang by a quarter of its size and match a truncated item.
            hashes = np.insert(words.hashes(), words.offsets.repeat(max_size // 4), 0)
            text_starts = words.offsets[:-1] + max_size // 4 * np.arange(
                1, len(words.offsets)
            )
            text_ends = text_starts + words.lengths - use_bigrams
            features = _fingerprint_features(hashes, use_bigrams)
            for batch_start in range(0, len(features), BATCH_WINDOWS):
                bit_counts = cumulative_bit_counts(
                    features[batch_start : batch_start + BATCH_WINDOWS + max_size],
                    max_size,
                )
                for size, (index, item_indices, offsets) in indexes_by_size.items():
                    window_starts, matches = index.search(
                        window_fingerprints(bit_counts, size)[:BATCH_WINDOWS]
                    )
                    window_starts += batch_start
                    text_indices = (
                        np.searchsorted(text_starts - size // 4, window_starts, "right")
                        - 1
                    )
                    in_bounds = (text_indices >= 0) & (
                        window_starts + size <= text_ends[text_indices] + size // 4
                    )
                    columns = (
                        text_indices,
                        item_indices[matches],
                        window_starts - text_starts[text_indices] - offsets[matches],
                    )
                    yield from zip(*(column[in_bounds].tolist() for column in columns))

    def similarity(self, item_idx: int, window: list[str]) -> float:
        _, length, weights = self.items[item_idx]
        shingle_size = min(length, self.matching.shingle_words)
        shingles = {
            " ".join(window[start : start + shingle_size])
            for start in range(len(window) - shingle_size + 1)
        }
        matched_weight = sum(
            weight for shingle, weight in weights.items() if shingle in shingles
        )
        return round(matched_weight / sum(weights.values()), 12)


def _search_leaks(shared: Callable[[], ItemIndex], texts: pa.Array) -> Columns:
    index = shared()
    words = TokenizedTexts.folded(texts)
    best = [{} for _ in range(len(texts))]
    for text_idx, item_idx, start in sorted(set(index.candidates(words))):
        item_id, length, _ = index.items[item_idx]
        codes = words.codes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
        start = max(0, min(start, len(codes) - length))
        window = words.vocabulary.take(codes[start : start + length]).to_pylist()
        similarity = index.similarity(item_idx, window)
        if similarity >= index.matching.min_similarity and (
            item_idx not in best[text_idx] or similarity > best[text_idx][item_idx][1]
        ):
            best[text_idx][item_idx] = (item_id, similarity, start, len(window))
    return [[list(leaks.values()) for leaks in best]]
