"""Exact substring deduplication: remove every repeated passage in a corpus, using one suffix array per shard.

A *window* is a substring of ``min_bytes`` bytes, and its *anchor* (minimizer) is the smallest hash among its
fixed-length substrings. Equal windows have equal anchors, so texts can be split into *pieces*, runs of windows
with the same anchor, and each anchor's pieces can be searched independently of the rest of the corpus:

1. Pieces whose anchor occurs once cannot contain duplicates and are dropped before any text is shuffled.
2. Identical pieces are deduplicated, so a million copies cost no more to search than two.
3. The pieces of each anchor are indexed in a suffix array, where equal windows are adjacent.

If an anchor has too many pieces for one task (a hot key, such as one from a licence text), they are split again
with longer anchors. At the last level the anchor covers the whole window, so step 2 leaves a single piece.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    run_start_mask,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts_and_lengths,
)
from lotledger.llm.collisions import Shards
from lotledger.llm.staging import run_staged, with_row_key
from lotledger.llm.suffix_array import suffix_array
from lotledger.llm.words import HASH_MULTIPLIER
from lotledger.operators.relational import (
    lookup_join,
    repartition_across_cores,
    union_all,
)
from lotledger.storage.scratch import materialize

PIECE_COLUMNS = {
    "row": "long",
    "origin": "int",
    "start": "int",
    "size": "int",
    "digest_a": "long",
    "digest_b": "long",
}
MAX_PIECE_WINDOWS = 4096
# Number of windows hashed or compared per batch.
BATCH_WINDOWS = 1 << 15
# Anchors with few pieces share a suffix array of about this size.
MIN_SHARD_BYTES = 1 << 13


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Texts are processed as UTF-8 bytes. All occurrences are removed, including the first; they may overlap or
    lie within one text, but never span texts. ``shard_bytes`` limits the bytes one anchor contributes to a
    suffix array and has no effect on the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as byte
    offsets with an exclusive end) and ``kept`` (the remaining bytes, which may split a character). Null or
    empty texts have zero bytes. A duplicate row counts as another occurrence of its text, a null ``doc_id`` is
    passed through, other columns are ignored, and empty input gives empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    docs, row_key = with_row_key(docs)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col(row_key).alias("row"), "doc_id", text.alias("text"))
    spans = run_staged(
        docs.sparkSession,
        "repeats",
        lambda: _merge_ranges(_repeated_ranges(texts, min_bytes, shard_bytes)),
    )
    texts_with_spans = texts.join(spans, "row", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return texts_with_spans.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        _text_outside_spans().alias("kept"),
    )


def _repeated_ranges(texts: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    """Return possibly overlapping ``row, start, size`` ranges that together cover all repeated windows."""
    texts = texts.select("row", F.lit(0).alias("origin"), "text")
    digest_cols = ["digest_a", "digest_b"]
    range_dfs, candidate_dfs = [], []
    for choices in sorted(
        {(2 * min_bytes + 2) // 3, isqrt(min_bytes), 1}, reverse=True
    ):
        n_windows = (
            texts.agg(
                F.sum(F.greatest(F.length("text") - min_bytes + 1, F.lit(0)))
            ).first()[0]
            or 0
        )
        if range_dfs and not n_windows:
            break
        shards = Shards.for_entries(texts.sparkSession, 3 * n_windows // (choices + 1))
        split_batch = partial(cut_pieces, min_bytes=min_bytes, choices=choices)
        pieces = materialize(
            shards.shared_entries(texts, split_batch, PIECE_COLUMNS), "pieces"
        )

        location = F.struct("row", "origin", "start", "size")
        distinct_pieces = pieces.groupBy("key", *digest_cols).agg(
            F.min(location).alias("place"),
            (F.min(location) != F.max(location)).alias("copied"),
        )
        distinct_pieces = materialize(
            distinct_pieces.select("key", *digest_cols, "place.*", "copied"),
            "distinct-pieces",
        )
        range_dfs.append(
            lookup_join(
                pieces,
                distinct_pieces.filter("copied").select(*digest_cols),
                digest_cols,
                "left_semi",
            )
        )

        is_hot_key = (F.sum("size") > shard_bytes) & F.lit(choices > 1)
        anchor_stats = distinct_pieces.groupBy("key").agg(
            F.bool_and("copied").alias("settled"), is_hot_key.alias("crowded")
        )
        candidates = lookup_join(
            distinct_pieces, anchor_stats.filter(~F.col("settled")), ["key"], "inner"
        )
        candidates = materialize(
            _attach_piece_text(candidates, texts), "contested-pieces"
        )
        candidate_dfs.append(candidates.filter(~F.col("crowded")).drop("crowded"))
        texts = candidates.filter("crowded").select(
            "row", F.col("start").alias("origin"), "text"
        )

    by_anchor = repartition_across_cores(
        union_all(candidate_dfs), ["key"]
    ).sortWithinPartitions("key")
    range_dfs.append(
        by_anchor.mapInArrow(
            partial(_search_anchors, min_bytes=min_bytes),
            "row long, start int, size int",
        )
    )
    return union_all(df.select("row", "start", "size") for df in range_dfs)


def cut_pieces(batch: pa.RecordBatch, min_bytes: int, choices: int) -> list[np.ndarray]:
    """Split texts into pieces and return each piece's anchor and ``PIECE_COLUMNS``.

    ``choices`` is the number of candidate anchor substrings per window.
    """
    data, offsets = flatten_bytes(batch["text"])
    anchors, starts_with_anchor = _anchors(data, min_bytes, choices)
    window_limits = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    is_boundary = np.append(run_start_mask(anchors), True)
    is_boundary[offsets] = is_boundary[window_limits] = True
    starts, window_counts = run_starts_and_lengths(is_boundary[:-1])
    for start, count in zip(
        starts[window_counts > MAX_PIECE_WINDOWS],
        window_counts[window_counts > MAX_PIECE_WINDOWS],
    ):
        is_boundary[start : start + count : MAX_PIECE_WINDOWS] = True
    starts, window_counts = run_starts_and_lengths(is_boundary[:-1])
    row_indices = np.searchsorted(offsets, starts, "right") - 1

    # A piece can contain an internal repeat only if it continues past an occurrence of its anchor. Emit such
    # pieces twice so that the anchor is treated as shared.
    emit_counts = np.ones(len(starts), np.int64)
    emit_counts[
        np.searchsorted(
            starts, np.flatnonzero(starts_with_anchor & ~is_boundary[1:]), "right"
        )
        - 1
    ] = 2
    emit_counts[starts >= window_limits[row_indices]] = 0
    starts, sizes, row_indices = (
        np.repeat(column, emit_counts)
        for column in (starts, window_counts + min_bytes - 1, row_indices)
    )

    view = memoryview(data)
    digests = [
        xxhash.xxh3_128_digest(view[offset : offset + size])
        for offset, size in zip(starts.tolist(), sizes.tolist())
    ]
    origins = batch["origin"].to_numpy()[row_indices]
    return [
        mix64(anchors[starts]),
        batch["row"].to_numpy()[row_indices],
        origins,
        (origins + starts - offsets[row_indices]).astype(np.int32),
        sizes.astype(np.int32),
        *np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T,
    ]


def _anchors(
    data: np.ndarray, min_bytes: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of the window at each position, and whether the window starts with that anchor."""
    padded = np.append(data, np.zeros(min_bytes - 1, np.uint8))
    anchors = np.empty(len(data), np.uint64)
    starts_with_anchor = np.empty(len(data), bool)
    for start in range(0, len(data), BATCH_WINDOWS):
        hashes = padded[start : start + BATCH_WINDOWS + min_bytes - 1] * HASH_MULTIPLIER
        for step in _doubling_shifts(min_bytes - choices + 1):
            hashes = (
                hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))
            ) * HASH_MULTIPLIER + hashes[step:]
        min_hashes = hashes
        for step in _doubling_shifts(choices):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        anchors[start : start + BATCH_WINDOWS] = min_hashes
        starts_with_anchor[start : start + BATCH_WINDOWS] = (
            min_hashes == hashes[: len(min_hashes)]
        )
    return anchors, starts_with_anchor


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that build a sliding-window aggregate over ``width`` positions by repeated doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        covered += step
        yield step


def _attach_piece_text(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each piece's ``text``. Each source text is joined once, regardless of how many pieces it has."""
    pieces_by_text = pieces.groupBy("row", "origin").agg(
        F.collect_list(F.struct("key", "crowded", "start", "size")).alias("pieces")
    )

    def attach_text(piece: Column) -> Column:
        text = F.substring("text", piece["start"] - F.col("origin") + 1, piece["size"])
        return piece.dropFields("size").withField("text", text)

    return texts.join(pieces_by_text, ["row", "origin"]).select(
        "row", F.inline(F.transform("pieces", attach_text))
    )


def _search_anchors(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Search pieces that arrive sorted by anchor, a few whole anchors at a time."""
    columns = ("key", "row", "start", "text")
    pieces = (
        piece
        for batch in batches
        for piece in zip(*(batch[name].to_pylist() for name in columns))
    )
    shard, buffered_bytes = [], 0
    for _, anchor_pieces in groupby(pieces, key=lambda piece: piece[0]):
        for _, row, start, text in anchor_pieces:
            shard.append((row, start, text))
            buffered_bytes += len(text)
        if buffered_bytes >= MIN_SHARD_BYTES:
            yield _search_shard(shard, min_bytes)
            shard, buffered_bytes = [], 0
    if shard:
        yield _search_shard(shard, min_bytes)


def _search_shard(
    pieces: list[tuple[int, int, bytes]], min_bytes: int
) -> pa.RecordBatch:
    """Find runs of repeated windows by comparing adjacent entries in the suffix array of the pieces."""
    rows, starts, texts = zip(*pieces)
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    offsets = lengths_to_offsets(sizes)[:-1]
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets, sizes - min_bytes + 1)] = True

    order = suffix_array(data)
    order = order[is_window_start[order]]
    windows = sliding_window_view(data, min_bytes)
    is_repeated = np.zeros(len(data), bool)
    for start in range(0, len(order), BATCH_WINDOWS):
        positions = order[start : start + BATCH_WINDOWS + 1]
        window_bytes = windows[positions]
        matches_next = (window_bytes[1:] == window_bytes[:-1]).all(axis=1)
        is_repeated[positions[1:][matches_next]] = is_repeated[
            positions[:-1][matches_next]
        ] = True

    is_boundary = run_start_mask(is_repeated)
    is_boundary[offsets] = True
    start, window_counts = run_starts_and_lengths(is_boundary)
    start, window_counts = start[is_repeated[start]], window_counts[is_repeated[start]]
    piece_indices = np.searchsorted(offsets, start, "right") - 1
    return pa.record_batch(
        {
            "row": np.array(rows, np.int64)[piece_indices],
            "start": (
                np.array(starts)[piece_indices] + start - offsets[piece_indices]
            ).astype(np.int32),
            "size": (window_counts + min_bytes - 1).astype(np.int32),
        }
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent ranges into a sorted ``spans`` array."""
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    ranges = ranges.withColumn("end", F.col("start") + F.col("size"))
    ranges = ranges.withColumn(
        "opens",
        F.col("start") > F.coalesce(F.max("end").over(preceding_window), F.lit(-1)),
    )
    span_start = F.max(F.when(F.col("opens"), F.col("start"))).over(
        Window.partitionBy("row").orderBy("start")
    )
    spans = (
        ranges.withColumn("start", span_start)
        .groupBy("row", "start")
        .agg(F.max("end").alias("end"))
    )
    return spans.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _text_outside_spans() -> Column:
    """Return the bytes of ``text`` outside its ``spans``. The casts are needed for ``array_join`` and preserve the bytes."""
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.length("text")))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring("text", start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")
