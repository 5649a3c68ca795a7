"""Find and group near duplicates with an exact Jaccard similarity self-join on word shingles.

Identical shingle sets are deduplicated. The rest get PartEnum signatures, and sets that share a rare signature
form a *bucket*; every similar pair shares at least one. Enumerating a bucket's pairs is quadratic in the size of a
near-duplicate group, so groups are found in two passes. The first compares each set with two central members
of its buckets, which connects nearly all near duplicates in linear time. The second compares bucket members that
are still in different components, in tiles of bounded size. Every match is verified against the actual words.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    run_start_mask,
    list_array,
    lengths_to_offsets,
    find_sorted_indices,
    lengths_to_row_indices,
)
from lotledger.llm.collisions import Shards
from lotledger.llm.part_enum import Signatures
from lotledger.llm.staging import run_staged, with_row_key
from lotledger.llm.tasks import Columns, map_chunks, as_utf8_text
from lotledger.llm.words import TokenizedTexts
from lotledger.operators.components import connected_components
from lotledger.operators.relational import lookup_join
from lotledger.storage.scratch import materialize

# A set's sketch has one parity bit per hash bin, set if the bin holds an odd number of shingles. The Hamming
# distance between two sketches is a lower bound on the size of the sets' symmetric difference.
SKETCH_WORDS = 32
# Maximum number of duplicate row keys to broadcast. Above this, fall back to a shuffle join.
MAX_BROADCAST_KEYS = 4_000_000


class SimilarityConfig(NamedTuple):
    """Settings for near-duplicate matching.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text's shingle set holds its distinct runs
    of ``shingle_words`` words. A shorter text is a single shingle; a null or blank text has none and never
    matches. Two sets match if their intersection is at least ``percent`` percent of their union. Buckets are
    compared in tiles of about ``tile_rows`` by ``tile_rows`` sets, which has no effect on the result.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_rows: int = 2_000


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of
    the group, null if it has none), ``component_size`` and ``kept``, which is true for exactly one row with
    that id. Identical rows are treated like any other duplicates, other columns are ignored, texts are never
    truncated, and empty input gives empty output.
    """
    return _compute_duplicate_groups(*with_row_key(docs), similarity).drop("row")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as ``kept``, with all their columns."""
    docs, key_col = with_row_key(docs)
    duplicate_keys = (
        _compute_duplicate_groups(docs, key_col, similarity)
        .filter(~F.col("kept"))
        .select(F.col("row").alias(key_col))
    )
    if duplicate_keys.count() <= MAX_BROADCAST_KEYS:
        duplicate_keys = F.broadcast(duplicate_keys)
    return docs.join(duplicate_keys, key_col, "left_anti").drop(key_col)


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs of distinct shingle sets: ``doc_id``, ``other_id`` and ``jaccard`` similarity.

    A set shared by several rows is reported under their smallest id. Edge cases are handled as in
    ``near_duplicate_groups``. Unlike that function's output, this one is quadratic in the size of a group.
    """
    docs, key_col = with_row_key(docs)

    def build_pairs() -> DataFrame:
        members, candidates = _find_candidates(docs, key_col, similarity)
        edges = _verify_pairs(
            _cross_component_pairs(
                candidates, candidates.withColumn("label", F.col("row")), similarity
            ),
            candidates,
            similarity,
        )
        doc_ids = members.groupBy("first").agg(F.min("doc_id").alias("doc_id"))
        edges = lookup_join(
            lookup_join(edges, doc_ids.toDF("a", "doc_id"), ["a"]),
            doc_ids.toDF("b", "other_id"),
            ["b"],
        )
        return edges.select("doc_id", "other_id", "jaccard")

    return run_staged(docs.sparkSession, "similar-pairs", build_pairs)


def _compute_duplicate_groups(
    docs: DataFrame, key_col: str, similarity: SimilarityConfig
) -> DataFrame:
    def with_component_labels(
        df: DataFrame, node_col: str, edges: DataFrame
    ) -> DataFrame:
        components = materialize(
            connected_components(edges.select("a", "b"), []), "components"
        )
        return lookup_join(
            df, components.toDF(node_col, "label"), [node_col]
        ).withColumn("label", F.coalesce("label", node_col))

    def build_groups() -> DataFrame:
        members, candidates = _find_candidates(docs, key_col, similarity)
        edges = _verify_pairs(_pairs_with_centres(candidates), candidates, similarity)
        remaining_pairs = _cross_component_pairs(
            candidates,
            with_component_labels(candidates.select("row", "keys"), "row", edges),
            similarity,
        )
        members = with_component_labels(
            members,
            "first",
            edges.unionByName(_verify_pairs(remaining_pairs, candidates, similarity)),
        )
        groups = members.groupBy("label").agg(
            F.min("doc_id").alias("component_id"),
            F.count("*").alias("component_size"),
            F.min_by("row", F.struct(F.isnull("doc_id"), "doc_id", "row")).alias(
                "keeper"
            ),
        )
        is_kept = (F.col("row") == F.col("keeper")).alias("kept")
        return lookup_join(members, groups, ["label"]).select(
            "row", "doc_id", "n_shingles", "component_id", "component_size", is_kept
        )

    return run_staged(docs.sparkSession, "near-duplicates", build_groups)


def _find_candidates(
    docs: DataFrame, key_col: str, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their set's representative row (``first``), and the representatives in any bucket."""
    if similarity.shingle_words < 1 or not 70 <= similarity.percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie between 70 and 100 percent"
        )
    texts = docs.select(
        F.col(key_col).alias("row"), "doc_id", as_utf8_text().alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {id_type}, n_shingles long, digest binary, spare long"
    profiles = materialize(
        map_chunks(texts, partial(_profile_shingle_sets, similarity), schema),
        "profiles",
    )
    non_empty = profiles.filter("n_shingles > 0")
    distinct_sets = non_empty.groupBy("digest").agg(
        F.min("row").alias("row"), F.min("spare").alias("spare")
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")
    members = lookup_join(
        profiles,
        distinct_sets.select("digest", F.col("row").alias("first")),
        ["digest"],
    )
    members = members.select(
        "row", "doc_id", "n_shingles", F.coalesce("first", "row").alias("first")
    )

    # Computing signatures for duplicates and dropping them later is cheaper than shuffling the texts to exclude them.
    shards = Shards.for_entries(
        docs.sparkSession, profiles.agg(F.sum("n_shingles")).first()[0] or 0
    )
    texts = texts.drop("doc_id")
    collisions = shards.shared_entries(
        texts, partial(_signature_entries, similarity), {"row": "long"}
    )
    collisions = collisions.groupBy("row").agg(F.collect_list("key").alias("keys"))
    prefiltered = collisions.join(distinct_sets, "row").filter(
        F.size("keys") > F.col("spare")
    )
    postings = _explode_postings(
        materialize(prefiltered.select("row", "keys"), "suspects")
    )

    frequencies = postings.groupBy("key").count().filter("count > 1")
    row_key_counts = lookup_join(postings, frequencies, ["key"], "inner").groupBy("row")
    row_key_counts = row_key_counts.agg(
        F.collect_list(F.struct("key", "count")).alias("shared")
    ).join(texts, "row")
    schema = "row long, text string, size long, centrality double, keys array<long>, sketch array<long>"
    candidates = map_chunks(
        row_key_counts, partial(_choose_buckets, similarity, shards), schema
    )
    return members, materialize(candidates.filter(F.size("keys") > 0), "candidates")


def _explode_postings(df: DataFrame) -> DataFrame:
    return df.withColumn("key", F.explode("keys")).drop("keys")


def _shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text."""
    shingles, counts = TokenizedTexts.split(pc.ascii_lower(texts)).shingles(
        similarity.shingle_words
    )
    for text_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    row_indices = lengths_to_row_indices(counts)
    distinct_mask = run_start_mask(row_indices, shingles)
    return shingles[distinct_mask], np.bincount(
        row_indices[distinct_mask], minlength=len(texts)
    )


def _profile_shingle_sets(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Columns:
    shingles, sizes = _shingle_sets(batch["text"], similarity)
    digests = [
        xxhash.xxh3_128_digest(text_shingles.tobytes())
        for text_shingles in np.split(shingles, lengths_to_offsets(sizes)[1:-1])
    ]
    spare_counts = Signatures.of(shingles, sizes, similarity.percent).spare(len(sizes))
    return batch["row"], batch["doc_id"], sizes, digests, spare_counts


def _signature_entries(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    signatures = Signatures.of(
        *_shingle_sets(batch["text"], similarity), similarity.percent
    )
    return (
        signatures.value,
        batch["row"].to_numpy()[signatures.owner][signatures.listing],
    )


def _choose_buckets(
    similarity: SimilarityConfig, shards: Shards, batch: pa.RecordBatch
) -> Columns:
    """Compute each set's buckets, sketch and centrality (mean log signature frequency; higher is more typical)."""
    shingles, sizes = _shingle_sets(batch["text"], similarity)
    signatures = Signatures.of(shingles, sizes, similarity.percent)
    keys = shards.keys(signatures.value)
    row_indices = signatures.owner[signatures.listing]
    key_counts = batch["shared"].flatten()
    unique_keys, first_indices = np.unique(
        key_counts.field("key").to_numpy(), return_index=True
    )
    frequency = np.append(key_counts.field("count").to_numpy()[first_indices], 1)[
        find_sorted_indices(unique_keys, keys)
    ]

    selected = np.flatnonzero(signatures.rarest(frequency, keys) & (frequency > 1))
    selected = selected[np.argsort(row_indices[selected], kind="stable")]
    buckets = list_array(
        lengths_to_offsets(np.bincount(row_indices[selected], minlength=len(sizes))),
        keys[selected],
    )
    centrality = np.bincount(row_indices, np.log(frequency)) / np.bincount(row_indices)

    n_bits = 64 * SKETCH_WORDS
    bit_indices = lengths_to_row_indices(sizes) * n_bits + (
        shingles % np.uint64(n_bits)
    ).astype(np.int64)
    sketches = np.zeros(len(sizes) * SKETCH_WORDS, np.int64)
    np.bitwise_xor.at(sketches, bit_indices >> 6, 1 << (bit_indices & 63))
    sketches = list_array(np.arange(len(sizes) + 1) * SKETCH_WORDS, sketches)
    return batch["row"], batch["text"], sizes, centrality, buckets, sketches


def _pairs_with_centres(candidates: DataFrame) -> DataFrame:
    """Pair each set with two of its bucket centres: the one with the highest centrality and the most frequent one."""
    postings = _explode_postings(candidates.select("row", "centrality", "keys"))
    centres = postings.groupBy("key").agg(
        F.max(F.struct("centrality", "row")).alias("centre")
    )
    row_centres = lookup_join(postings, centres, ["key"], "inner").filter(
        F.col("row") != F.col("centre.row")
    )
    top_centres = F.array(
        F.max("centre")["row"], F.mode("centre.row", deterministic=True)
    )
    pairs = row_centres.groupBy("row").agg(top_centres.alias("partners"))
    return pairs.select(
        F.col("row").alias("a"), F.explode(F.array_distinct("partners")).alias("b")
    )


def _cross_component_pairs(
    candidates: DataFrame, labelled: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that share a bucket but not a ``label``, pruned by the size and sketch bounds."""
    postings = _explode_postings(
        materialize(labelled.select("row", "label", "keys"), "labelled")
    )
    buckets = postings.groupBy("key", "label").count().groupBy("key")
    buckets = buckets.agg(
        F.sum("count").alias("members"), F.max(F.struct("count", "label")).alias("main")
    )
    buckets = buckets.withColumn(
        "outsiders", F.col("members") - F.col("main.count")
    ).filter("outsiders > 0")
    postings = lookup_join(postings, buckets, ["key"], "inner").withColumn(
        "outside", F.col("label") != F.col("main.label")
    )
    unresolved_buckets = postings.groupBy("row", "label").agg(
        F.collect_list(F.struct("key", "members", "outsiders", "outside")).alias(
            "buckets"
        )
    )
    unresolved_buckets = materialize(
        unresolved_buckets.join(candidates.select("row", "size", "sketch"), "row"),
        "open-buckets",
    )
    postings = unresolved_buckets.select(
        "row", "label", "size", "sketch", F.inline("buckets")
    )

    # Each pair has a set outside the bucket's largest component, so a tile joins a slice of those to a slice of all members.
    def assign_tiles(df: DataFrame, count_col: str, other_count_col: str) -> DataFrame:
        n_slices = {
            side: F.ceil(F.col(side) / similarity.tile_rows)
            for side in (count_col, other_count_col)
        }
        df = df.withColumn(
            f"{count_col}_slice", F.pmod(F.xxhash64("row"), n_slices[count_col])
        )
        return df.withColumn(
            f"{other_count_col}_slice",
            F.explode(F.sequence(F.lit(0), n_slices[other_count_col] - 1)),
        )

    left = assign_tiles(postings.filter("outside"), "outsiders", "members").alias("l")
    right = assign_tiles(postings, "members", "outsiders").alias("r")
    is_cross_component = (F.col("l.label") != F.col("r.label")) & (
        ~F.col("r.outside") | (F.col("l.row") < F.col("r.row"))
    )
    pairs = left.join(right, ["key", "outsiders_slice", "members_slice"]).filter(
        is_cross_component & _passes_similarity_bounds(similarity.percent)
    )
    return pairs.select(
        F.least("l.row", "r.row").alias("a"), F.greatest("l.row", "r.row").alias("b")
    ).distinct()


def _passes_similarity_bounds(percent: int) -> Column:
    sizes = F.col("l.size"), F.col("r.size")
    hamming_distance = sum(
        F.bit_count(F.col("l.sketch")[word].bitwiseXOR(F.col("r.sketch")[word]))
        for word in range(SKETCH_WORDS)
    )
    passes_size_filter = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    return passes_size_filter & (
        (100 + percent) * hamming_distance <= (100 - percent) * sum(sizes)
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs ``a, b`` that meet the threshold, with their exact ``jaccard`` similarity."""

    def to_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(len(words), similarity.shingle_words))
                )
            )
        )

    def compute_overlap(batch: pa.RecordBatch) -> Columns:
        intersection_sizes, union_sizes = [], []
        for left, right in zip(
            *(map(to_shingles, batch[name].to_pylist()) for name in ("text", "other"))
        ):
            intersection_sizes.append(len(left & right))
            union_sizes.append(len(left) + len(right) - intersection_sizes[-1])
        return batch["a"], batch["b"], intersection_sizes, union_sizes

    texts = candidates.select("row", F.col("text").cast("binary"))
    pairs = lookup_join(
        lookup_join(pairs, texts.toDF("a", "text"), ["a"]),
        texts.toDF("b", "other"),
        ["b"],
    )
    overlaps = map_chunks(
        pairs, compute_overlap, "a long, b long, common long, total long"
    )
    edges = overlaps.filter(
        100 * F.col("common") >= similarity.percent * F.col("total")
    )
    return materialize(
        edges.select("a", "b", (F.col("common") / F.col("total")).alias("jaccard")),
        "links",
    )
