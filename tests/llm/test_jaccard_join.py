import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from lotledger.llm.part_enum import Signatures
from lotledger.llm.queries import near_duplicates
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    apply_random_edits,
    words,
)
from tests.support import assert_same_rows, read_rows


def shingles(text: str | None) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    )


def links(sets: list[frozenset]) -> list[tuple[int, int]]:
    pairs = combinations(
        [doc_id for doc_id, shingle_set in enumerate(sets) if shingle_set], 2
    )
    return [
        (a, b)
        for a, b in pairs
        if 9 * len(sets[a] & sets[b]) >= 4 * (len(sets[a]) + len(sets[b]))
    ]


def brute_force_clusters(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = [shingles(text) for text in texts]
    labels = list(range(len(sets)))
    for a, b in links(sets):
        low, high = sorted((labels[a], labels[b]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return [(len(shingle_set), label) for shingle_set, label in zip(sets, labels)]


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate near-duplicates around the threshold and size-band boundaries, edit chains, and texts sharing a passage."""
    rng, texts = random.Random(3), []
    for size in (6, 9, 14, 40, 120, 135, 150, 262, 300, 1_030):
        original = words(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + size // 25))
            for _ in range(14)
        ]
        texts += [
            original[: size - n_dropped]
            for n_dropped in (1, size // 6, size // 5, size // 4)
        ]
    chain = words(rng, 100)
    passage = words(rng, 90)
    hot_text = words(rng, 150)
    long_text = words(rng, 60_000)
    for _ in range(30):
        texts.append(chain := apply_random_edits(rng, chain, 2))
    texts += [passage + words(rng, rng.randrange(5, 40)) for _ in range(40)]
    texts += [
        apply_random_edits(rng, hot_text, rng.randrange(8)) for _ in range(150)
    ] + [long_text, long_text[:-9_000], long_text[:-24_000]]
    texts = (
        [" ".join(text) for text in texts]
        + EDGE_CASE_TEXTS * 2
        + ["One  two", "one\ntwo", "É", "é"]
    )
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("percent", [70, 80, 95, 100])
@pytest.mark.parametrize(
    "domain", [2**64, 2**57], ids=["spread features", "features in few parts"]
)
def test_sets_at_the_threshold_share_one_of_their_rarest_signatures(percent, domain):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 330), *rng.integers(330, 6_000, 60)]:
        features = rng.integers(1, domain, union_size, np.uint64)
        diff_size = union_size * (100 - percent) // 100
        offset = rng.choice([0, diff_size // 2, rng.integers(diff_size + 1)])
        left = features[offset:]
        right = features[: union_size - diff_size + offset]
        signatures = Signatures.of(
            np.concatenate([left, right]), np.array([len(left), len(right)]), percent
        )
        _, inverse, counts = np.unique(
            signatures.value, return_inverse=True, return_counts=True
        )
        is_rarest = signatures.rarest(counts[inverse], signatures.value)
        set_ids = signatures.owner[signatures.listing]
        assert set(signatures.value[is_rarest & (set_ids == 0)]) & set(
            signatures.value[is_rarest & (set_ids == 1)]
        )


@pytest.mark.parametrize("tile_rows", [2_000, 9])
def test_groups_match_brute_force(spark, tile_rows):
    texts = generate_near_duplicate_texts()
    groups_df = near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(tile_rows=tile_rows)
    )
    assert collect_by_doc_id(
        groups_df, "n_shingles", "component_id"
    ) == brute_force_clusters(texts)
    assert groups_df.filter(
        F.col("kept") != (F.col("doc_id") == F.col("component_id"))
    ).isEmpty()


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = generate_near_duplicate_texts()
    sets = [shingles(text) for text in texts]
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in links(sets)
        if (sets.index(sets[a]), sets.index(sets[b])) == (a, b)
    ]
    assert any(jaccard == 0.8 for _, _, jaccard in expected)
    assert_same_rows(
        similar_pairs(make_documents(spark, texts), SimilarityConfig(tile_rows=20)),
        expected,
    )


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (None, "a b"),
        (2, "c d"),
        (None, "e f"),
        (None, None),
        (3, None),
    ]
    extra_columns = ("row", "kept", "first", "label", "component_id")
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit("x") for name in extra_columns}
    )
    expected = [(2, "a b"), (2, "c d"), (None, "e f"), (None, None), (3, None)]
    assert_same_rows(
        drop_near_duplicates(docs),
        [(*row, *"x" * len(extra_columns)) for row in expected],
    )


def test_handles_empty_table(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert collect_by_doc_id(
        near_duplicates(spark, sample_dir), "n_shingles", "component_id"
    ) == brute_force_clusters(texts)
