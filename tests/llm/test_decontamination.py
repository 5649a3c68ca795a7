import random
import re

import numpy as np
import pytest

from lotledger.llm.decontamination import MatchConfig, find_leaks
from lotledger.llm.queries import benchmark_leaks
from lotledger.llm.simhash import (
    HammingIndex,
    cumulative_bit_counts,
    window_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    apply_random_edits,
    generate_prose,
    words,
)
from tests.support import read_rows


def collect_leaks(spark, texts, items, **options) -> list[list]:
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    return collect_by_doc_id(
        find_leaks(make_documents(spark, texts), benchmark_df, MatchConfig(**options)),
        "leaks",
    )


@pytest.mark.parametrize("size", [1, 4, 33, 255, 700])
def test_window_fingerprints_match_bitwise_majority_vote(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, 1_500, np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        2 * bits[start : start + size].sum(axis=0) > size
        for start in range(len(hashes) - size + 1)
    ]
    assert (
        window_fingerprints(cumulative_bit_counts(hashes, size), size)
        == np.packbits(majority_bits).view(np.uint64)
    ).all()


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    queries = [
        fp ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 2)))
        for fp in fingerprints * 30
    ]
    matches = HammingIndex(np.array(fingerprints, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    expected = {
        (i, j)
        for i, a in enumerate(queries)
        for j, b in enumerate(fingerprints)
        if (a ^ b).bit_count() <= radius
    }
    assert set(zip(*matches)) == expected


@pytest.mark.parametrize(
    "index_bytes", [64 << 20, 1 << 20], ids=["one index", "several parts"]
)
def test_finds_verbatim_items_regardless_of_position_case_and_punctuation(
    spark, index_bytes
):
    rng = random.Random(1)
    items = [
        ["quixotic"],
        *(words(rng, size) for size in (2, 3, 5, 6, 13, 20, 47, 90, 400)),
    ]
    texts = [" ".join(item) for item in items]
    texts += [
        f"{generate_prose(rng, 30)}\n{', '.join(item).upper()}! {generate_prose(rng, 5)}"
        for item in items
    ]
    texts += [
        f"{generate_prose(rng, 250_000)} {texts[7]} {texts[6]} {texts[7]}",
        " ".join(items[8][:50]),
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        [(item_id, 1.0, start, len(item))]
        for start in (0, 30)
        for item_id, item in enumerate(items)
    ]
    expected += [
        [(6, 1.0, 250_047, 20), (7, 1.0, 250_000, 47)],
        [],
        *([] for _ in EDGE_CASE_TEXTS),
    ]
    assert (
        collect_leaks(
            spark, texts, list(enumerate(texts[: len(items)])), index_bytes=index_bytes
        )
        == expected
    )


def test_finds_edited_items_with_high_recall_and_no_false_positives(spark):
    def compute_max_overlap(item: list[str], text: list[str]) -> float:
        item_ngrams = {tuple(item[i : i + 5]) for i in range(len(item) - 4)}
        text_ngrams = [tuple(text[i : i + 5]) for i in range(len(text) - 4)]
        return max(
            len(item_ngrams.intersection(text_ngrams[i : i + len(item_ngrams)]))
            for i in range(len(text_ngrams))
        ) / len(item_ngrams)

    rng = random.Random(2)
    items = [words(rng, rng.randint(15, 80)) for _ in range(100)]
    texts = [
        words(rng, rng.choice([0, 20]))
        + apply_random_edits(rng, item, 2)
        + words(rng, 10)
        for item in items * 6
    ]
    leaks_by_doc = collect_leaks(
        spark,
        [" ".join(text) for text in texts],
        [(n, " ".join(item)) for n, item in enumerate(items)],
    )
    expected = {
        doc_id
        for doc_id, text in enumerate(texts)
        if compute_max_overlap(items[doc_id % 100], text) >= 0.8
    }
    flagged = {doc_id for doc_id, leaks in enumerate(leaks_by_doc) if leaks}
    assert flagged <= expected and len(flagged) >= 0.97 * len(expected) > 250


def test_shared_template_is_not_flagged_as_leak(spark):
    rng = random.Random(3)
    template = generate_prose(rng, 60)
    items = [(item_id, f"{template} {generate_prose(rng, 8)}") for item_id in range(20)]
    leaks_by_doc = collect_leaks(
        spark, [f"{template} {generate_prose(rng, 8)}", items[4][1]], items
    )
    assert [[leak.item_id for leak in leaks] for leaks in leaks_by_doc] == [[], [4]]


def test_handles_duplicate_items_nulls_and_empty_benchmark(spark):
    items = [(1, "a b c"), (1, "A, b, c"), (None, "d e"), (2, None), (3, "?!")]
    assert collect_leaks(spark, ["a b c d e", "?!"], items) == [
        [(None, 1.0, 3, 2), (1, 1.0, 0, 3)],
        [],
    ]
    assert collect_leaks(spark, ["a b c"], []) == [[]]


def test_query_on_sample_data(spark, sample_dir):
    def normalise_text(row: dict) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", row["text"].lower()), ""])

    items = [normalise_text(row) for row in read_rows(sample_dir, "benchmark")]
    texts = [
        normalise_text(row)
        for row in sorted(
            read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    expected = [any(item in text for item in items) for text in texts]
    assert (
        any(expected)
        and collect_by_doc_id(benchmark_leaks(spark, sample_dir), "contaminated")
        == expected
    )
