import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotledger.llm.collisions import Shards, _hot_key_surplus
from lotledger.llm.queries import repeated_passages
from lotledger.llm.repeats import remove_repeats
from lotledger.llm.suffix_array import suffix_array
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_prose,
)
from tests.support import assert_same_rows, read_rows


def brute_force_remove_repeats(
    texts: list[str | None], window_size: int
) -> list[tuple]:
    """Return each text's byte length, removed spans and remaining bytes by counting every window."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + window_size]
        for text in encoded_texts
        for start in range(len(text) - window_size + 1)
    )
    results = []
    for text in encoded_texts:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                removed_mask[start : start + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        results.append(
            (
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.binary(max_size=80)
    | st.lists(st.sampled_from([b"a", b"b", b"ab", b"\0"]), max_size=60).map(b"".join)
)
def test_suffix_array_matches_naive_sort(data):
    assert suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


@pytest.mark.parametrize(
    "data", [b"a" * 200_000 + b"b", b"b" + b"a" * 200_000, b"ab" * 100_000], ids=len
)
def test_suffix_array_of_long_runs_takes_linear_time(data):
    order = suffix_array(np.frombuffer(data, np.uint8))
    assert all(
        data[order[rank] :] < data[order[rank + 1] :]
        for rank in range(0, len(data) - 1, 499)
    )


@pytest.mark.parametrize("size", [1, 12])
def test_matches_brute_force_on_random_texts(spark, size):
    rng = random.Random(size)
    texts = [
        "".join(rng.choices("abé", k=rng.randrange(90))) for _ in range(60)
    ] + EDGE_CASE_TEXTS
    result = remove_repeats(make_documents(spark, texts), size, shard_bytes=60)
    assert collect_by_doc_id(
        result, "n_bytes", "spans", "kept"
    ) == brute_force_remove_repeats(texts, size)


@pytest.mark.parametrize(
    "shard_bytes", [1 << 18, 1_000], ids=["whole anchors", "crowded anchors"]
)
def test_matches_brute_force_on_shared_passages_duplicates_and_runs(spark, shard_bytes):
    rng = random.Random(1)
    passage = generate_prose(rng, 70)
    long_text = generate_prose(rng, 60_000)
    boundary_text = generate_prose(rng, 200)
    texts = [
        generate_prose(rng, rng.randrange(50))
        + passage
        + generate_prose(rng, rng.randrange(50))
        for _ in range(60)
    ]
    texts += [generate_prose(rng, 80)] * 40 + [
        long_text + long_text[500:750],
        "z" * 201,
        "y" * 200,
        "abc" * 9_000,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"1{boundary_text[:199]}1",
        f"2{boundary_text[:199]}2",
        f"3{boundary_text[300:500]}3",
        f"4{boundary_text[300:500]}4",
    ]
    texts += [boundary_text[600:750], boundary_text[750:900], boundary_text[600:900]]
    result = remove_repeats(make_documents(spark, texts), shard_bytes=shard_bytes)
    assert collect_by_doc_id(
        result, "n_bytes", "spans", "kept"
    ) == brute_force_remove_repeats(texts, 200)


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [(1, "abcdef"), (1, "abcdef"), (1, "other"), (None, "-abcd-"), (None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("row", "spans", "kept")}
    )
    expected = [(1, b""), (1, b""), (1, b"other"), (None, b"--"), (None, b"")]
    assert_same_rows(remove_repeats(docs, 4).select("doc_id", "kept"), expected)


def test_handles_empty_table(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_finds_all_shared_fingerprints_when_hot_key_is_split_across_shards(spark):
    keys = [0] * 300 + [1, 1, 2, 2, 2, 3, 3, 3, 3, *range(4, 200), 0, 4]
    assert (~_hot_key_surplus(np.array(keys)))[np.array(keys) == 0].sum() == 2
    df = spark.createDataFrame(
        [(key, row_id, "") for row_id, key in enumerate(keys)],
        "key long, row long, text string",
    )

    def extract_entries(batch):
        return (
            batch["key"].to_numpy().astype(np.uint64) * np.uint64(2**32 + 1),
            batch["row"].to_numpy(),
        )

    shared_df = Shards(7).shared_entries(
        df.coalesce(3), extract_entries, {"row": "long"}
    )
    assert_same_rows(
        shared_df.select("row"),
        [(row_id,) for row_id, key in enumerate(keys) if keys.count(key) > 1],
    )


def test_query_on_sample_data(spark, small_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    expected = [
        (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for n_bytes, spans, kept_bytes in brute_force_remove_repeats(texts, 200)
    ]
    assert (
        collect_by_doc_id(
            repeated_passages(spark, small_dir),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
