import hashlib
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lotledger.llm import bpe
from lotledger.llm.queries import token_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_prose,
)
from tests.support import read_rows


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def encode_with_reference(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_encode_matches_reference_on_random_texts(vocabulary, library):
    rng = random.Random(1)
    parts = [
        *"aaae  \n\r\t.=-01'é漢\x00\x1c\x85\xa0 ́\U0001f600²",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "<|",
    ]
    texts = [
        "".join(part * rng.choice([1, 1, 2, 7]) for part in rng.choices(parts, k=12))
        for _ in range(3_000)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )
    for text in ["", "a", "<|endoftext|>"]:
        assert vocabulary.encode(pa.array([text])).to_pylist() == encode_with_reference(
            library, [text]
        )


def test_pretokenization_matches_reference_across_code_points(vocabulary, library):
    # A contraction is a separate pre-token after a letter or a number, but not after any other character.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0x40000, 0x110000, 97),
    ]
    fragments = [f"{chr(code_point)}'s " for code_point in code_points]
    texts = [
        "".join(fragments[start : start + 200]) + "<|endoftext|>"
        for start in range(0, len(fragments), 200)
    ]
    actual = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, a, b in zip(texts, actual, encode_with_reference(library, texts))
        if a != b
    ] == []


def test_round_trip_preserves_edge_case_and_long_texts(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        " " * 50_000,
        generate_prose(random.Random(2), 100_000),
    ]
    result = bpe.decode(
        bpe.encode(make_documents(spark, texts), vocabulary), vocabulary
    )
    assert collect_by_doc_id(result, "token_ids", "decoded") == list(
        zip(encode_with_reference(library, texts), [t or "" for t in texts])
    )


def test_decode_matches_reference_on_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(3)
    id_sequences = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(6)] for _ in range(300)
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    df = spark.createDataFrame(
        enumerate([*id_sequences, None, [None, -1, 64]]),
        "doc_id long, token_ids array<int>",
    )
    assert collect_by_doc_id(bpe.decode(df, vocabulary), "decoded") == [
        *expected,
        "",
        "a",
    ]


def test_load_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_query_on_sample_data(spark, sample_dir, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = [
        row["text"]
        for row in sorted(
            read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    expected = [
        (
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids, skip_special_tokens=False)),
        )
        for ids in encode_with_reference(library, texts)
    ]
    assert (
        collect_by_doc_id(
            token_round_trip(spark, sample_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
