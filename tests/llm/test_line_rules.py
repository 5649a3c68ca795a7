import random
import re
from collections import Counter

from lotledger.llm.line_rules import clean_lines
from lotledger.llm.queries import line_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_prose,
)
from tests.support import read_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def brute_force_counts(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "A ", "é\n", "\n", "\r\n", "#<>", " ", "\U0001f600\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 200_000),
        "one line.\n" * 50_000,
        f"a b c d e {generate_prose(rng, 40)} a b c d e",
    ]
    assert collect_by_doc_id(
        clean_lines(make_documents(spark, texts)), *COUNT_COLUMNS
    ) == [brute_force_counts(text) for text in texts]


def test_drops_failing_lines_and_rejects_documents_over_removal_threshold(spark):
    valid_line = generate_prose(random.Random(2), 60)
    invalid_lines = [
        "Home | News | Contact",
        "Next page »",
        "© 2024 Example. All rights reserved.",
        "BUY!! NOW!!",
        "no end",
    ]
    texts = [
        "\n".join([*invalid_lines[:3], valid_line, "", *invalid_lines[3:]]),
        f"{valid_line}\n{'x' * len(valid_line)}",
        f"{valid_line}\n{'x' * len(valid_line)}x",
    ]
    failure_columns = (
        f"n_{rule}_lines" for rule in ("navigation", "boilerplate", "punctuation")
    )
    assert collect_by_doc_id(
        clean_lines(make_documents(spark, [*texts, "Too short.", None])),
        "clean_text",
        *failure_columns,
        "kept",
    ) == [
        (f"{valid_line}\n", 2, 1, 2, True),
        (valid_line, 0, 0, 1, True),
        (valid_line, 0, 0, 1, False),
        ("Too short.", 0, 0, 0, False),
        ("", 0, 0, 0, False),
    ]


def test_query_on_sample_data(spark, sample_dir):
    docs = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    actual = collect_by_doc_id(line_quality(spark, sample_dir), *COUNT_COLUMNS, "kept")
    assert [row[:-1] for row in actual] == [
        brute_force_counts(row["text"]) for row in docs
    ]
    kept_by_doc_id = {
        doc["doc_id"]: row[-1] for doc, row in zip(docs, actual) if not row[-2]
    }
    labels = read_rows(sample_dir, "labels")
    label_matches = [
        kept_by_doc_id[row["doc_id"]] == row["quality"]
        for row in labels
        if row["doc_id"] in kept_by_doc_id
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
