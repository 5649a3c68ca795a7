"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Texts that are null, empty, blank, very short, non-ASCII, or separated by unusual whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "x",
    "É ß İ \U0001f600 नी",
    "a\x0bb\x0cc\rd e\x1cf g\x00h",
    "12345 !!!",
]


def make_documents(
    spark: SparkSession, texts: list[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).coalesce(
        num_partitions
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the columns in ``doc_id`` order, as values for a single column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def generate_prose(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate ``num_words`` random words, grouped into ten-word sentences."""
    tokens = words(rng, num_words, alphabet)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``tokens`` with up to ``num_edits`` random substitutions, deletions or insertions."""
    tokens = tokens[:]
    for _ in range(num_edits):
        index = rng.randrange(len(tokens) + 1)
        tokens[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return tokens
