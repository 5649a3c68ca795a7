"""Detect and redact credentials: strings matching known patterns, and literals assigned to sensitive names."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.assignments import ASSIGNMENT_SITE_HINTS, parse_assignments
from lotledger.llm.tasks import (
    Columns,
    with_computed_columns,
    as_utf8_text,
    temp_column_name,
)

# Pattern-based detectors: (regex, capture group, minimum length of that group).
BASE_KINDS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = (*BASE_KINDS, "literal")
# How strongly a name suggests a secret. Names are matched as lower-case words joined by single spaces.
SENSITIVE_NAMES = (
    (
        r"pass ?(?:word|wd|phrase)|secret|credential|(?:api|access|private|signing|encryption|auth|master) ?key",
        1.0,
    ),
    (r"token\b|\b(?:pwd|pass|bearer|authorization)\b", 0.9),
    (r"\b(?:key|auth|salt|session|cookie)\b", 0.55),
)
# False-positive filters: names that hold metadata about a secret, and placeholder values.
METADATA_NAME_PATTERN = (
    r"^(?:max|min|num|is|has)\b|\bpublic\b"
    r"|\b(?:file|path|dir|url|uri|name|type|length|size|count|field|label|hint|prompt|policy|header|env|ttl|expiry)$"
)
PLACEHOLDER = r"(?i)none|null|true|false|undefined|required|change_?me|(?:your|example|dummy)[\W_].*|[<\[{].*[>\]}]"
MIN_LITERAL_LENGTH = 6
SPANS_TYPE = (
    "array<struct<kind: string, start: int, end: int, name: string, score: double>>"
)


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add ``secrets``: the spans of detected secrets in each text, as code point offsets with an exclusive end.

    The kinds ``assign``, ``access`` and ``hex`` are the leftmost non-overlapping matches of ``BASE_KINDS``, and
    score 1. A ``literal`` is a value assigned to a sensitive ``name``, directly or through other constants;
    its ``score`` combines the name's sensitivity with the value's entropy, and must be at least ``min_score``.
    Spans of different kinds may overlap. They are sorted by start, then by kind in the order above.

    Texts are not truncated, and null or empty texts have no spans. Duplicate rows get identical results, and
    empty input gives empty output. An existing ``secrets`` column is replaced; other columns are preserved.
    """
    return with_computed_columns(
        docs, as_utf8_text(), partial(_scan_secrets, min_score), f"secrets {SPANS_TYPE}"
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[REDACTED]", min_score: float = 0.5
) -> DataFrame:
    """Replace the ``find_secrets`` spans in ``text`` with ``marker``, merging overlapping or adjacent spans."""

    def redact_chunk(texts: pa.Array) -> Columns:
        (row_spans,) = _scan_secrets(min_score, texts)
        return [
            [
                _redact_spans(text.as_py(), spans, marker) if spans else None
                for text, spans in zip(texts, row_spans)
            ]
        ]

    redacted_col = temp_column_name()
    scanned_df = with_computed_columns(
        docs, as_utf8_text(), redact_chunk, f"{redacted_col} string"
    )
    return scanned_df.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def _redact_spans(text: str, spans: list[tuple], marker: str) -> str:
    parts, cursor = [], 0
    for _, start, end, _, _ in spans:
        if start > cursor or not parts:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _scan_secrets(min_score: float, texts: pa.Array) -> Columns:
    """Return the sorted secret spans per text. Arrow prefilters each pattern, so Python only scans matching texts."""
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, group, min_length) in BASE_KINDS.items():
        for row, text in _iter_matching_texts(texts, pattern):
            matches = (
                match
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[group]) >= min_length
            )
            spans[row] += [(kind, *match.span(), None, 1.0) for match in matches]
    for row, text in _iter_matching_texts(texts, "|".join(ASSIGNMENT_SITE_HINTS)):
        spans[row] += [span for span in _score_literals(text) if span[-1] >= min_score]
    return [
        [
            sorted(row_spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))
            for row_spans in spans
        ]
    ]


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def _score_literals(text: str) -> Iterator[tuple[str, int, int, str, float]]:
    """Yield spans of literals assigned to sensitive names, each scored with the most sensitive name it flows to."""
    assignments = parse_assignments(text)
    targets = [
        (_name_sensitivity(assignment.name), assignment.name)
        for assignment in assignments
    ]
    # References point to earlier assignments, so one reverse pass propagates a name through any chain of constants.
    for index in reversed(range(len(assignments))):
        for source in assignments[index].sources:
            targets[source] = max(targets[source], targets[index])
        sensitivity, name = targets[index]
        for start, end, quoted in assignments[index].literals if sensitivity else ():
            yield "literal", start, end, name, round(
                sensitivity * _secret_value_score(text[start:end], quoted), 4
            )


def _name_sensitivity(name: str) -> float:
    words = " ".join(re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)).lower()
    if re.search(METADATA_NAME_PATTERN, words):
        return 0.0
    return next(
        (weight for pattern, weight in SENSITIVE_NAMES if re.search(pattern, words)),
        0.0,
    )


def _secret_value_score(value: str, quoted: bool) -> float:
    """Score a value from 0 (placeholder) to 1 (128 bits of entropy). Unquoted words count as prose and score 0."""
    is_prose = (
        not quoted
        and re.fullmatch(r"(?:[^\W\d]|[.!?-])+", value)
        and value[1:] == value[1:].lower()
    )
    if (
        len(value) < MIN_LITERAL_LENGTH
        or len(set(value)) < 3
        or is_prose
        or re.fullmatch(PLACEHOLDER, value)
    ):
        return 0.0
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    return (0.6 + 0.4 * min(entropy_bits / 128, 1)) * (0.7 if " " in value else 1)
