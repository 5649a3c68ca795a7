"""Build comparison keys from manually entered text and parse inbox paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Trim and uppercase text. Misspellings are not corrected."""
    return F.upper(F.trim(text))


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def normalize_state(state: Column | str) -> Column:
    """Normalize a state name, returning null if it is blank."""
    return empty_to_null(normalize_text(state))


def is_padded(text: Column) -> Column:
    return text.startswith(" ") | text.endswith(" ")


def composite_key(*col_names: str) -> Column:
    """Build a spreadsheet-style join key by concatenating values with no separator, using 'nan' for null.

    Keys of different rows can collide, so billing joins on the individual columns instead.
    """
    return F.concat(
        *[F.coalesce(F.col(name).cast("string"), F.lit("nan")) for name in col_names]
    )


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the part of the path before the last slash, or '' if there is no slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def normalize_uri(uri: Column) -> Column:
    """Percent-decode a URI and strip the empty host, which Spark includes inconsistently."""
    return F.url_decode(
        F.replace(
            F.regexp_replace(uri, r"\A([^/]*)///", "$1/"), F.lit("+"), F.lit("%2B")
        )
    )
