"""Parse delimited text stored in a column, where Spark's file reader cannot be used.

Records end at LF or CRLF. A field that starts with a double quote may contain separators, line breaks
and doubled quotes. Backslashes, lone CRs and unterminated quotes are treated as literal characters.
All quantifiers are possessive, so matching takes linear time and constant stack space at any input length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_BYTE_ORDER_MARK = r"\x{FEFF}"


def _field_pattern(separator: str, closing: str = '"') -> str:
    return rf'(?:"{_QUOTED_TEXT}{closing})?+(?:[^{separator}\r\n]++|\r(?!\n))*+'


def _record_pattern(separator: str, closing: str = '"') -> str:
    return f"{_field_pattern(separator, closing)}(?:[{separator}]{_field_pattern(separator, closing)})*+"


def first_record(content: Column, separator: str) -> Column:
    """Return the first non-empty record, or '' if there is none. The remaining content is not matched."""
    return F.regexp_extract(
        content, rf"\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+({_record_pattern(separator)})", 1
    )


def split_records(content: Column, separator: str) -> Column:
    """Split content into records, dropping empty lines and any leading byte-order mark."""
    pattern = rf"(?:\A{_BYTE_ORDER_MARK})?+({_record_pattern(separator)})(?:\r?\n|\z)"
    return F.array_remove(F.regexp_extract_all(content, F.lit(pattern), 1), "")


def split_records_strict(content: Column, separator: str) -> Column:
    """Split content into records, keeping empty lines. An unterminated quote consumes the remaining content."""
    record_pattern = _record_pattern(separator, closing=r'(?:"|\z)')
    return F.regexp_extract_all(
        content, F.lit(rf"(?:\A{_BYTE_ORDER_MARK})?+({record_pattern})(?:\r?\n|\z)"), 1
    )


def has_valid_quoting(record: Column, separator: str) -> Column:
    """Check that every quoted field in a record ends with its closing quote."""
    field_pattern = f'(?:"{_QUOTED_TEXT}"|(?!")[^{separator}]*+)'
    return ~record.contains('"') | record.rlike(
        rf"\A{field_pattern}(?:[{separator}]{field_pattern})*+\z"
    )


def ends_inside_quotes(line: Column, separator: str) -> Column:
    """Check whether a record's first line ends inside a quoted field, indicating a multiline record."""
    closed_field_pattern = f'(?:"{_QUOTED_TEXT}"|(?!"))[^{separator}]*+'
    return line.contains('"') & line.rlike(
        rf'\A(?:{closed_field_pattern}[{separator}])*+"{_QUOTED_TEXT}\z'
    )


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into fields, preserving their quotes."""
    pattern = f"({_field_pattern(separator)})[{separator}]"
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(separator)), F.lit(pattern), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, f"\\{separator}")
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field, returning null if the result is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(~field.isin("", '""'), F.when(is_quoted, unquoted).otherwise(field))
