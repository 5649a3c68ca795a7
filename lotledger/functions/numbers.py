"""Strict numeric parsing for report text, and guards against NaN, infinity and overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough to sum 64-bit quantities exactly.
WIDE_INTEGER = "decimal(38,0)"
MAX_LONG = 2**63 - 1

# Spark's casts also accept '12d', 'NaN' and hexadecimal, so validate against these patterns before casting.
_AMOUNT_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
_DECIMAL_PATTERN = r"\A-?+[0-9]++(?:\.[0-9]++)?+\z"
_INTEGER_PATTERN = r"\A(-?+[0-9]++)(?:\.0++)?+\z"


def nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(value: Column) -> Column:
    """Return false for NaN and both infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def parse_amount(text: Column) -> Column:
    """Parse a finite decimal number with optional whitespace, sign and exponent. Return null if invalid."""
    return F.when(text.rlike(_AMOUNT_PATTERN), finite_or_null(text.try_cast("double")))


def parse_amount_or_zero(text: Column) -> Column:
    """Parse a billing amount, defaulting to 0 for null, blank or invalid text."""
    return F.coalesce(parse_amount(text), F.lit(0.0))


def to_decimal_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and fraction as a double. Return null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def to_whole_number(text: Column) -> Column:
    """Parse text such as '7', '-7' or '7.0' as a 64-bit integer. Return null if invalid."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def sum_where(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def wide_sum(col_name: str) -> Column:
    """Sum an integer column exactly, even if the total exceeds 64 bits."""
    return F.sum(F.col(col_name).cast(WIDE_INTEGER))
