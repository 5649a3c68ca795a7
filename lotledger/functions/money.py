"""Monetary arithmetic. Amounts are unrounded doubles, so the order of operations is part of the billing rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.numbers import WIDE_INTEGER, nan_to_null, parse_amount_or_zero

AMOUNT_COLUMNS = ("item_price", "ship_price", "wrap_price", "item_promo", "ship_promo")


def net_amount() -> Column:
    """Compute the amount paid for an order line: item, shipping and wrapping charges minus both promotions."""
    item_price, ship_price, wrap_price, item_promo, ship_promo = (
        parse_amount_or_zero(F.col(name)) for name in AMOUNT_COLUMNS
    )
    return item_price + ship_price + wrap_price - item_promo - ship_promo


def pack_to_units(packs: Column, units_per_pack: Column) -> Column:
    """Convert packs to stock units as ``decimal(38,0)``, which fits any product of two 64-bit integers."""
    return F.try_multiply(packs.cast(WIDE_INTEGER), units_per_pack)


def prorate(amount: Column, units: Column, total_units: Column) -> Column:
    """Prorate ``amount`` by the ratio of ``units`` to ``total_units``."""
    return nan_to_null(F.try_divide(amount * units, total_units))


def gross_value(list_price: Column, units: Column) -> Column:
    return nan_to_null(list_price * units)


def discount(gross: Column, net: Column) -> Column:
    return nan_to_null(gross - net)
