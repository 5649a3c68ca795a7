"""Price allocated lines and split them into billable lines and errors."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.labels import all_matching_labels
from lotledger.functions.money import discount, gross_value, prorate
from lotledger.functions.numbers import sum_where


def error_rules() -> dict[str, Column]:
    """Return the conditions that make a priced line unbillable. Zero discounts and negative amounts are allowed."""
    return {
        "zero_amount": F.col("net_amt") == 0,
        "negative_discount": F.col("discount") < 0,
        "shortage": F.col("allocated") < 0,
        "null_allocation": F.col("allocated").isNull(),
        "null_amount": F.col("net_amt").isNull(),
        "null_discount": F.col("discount").isNull(),
    }


def price_lines(lines: DataFrame) -> DataFrame:
    """Prorate ``net_amt`` over each item's lines, and add ``gross``, ``discount`` and ``billable``."""
    allocated = F.col("allocated")
    return (
        lines.withColumns(
            {
                "net_amt": prorate(F.col("net_amt"), allocated, F.col("qty")),
                "gross": gross_value(F.col("mrp"), allocated),
            }
        )
        .withColumn("discount", discount(F.col("gross"), F.col("net_amt")))
        .withColumn("billable", ~reduce(or_, error_rules().values()))
    )


def split_errors(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into billable and error DataFrames, adding the rejection ``reasons`` to the errors."""
    errors = lines.filter(~F.col("billable")).withColumn(
        "reasons", all_matching_labels(error_rules())
    )
    return lines.filter("billable"), errors


def line_outcomes() -> dict[str, Column]:
    """Return expressions for a priced line's billed, rejected and short units. Only one applies; the others are 0."""
    billable = F.col("billable")
    shortage = F.col("shortage")
    allocated = F.col("allocated")
    return {
        "billed_units": F.when(billable, allocated).otherwise(0),
        "rejected_units": F.when(~billable & ~shortage, allocated).otherwise(0),
        "short_units": F.when(shortage, -allocated).otherwise(0),
    }


def unit_outcomes() -> list[Column]:
    """Return aggregates that sum the units of priced lines by outcome. Together they equal the total demand."""
    return [sum_where(units).alias(name) for name, units in line_outcomes().items()]
