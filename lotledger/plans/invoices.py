"""Build invoices from billable lines, and sample them deterministically for audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.relational import lookup_join
from lotledger.operators.running import with_row_number
from lotledger.storage.scratch import materialize

INVOICE_KEY = ("order_id", "region", "account_code")
INVOICE_SUM_COLUMNS = ("units", "gross", "discount", "net_amt")


def aggregate_invoice_totals(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute totals and any ``extra_aggs`` per invoice. ``lines`` must be billable and have accounts assigned."""
    sums = [F.sum(name).alias(name) for name in INVOICE_SUM_COLUMNS]
    return (
        lines.withColumn("units", F.col("allocated"))
        .groupBy(*INVOICE_KEY)
        .agg(*extra_aggs, *sums)
    )


def assemble_invoices(lines: DataFrame) -> DataFrame:
    """Build invoices with nested ``invoice_lines``. Invoice numbers are consecutive from 1 within each region."""
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("sku", "lot_seq", "scancode", "allocated"))
    )
    invoice_lines = F.transform(
        sorted_lines, lambda line: line.dropFields("lot_seq")
    ).alias("invoice_lines")
    invoices = materialize(aggregate_invoice_totals(lines, invoice_lines), "invoices")
    numbered = _assign_invoice_numbers(invoices)
    return numbered.select(
        "region",
        "invoice_no",
        "order_id",
        "account_code",
        "invoice_lines",
        *INVOICE_SUM_COLUMNS,
    )


def with_invoice_numbers(lines: DataFrame) -> DataFrame:
    """Add the invoice's ``invoice_no`` and ``line_count`` to each line, and materialize the result."""
    lines = materialize(lines, "invoice-lines")
    invoices = materialize(
        lines.groupBy(*INVOICE_KEY).agg(F.count("*").alias("line_count")), "invoices"
    )
    return materialize(
        lookup_join(lines, _assign_invoice_numbers(invoices), INVOICE_KEY),
        "numbered-lines",
    )


def number_invoice_lines(lines: DataFrame) -> DataFrame:
    """Return one row per invoice line with a ``line_no``, so no invoice has to fit in a single array or task."""
    numbered = with_row_number(
        with_invoice_numbers(lines), INVOICE_KEY, ["sku", "lot_seq"], "line_no"
    )
    line_columns = (
        "sku",
        "lot_seq",
        "scancode",
        "mrp",
        "allocated",
        "gross",
        "discount",
        "net_amt",
    )
    return numbered.select(
        "region",
        "invoice_no",
        "line_no",
        "line_count",
        "order_id",
        "account_code",
        *line_columns,
    )


def _assign_invoice_numbers(invoices: DataFrame) -> DataFrame:
    return with_row_number(
        invoices, ["region"], ["order_id", "account_code"], "invoice_no"
    )


def sample_invoices(
    lines: DataFrame, sampling_interval: int = 50, salt: str = "audit:"
) -> DataFrame:
    """Sample one in ``sampling_interval`` invoices (at least one) per region and account, ranked by salted hash.

    ``weight`` is the sampling weight: ``stratum_size`` divided by the number of invoices sampled from the stratum.
    """
    stratum_key = ["region", "account_code"]
    digest = F.unhex(F.sha2(F.concat(F.lit(salt), "order_id"), 256))
    invoices = materialize(
        aggregate_invoice_totals(lines)
        .drop("gross", "discount")
        .withColumn("digest", digest),
        "invoices",
    )
    stratum_sizes = invoices.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_size")
    )
    sample_size = F.ceil(F.col("stratum_size") / sampling_interval)
    return (
        lookup_join(
            with_row_number(invoices, stratum_key, ["digest", "order_id"], "place"),
            stratum_sizes,
            stratum_key,
        )
        .filter(F.col("place") <= sample_size)
        .withColumn("weight", F.col("stratum_size") / sample_size)
        .select(*stratum_key, "order_id", "units", "net_amt", "stratum_size", "weight")
    )
