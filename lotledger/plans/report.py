"""Build and publish the billing report: demand, billable lines per region, and errors across all regions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.labels import all_matching_labels
from lotledger.functions.routing import region_rank
from lotledger.operators.pricing import error_rules
from lotledger.operators.relational import union_all
from lotledger.plans.billing import Billing, DuplicateKeys
from lotledger.rules import BillingRules
from lotledger.sources.csv_files import (
    number_in_file_order,
    read_lossless_csv,
    write_lossless_csv,
)
from lotledger.storage.files import exists, write_text
from lotledger.storage.store import Store, Version

DEMAND_SECTION, ERROR_SECTION = "DEMAND", "ERRORS"

_DEMAND_TYPES = {
    "order_id": "string",
    "sku": "string",
    "qty": "bigint",
    "fc": "string",
    "moq": "bigint",
    "stock_sku": "string",
    "ship_state": "string",
    "net_amt": "double",
    "account_name": "string",
    "account_code": "string",
}
LINE_TYPES = _DEMAND_TYPES | {
    "lot_seq": "bigint",
    "shortage": "boolean",
    "scancode": "string",
    "mrp": "double",
    "allocated": "bigint",
    "gross": "double",
    "discount": "double",
}
_REPORT_TYPES = {"section": "string"} | LINE_TYPES

DEMAND_COLUMNS = tuple(_DEMAND_TYPES)
LINE_COLUMNS = tuple(LINE_TYPES)
REPORT_COLUMNS = tuple(_REPORT_TYPES)


def build_report_rows(run: Billing) -> DataFrame:
    """Return all sections as one DataFrame, with the report columns plus each line's ``region`` and ``reasons``."""
    return run.booked(build_section_rows(run.with_states())).select(
        *run.scope, *REPORT_COLUMNS, "region", "reasons"
    )


def build_section_rows(run: Billing) -> DataFrame:
    """Union the demand, lines and errors, each tagged with its ``section``, before accounts are assigned."""
    lines = run.lines.withColumns(
        {
            "section": F.when(F.col("billable"), F.col("region")).otherwise(
                ERROR_SECTION
            ),
            "reasons": F.when(~F.col("billable"), all_matching_labels(error_rules())),
        }
    )
    demand = run.stored_demand.withColumn("section", F.lit(DEMAND_SECTION))
    unserved = run.unserved_errors.withColumn("section", F.lit(ERROR_SECTION))
    return union_all([lines, demand, unserved])


def write_report(run: Billing, version: Version) -> None:
    """Write the ``report`` table as Parquet, partitioned by section."""
    version.write("report", build_report_rows(run), partition_by=["section"])


def publish_report(
    run: Billing,
    store: Store,
    writer: Callable[[Billing, Version], None] = write_report,
    **extra_tables: DataFrame,
) -> None:
    """Publish a new version of the report, along with any ``extra_tables``.

    If the run fails on duplicate keys, keep the previous report, publish ``duplicate_keys`` under ``refused`` and raise.
    """
    try:
        with store.publish() as version:
            writer(run, version)
            for name, df in extra_tables.items():
                version.write(name, df)
    except DuplicateKeys as error:
        with Store(store.spark, f"{store.root}/refused").publish() as version:
            version.write("duplicate_keys", run.duplicate_keys)
        raise DuplicateKeys(f"{error}; see {version.path('duplicate_keys')}") from None


def get_section_names(rules: BillingRules) -> list[str]:
    return [DEMAND_SECTION, *rules.region_names, ERROR_SECTION]


def get_report_sort_order(rules: BillingRules) -> list[Column | str]:
    """Return the sort keys within a section: item, then lot. Errors sort by region first, with shortages last in each."""
    is_error = F.col("section") == ERROR_SECTION
    error_rank = F.when(
        is_error,
        2 * region_rank(F.col("region"), rules) + F.col("shortage").cast("int"),
    )
    return [error_rank, "order_id", "sku", "lot_seq"]


def export_report(run: Billing, version: Version) -> None:
    """Write ``export`` as CSV partitioned by section. Reading part files in name order gives the report order."""
    if run.scope:
        raise ValueError(
            "an export holds a single run; use write_report for runs with a scope"
        )
    spark = run.inputs.spark
    path = version.path("export")
    # A global sort makes an extra pass to sample its input, so materialize to avoid running the allocation twice.
    rows = run.booked(build_section_rows(run.with_states().stored())).withColumn(
        "sheet", F.col("section")
    )
    # Account columns are derived from the state. Recompute them after the sort to keep them out of the shuffle.
    sorted_rows = run.booked(
        rows.orderBy("sheet", *get_report_sort_order(run.rules))
    ).select("sheet", *REPORT_COLUMNS)
    write_lossless_csv(sorted_rows, path, partition_by=["sheet"])
    for section in get_section_names(run.rules):
        if not exists(spark, f"{path}/sheet={section}"):
            write_text(
                spark,
                f"{path}/sheet={section}/part-00000.csv",
                ",".join(REPORT_COLUMNS) + "\n",
            )


def read_export(store: Store, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Read ``section`` and ``columns`` from the latest export. ``sort_no`` numbers each section's rows in file order."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _REPORT_TYPES.items()
    )
    scan = read_lossless_csv(store.spark, store.latest().path("export"), schema)
    return number_in_file_order(
        scan.select("section", *columns), "sort_no", per=["section"]
    )
