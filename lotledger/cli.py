"""Bill marketplace shipments, allocate stock to them and report on both."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from lotledger.plans import folders, report, stock_load
from lotledger.plans.billing import Billing
from lotledger.queries import get_all_queries
from lotledger.rules import DEFAULT_RULES, BillingRules
from lotledger.session import build_session
from lotledger.sources.database import URL_SETTING, StockDatabase
from lotledger.sources.directory import read_inbox, read_workbooks
from lotledger.sources.tables import table_path
from lotledger.storage.store import Store
from lotledger.streaming.runner import Pace


def bill_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    rules: BillingRules = DEFAULT_RULES,
    stock_from_database: bool = False,
) -> None:
    """Run billing on a folder of raw files of any size and export the report as CSV."""
    stock = (
        StockDatabase.from_session(spark, rules.stock_tables).read(spark)
        if stock_from_database
        else None
    )
    inputs, rejected_df = folders.read_data_folder(spark, folder, rules, stock)
    report.publish_report(
        Billing(inputs, rules),
        Store(spark, output_dir),
        report.export_report,
        quarantine=rejected_df,
    )


def load_stock_database(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    rules: BillingRules = DEFAULT_RULES,
) -> None:
    """Overwrite the regional stock tables in the SQL database from the stock workbook in a folder."""
    database = StockDatabase.from_session(spark, rules.stock_tables)
    store = Store(spark, output_dir)
    stock_load.load_stock(read_workbooks(spark, folder), store, database.tables, rules)
    stock_df = stock_load.read_loaded_stock(store, database.tables)
    if stock_df.isEmpty():
        raise ValueError(
            f"{folder} holds no usable stock, so the database was left as it is; see {store.root}"
        )
    database.replace(stock_load.to_stock_table(stock_df))


def collect_inbox(spark: SparkSession, folder: str, data_dir: str) -> None:
    """Ingest the raw files under a folder into new report_files and workbooks tables."""
    for name, df in (
        read_inbox(spark, folder).tables("report_files", "workbooks").items()
    ):
        df.write.parquet(table_path(data_dir, name))


def _read_rules(path: str) -> BillingRules:
    try:
        return BillingRules.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError, TypeError, KeyError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error!r}") from error


# Each subcommand exposes the options that match its function's parameter names.
_OPTIONS = {
    "folder": {
        "required": True,
        "help": "folder of raw CSV, tab-separated and .xlsx files",
    },
    "data_dir": {
        "required": True,
        "help": "folder that holds the tables as NAME.parquet",
    },
    "output_dir": {"required": True, "help": "where the job publishes its tables"},
    "rules": {
        "type": _read_rules,
        "default": DEFAULT_RULES,
        "help": "JSON file that overrides billing rules",
    },
    "run_id": {
        "required": True,
        "help": "names the run, such as its date; a run is posted only once",
    },
    "as_of": {"required": True, "type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "until": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the last day to bill",
    },
    "stock_from_database": {
        "action": "store_true",
        "help": f"read stock from the database at {URL_SETTING}",
    },
}


def _add_command(subparsers: argparse._SubParsersAction, function: Callable) -> None:
    description = inspect.getdoc(function).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(
        function.__name__, help=summary, description=description
    )
    parameters = inspect.signature(function).parameters
    for name, option in _OPTIONS.items():
        if name in parameters:
            subparser.add_argument(f"--{name.replace('_', '-')}", **option)
    if "pace" in parameters:
        subparser.add_argument(
            "--interval",
            help="keep running, with this time between batches, such as '1 minute'",
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="the most files to read in one batch"
        )
    if "output_dir" not in parameters and "folder" not in parameters:
        subparser.add_argument(
            "--output-dir",
            help="publish the result here instead of showing its first rows",
        )
    subparser.set_defaults(function=function)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lotledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in (
        bill_folder,
        load_stock_database,
        collect_inbox,
        *get_all_queries().values(),
    ):
        _add_command(subparsers, function)
    options = vars(parser.parse_args(argv))
    function = options.pop("function")
    parameters = inspect.signature(function).parameters
    if "pace" in parameters:
        options["pace"] = Pace(options["interval"], options["files_per_batch"])

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("lotledger").setLevel(logging.INFO)
    spark = build_session()
    result = function(
        spark, **{name: value for name, value in options.items() if name in parameters}
    )
    if options.get("output_dir"):
        store = Store(spark, options["output_dir"])
        if "output_dir" not in parameters:
            with store.publish() as version:
                version.write(function.__name__, result)
        print(*store.latest().table_paths(), sep="\n")
    elif result is not None:
        result.show()
