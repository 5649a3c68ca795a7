import random
import shutil
from pathlib import Path

import pytest

from lotledger.cli import main
from lotledger.plans.folders import bill_folder
from lotledger.plans.report import read_export
from lotledger.queries import get_all_queries
from lotledger.sources.csv_files import MalformedQuotingError
from lotledger.sources.database import URL_SETTING, StockDatabase
from lotledger.sources.layouts import PRODUCTS
from lotledger.sources.tables import SchemaError
from lotledger.storage.store import Store
from tests import worked_example as example
from tests.raw_files import build_folder_files, build_workbook
from tests.support import assert_same_rows, run_sql_definition, settings


@pytest.fixture
def folder(tmp_path) -> Path:
    """Write the worked example as raw input files and return their folder."""
    folder = tmp_path / "inbox" / "day 1"
    folder.mkdir(parents=True)
    for file_name, content in build_folder_files(
        example.TABLES, random.Random(1)
    ).items():
        (folder / file_name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return folder


def assert_matches_worked_example(report_df) -> None:
    assert_same_rows(
        report_df.filter("section = 'DEMAND'").select(*example.DEMAND_COLUMNS),
        example.DEMAND,
    )
    assert_same_rows(
        report_df.filter("section <> 'DEMAND'").select(*example.LINE_COLUMNS),
        example.EXPECTED_LINES,
    )


def test_bill_folder_reads_stock_from_loaded_database(spark, folder, tmp_path):
    url = (
        StockDatabase.configured_or_embedded(spark, {})
        .options["url"]
        .replace("lotledger", "cli")
    )
    with settings(spark, {URL_SETTING: url}):
        main(
            [
                "load_stock_database",
                f"--folder={folder}",
                f"--output-dir={tmp_path}/load",
            ]
        )
        (folder / "SQL Data.xlsx").write_bytes(b"")
        with pytest.raises(ValueError, match="left as it is"):
            main(
                [
                    "load_stock_database",
                    f"--folder={folder}",
                    f"--output-dir={tmp_path}/load",
                ]
            )
        main(
            [
                "bill_folder",
                f"--folder={folder}",
                f"--output-dir={tmp_path}/out",
                "--stock-from-database",
            ]
        )
    assert_matches_worked_example(read_export(Store(spark, tmp_path / "out")))
    with pytest.raises(SchemaError, match="SQL Data.xlsx is unreadable"):
        main(["bill_folder", f"--folder={folder}", f"--output-dir={tmp_path}/out"])


def test_bill_folder_reads_stock_from_workbook(spark, folder, tmp_path):
    main(["bill_folder", f"--folder={folder}", f"--output-dir={tmp_path}/out"])
    assert_matches_worked_example(read_export(Store(spark, tmp_path / "out")))


def test_report_is_printed_or_written_to_output_dir(
    spark, awkward_dir, tmp_path, capsys
):
    main(["stock_valuation", f"--data-dir={awkward_dir}"])
    assert "on_hand" in capsys.readouterr().out
    main(
        [
            "stock_cover_days",
            f"--data-dir={awkward_dir}",
            "--as-of=2025-06-30",
            f"--output-dir={tmp_path}",
        ]
    )
    assert_same_rows(
        spark.read.parquet(capsys.readouterr().out.strip()),
        run_sql_definition("stock_cover_days", awkward_dir),
    )


@pytest.mark.parametrize(
    "command", [[], *([name] for name in get_all_queries())], ids=" ".join
)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out


def test_bill_folder_reads_part_files_and_preserves_report_on_failure(
    spark, folder, tmp_path
):
    store = Store(spark, tmp_path / "out")
    products = example.TABLES["products"]
    multipart_dir = tmp_path / "parted"
    shutil.copytree(
        folder, multipart_dir, ignore=shutil.ignore_patterns(PRODUCTS.file_pattern)
    )
    (multipart_dir / PRODUCTS.file_pattern).mkdir()
    for file_name, rows in {
        "a.xlsx": products[::-1],
        "b.xlsx": [products[0] | {"moq": 0, "stock_sku": "later"}],
    }.items():
        grid = [
            list(PRODUCTS.headers),
            *([row[column] for column in PRODUCTS.columns] for row in rows),
        ]
        (multipart_dir / PRODUCTS.file_pattern / file_name).write_bytes(
            build_workbook({"Listings": grid})
        )
    bill_folder(str(multipart_dir), None, store)

    # Deliberately corrupt the shipments CSV with an unterminated quote.
    with (multipart_dir / "FBA Shipments.csv").open("a") as shipments_file:
        shipments_file.write('"never closed')
    with pytest.raises(MalformedQuotingError, match="FBA Shipments.csv"):
        bill_folder(str(multipart_dir), None, store)
    assert_matches_worked_example(store.read("report"))
