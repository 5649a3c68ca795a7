"""End-to-end tests for the billing jobs: business rules, idempotent reruns and failure recovery."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from lotledger.operators.relational import union_all
from lotledger.plans import books, catalogue
from lotledger.plans.backfill import backfill
from lotledger.plans.billing import Billing, DuplicateKeys
from lotledger.plans.report import REPORT_COLUMNS, build_report_rows
from lotledger.queries import billing, refunds, steps
from lotledger.reports import finance, outcomes
from lotledger.rules import BillingRules
from lotledger.sources.tables import BILLING_TABLES, Inputs, SchemaError, read_table
from lotledger.storage import scratch
from lotledger.storage.store import Store, Version
from tests import worked_example as example
from tests.awkward import generate_edge_case_tables
from tests.raw_files import generate_edge_case_inbox
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    run_sql_definition,
    make_numbered_rows,
    write_tables,
)


@pytest.fixture
def example_dir(tmp_path) -> str:
    return write_tables(tmp_path / "data", **example.TABLES)


def test_worked_example(spark, example_dir):
    report_df = billing.billing_run(spark, example_dir)
    assert_same_rows(
        report_df.filter("section = 'DEMAND'").select(*example.DEMAND_COLUMNS),
        example.DEMAND,
    )
    assert_same_rows(
        report_df.filter("section <> 'DEMAND'").select(*example.LINE_COLUMNS),
        example.EXPECTED_LINES,
    )


def test_new_report_replaces_previous_report(spark, example_dir, awkward_dir, tmp_path):
    billing.billing_run(spark, awkward_dir, f"{tmp_path}/out")
    report_df = billing.billing_run(spark, example_dir, f"{tmp_path}/out")
    assert_same_rows(report_df, run_sql_definition("billing_run", example_dir))


def test_missing_column_raises_only_if_required(spark, example_dir):
    shipments = to_arrow_table("shipments", example.TABLES["shipments"])
    pq.write_table(
        shipments.drop_columns(["shipped_at", "shipment_id"]),
        f"{example_dir}/shipments.parquet",
    )
    assert billing.build_demand(spark, example_dir).count() == len(example.DEMAND)
    pq.write_table(shipments.drop_columns(["fc"]), f"{example_dir}/shipments.parquet")
    with pytest.raises(SchemaError, match="fc"):
        billing.billing_run(spark, example_dir)


def test_billing_rules_are_configurable(spark, example_dir):
    config = {
        "regions": [
            {
                "name": "GOA",
                "fc_prefixes": ["PNQ", "X"],
                "account": {"name": "Local", "code": "1"},
            }
        ],
        "default_account": {"name": "Other", "code": "2"},
        "excluded_fcs": ["BLR7", "DEL4", "AMD2", "MAA4"],
        "sku_marker": "-B",
    }
    demand_df = billing.build_demand(
        spark, example_dir, BillingRules.from_json(json.dumps(config))
    )
    expected = [
        ("O01", 4, None, "Other"),
        ("O02", 5, 500.0, "Local"),
        ("O03", 1, None, "Other"),
    ]
    assert_same_rows(
        demand_df.select("order_id", "qty", "net_amt", "account_name"), expected
    )
    assert (
        billing.drop_already_billed(
            spark, example_dir, BillingRules(excluded_fcs=())
        ).count()
        == 13
    )


def test_composite_key_matching_also_drops_colliding_rows(spark, awkward_dir):
    unbilled_df = billing.drop_already_billed(
        spark, awkward_dir, BillingRules(match_by_composite_key=True)
    )
    collisions = [
        row[:5] for row in run_sql_definition("composite_key_collisions", awkward_dir)
    ]
    assert collisions
    assert_same_rows(
        unbilled_df.collect() + collisions,
        run_sql_definition("drop_already_billed", awkward_dir),
    )


@pytest.mark.parametrize(
    "text", ['{"regions": []}', '{"excluded_fcs": "XHJW"}', '{"unknown": 1}']
)
def test_rejects_malformed_rules(text):
    with pytest.raises((ValueError, TypeError)):
        BillingRules.from_json(text)


@pytest.mark.parametrize(
    "name, job",
    [
        ("billing_run", lambda run: build_report_rows(run).drop("region", "reasons")),
        ("shipment_control_totals", outcomes.shipment_fates),
        ("partly_billed_orders", outcomes.incomplete_orders),
    ],
)
def test_scope_isolates_sellers_with_overlapping_keys(
    spark, awkward_dir, tmp_path, name, job
):
    seller_dirs = {
        1: awkward_dir,
        2: write_tables(tmp_path, **generate_edge_case_tables(seed=5)),
    }
    tables = {
        table: union_all(
            read_table(spark, seller_dirs[seller], table).withColumn(
                "seller", F.lit(seller)
            )
            for seller in seller_dirs
        )
        for table in BILLING_TABLES
    }
    expected = [
        (seller, *row)
        for seller in seller_dirs
        for row in run_sql_definition(name, seller_dirs[seller])
    ]
    assert_same_rows(job(Billing(Inputs(spark, **tables), scope=["seller"])), expected)


def test_export_has_six_sections_with_headers_in_report_order(
    spark, example_dir, tmp_path
):
    billing.export_ordered_report(spark, example_dir, f"{tmp_path}/out")
    sections = {}
    for file in sorted(
        Path(Store(spark, tmp_path / "out").latest().path("export")).glob("*/*.csv")
    ):
        header, *lines = file.read_text().splitlines()
        assert header == ",".join(REPORT_COLUMNS)
        sections.setdefault(file.parent.name, []).extend(
            line.split(",")[1] for line in lines
        )
    assert len(sections) == 6 and sections["sheet=GUJARAT"] == []
    assert sections["sheet=ERRORS"] == [
        line[1] for line in example.EXPECTED_LINES if line[0] == "ERRORS"
    ]


def test_daily_close_carries_state_forward_and_is_idempotent(
    spark, example_dir, tmp_path
):
    store = Store(spark, tmp_path / "books")

    def read_ledger_state() -> tuple[dict, int]:
        lots = books.read_posted_stock(store).collect()
        stock = {
            lot.scancode: (lot.opening, lot.drawn_to_date, lot.stock) for lot in lots
        }
        return stock, books.read_posted_history(store).count()

    monday_rows = billing.daily_close(
        spark, example_dir, store.root, run_id="monday"
    ).collect()
    stock, history_count = read_ledger_state()
    assert (stock["L1"], stock["L5"], stock["L6"], history_count) == (
        (4, 4, 0),
        (20, 8, 12),
        (None, 7, None),
        7,
    )

    new_shipment = {
        "seq": 99,
        "order_id": "O14",
        "sku": "FBA-C",
        "qty": 13,
        "fc": "BLR7",
    }
    already_billed = example.TABLES["shipments"][:3]
    order_lines = make_numbered_rows(
        "order_id sku status item_price", [("O14", "FBA-C", "Shipped", "130")]
    )
    overrides = {
        "shipments": [*already_billed, new_shipment],
        "order_lines": order_lines,
    }
    tuesday_dir = write_tables(tmp_path / "next", **example.TABLES | overrides)
    tuesday_df = billing.daily_close(spark, tuesday_dir, store.root, run_id="tuesday")
    assert_same_rows(
        tuesday_df.select("section", "allocated"),
        [("DEMAND", None), ("KARNATAKA", 12), ("ERRORS", -1)],
    )
    assert read_ledger_state() == (stock | {"L5": (20, 20, 0)}, 8)

    assert_same_rows(
        billing.daily_close(spark, example_dir, store.root, run_id="monday"),
        monday_rows,
    )
    assert read_ledger_state() == (stock | {"L5": (20, 20, 0)}, 8)


def test_new_lots_and_history_rows_are_merged_into_ledger(spark, tmp_path):
    store = Store(spark, tmp_path / "books")
    lots = example.TABLES["stock"]
    history = example.TABLES["billed"]
    monday_dir = write_tables(tmp_path / "quiet", stock=lots[:2], billed=history[1:])
    billing.daily_close(spark, monday_dir, store.root, run_id="monday")
    tuesday_dir = write_tables(tmp_path / "busy", **example.TABLES)
    report_df = billing.daily_close(spark, tuesday_dir, store.root, run_id="tuesday")
    assert_same_rows(report_df, run_sql_definition("billing_run", tuesday_dir))
    for query_name in ("closing_stock_merge", "billed_history_merge"):
        posted_df = getattr(billing, query_name)(
            spark, tuesday_dir, store.root, run_id="tuesday"
        )
        assert_same_rows(posted_df, run_sql_definition(query_name, tuesday_dir))


def get_booked_stock(store: Store) -> list[tuple]:
    return [
        tuple(lot)
        for lot in books.read_posted_stock(store)
        .sort("seq")
        .select("scancode", "stock")
        .collect()
    ]


def test_rejected_item_consumes_stock_once_across_retries(spark, example_dir, tmp_path):
    store = Store(spark, tmp_path / "books")
    for day in ("monday", "tuesday"):
        billing.daily_close(spark, example_dir, store.root, run_id=day)
        assert ("L5", 12) in get_booked_stock(store)
    priced_line = {
        "seq": 99,
        "order_id": "O08",
        "sku": "FBA-C",
        "status": "Shipped",
        "item_price": "40",
    }
    overrides = {"order_lines": [*example.TABLES["order_lines"], priced_line]}
    corrected_dir = write_tables(tmp_path / "next", **example.TABLES | overrides)
    report_df = billing.daily_close(
        spark, corrected_dir, store.root, run_id="wednesday"
    )
    assert_same_rows(
        report_df.filter("section = 'KARNATAKA'").select("order_id", "allocated"),
        [("O08", 1)],
    )
    assert ("L5", 12) in get_booked_stock(store)


def test_renumbering_stock_does_not_drop_or_duplicate_lots(spark, tmp_path):
    store = Store(spark, tmp_path / "books")
    lots_by_day = {
        "monday": [("A", 5), ("B", 7), (None, 2), ("C", 1)],
        "tuesday": [("N", 99), ("A", 5), ("B", 7), (None, 2)],
    }
    for day, lots in lots_by_day.items():
        stock = make_numbered_rows(
            "region stock_sku scancode stock", [("GUJARAT", "M", *lot) for lot in lots]
        )
        billing.closing_stock_merge(
            spark, write_tables(tmp_path / day, stock=stock), store.root, run_id=day
        )
    assert get_booked_stock(store) == [*lots_by_day["tuesday"], ("C", 1)]


def test_merges_and_restocks_run_sequentially_on_same_ledger(
    spark, awkward_dir, tmp_path
):
    output_dir = f"{tmp_path}/books"
    tables = generate_edge_case_tables(seed=1)
    for merge in (billing.closing_stock_merge, billing.billed_history_merge):
        assert_same_rows(
            merge(spark, awkward_dir, output_dir, run_id="june"),
            run_sql_definition(merge.__name__, awkward_dir),
        )
    partial_tables = tables | {
        "tax_items": [row for row in tables["tax_items"] if row["seq"] < 5_000]
    }
    for data_dir in (
        write_tables(tmp_path / "early", **partial_tables),
        awkward_dir,
        awkward_dir,
    ):
        restocked_df = refunds.restock_returns(
            spark, data_dir, output_dir, run_id="june"
        )
        assert_same_rows(restocked_df, run_sql_definition("restock_returns", data_dir))
    with pytest.raises(ValueError, match="without a report"):
        billing.daily_close(spark, awkward_dir, output_dir, run_id="june")
    with pytest.raises(ValueError, match="run_id"):
        billing.daily_close(spark, awkward_dir, output_dir)


def test_each_safety_option_changes_only_affected_lines(spark, example_dir):
    def collect_errors(**options) -> set[tuple]:
        errors_df = billing.error_report(spark, example_dir, BillingRules(**options))
        return set(
            errors_df.select(
                "order_id", "allocated", F.array_join("reasons", " ")
            ).collect()
        )

    baseline = collect_errors()
    assert collect_errors(report_unserved=True) ^ baseline == {
        ("O11", None, "unknown_product"),
        ("O12", None, "unrouted"),
    }
    assert collect_errors(null_stock_as_zero=True) ^ baseline == {
        ("O09", 3, "null_discount"),
        ("O09", -3, "shortage null_discount"),
        ("O10", -7, "negative_discount shortage"),
    }


def test_option_comparison_counts_unshipped_duplicates_skips_null_keys_and_counts_overflow_once(
    spark, tmp_path
):
    shipment_rows = [
        ("O1", "FBA-A", 2**63 - 1),
        ("O2", "FBA-X", 1),
        ("O3", "FBA-A", 1),
        (None, "FBA-A", 1),
        ("O4", None, 1),
    ]
    priced_items = [
        ("O1", "FBA-A"),
        ("O2", "FBA-X"),
        ("O3", "FBA-A"),
        *[("O9", "FBA-A"), (None, "FBA-A")] * 2,
    ]
    data_dir = write_tables(
        tmp_path,
        shipments=make_numbered_rows(
            "order_id sku qty fc", [(*row, "AMD2") for row in shipment_rows]
        ),
        products=make_numbered_rows(
            "sku moq stock_sku",
            [("FBA-A", 2, None), *[("FBA-B", 1, "M"), (None, 1, "M")] * 2],
        ),
        order_lines=make_numbered_rows(
            "order_id sku status item_price",
            [(*item, "Shipped", "10") for item in priced_items],
        ),
    )
    errors_df = (
        billing.compare_billing_options(spark, data_dir)
        .filter("section = 'ERRORS'")
        .drop("section")
    )
    expected = [
        ("default", 2, 2, 20.0, 0),
        ("null_stock_as_zero", 2, 2, 0.0, 0),
        ("report_unserved", 3, 2, 30.0, 0),
        ("fail_on_duplicates", None, None, None, 2),
    ]
    assert_same_rows(errors_df, expected)


def test_corrections_propagate_through_shared_lots_and_pool_changes(spark, tmp_path):
    duplicate_rows = [(1, "O1", "FBA-A", 2, "AMD2")] * 2
    null_id_rows = [(None, "O2", "FBA-B", 1, "AMD2")] * 2
    rerouted_rows = [
        (2, None, "FBA-C", 1, "DEL4"),
        (2, "O3", "FBA-C", 0, "DEL4"),
        (3, "O3", "FBA-C", 1, "BLR7"),
    ]
    other_rows = [
        (4, "O4", "FBA-C", 1, "BLR7"),
        (5, "O5", "FBA-C", 1, "BOM5"),
        (6, "O6", None, 1, "BOM5"),
    ]
    priced_items = [
        ("O1", "FBA-A"),
        ("O2", "FBA-B"),
        ("O3", "FBA-C"),
        ("O4", "FBA-C"),
        ("O5", "FBA-C"),
    ]
    lots = [
        ("GUJARAT", "A", 4),
        ("GUJARAT", None, 4),
        ("KARNATAKA", "C", 1),
        ("MAHARASHTRA", "C", 1),
    ]
    data_dir = write_tables(
        tmp_path,
        shipments=make_numbered_rows(
            "shipment_id order_id sku qty fc",
            [*duplicate_rows, *null_id_rows, *rerouted_rows, *other_rows],
        ),
        products=make_numbered_rows(
            "sku moq stock_sku",
            [("FBA-A", 1, "A"), ("FBA-B", 1, None), ("FBA-C", 1, "C")],
        ),
        order_lines=make_numbered_rows(
            "order_id sku status item_price",
            [(*item, "Shipped", "10") for item in priced_items],
        ),
        stock=make_numbered_rows(
            "region stock_sku stock scancode mrp", [(*lot, "L1", 50.0) for lot in lots]
        ),
    )
    expected = [
        ("O1", "FBA-A", 4, 2, 10.0, 10.0),
        ("O2", "FBA-B", 0, 2, 0.0, 10.0),
        ("O3", "FBA-C", 0, 1, 0.0, 10.0),
        ("O4", "FBA-C", 1, 0, 10.0, 0.0),
    ]
    assert_same_rows(billing.rebill_corrections(spark, data_dir), expected)


def test_rejected_run_writes_duplicate_keys_and_preserves_previous_report(
    spark, example_dir, tmp_path
):
    output_dir = f"{tmp_path}/out"
    rules = BillingRules(fail_on_duplicates=True)
    unique_lines = [
        line for line in example.TABLES["order_lines"] if line["item_price"] != "70"
    ]
    valid_dir = write_tables(
        tmp_path / "sound", **example.TABLES | {"order_lines": unique_lines}
    )
    billing.billing_run(spark, valid_dir, output_dir, rules)
    with pytest.raises(DuplicateKeys, match="duplicate_keys"):
        billing.billing_run(spark, example_dir, output_dir, rules)
    assert_same_rows(
        Store(spark, f"{output_dir}/refused").read("duplicate_keys"),
        [("O05", "FBA-C", None, 2)],
    )
    assert Store(spark, output_dir).count() == 1


def test_quantity_overflow_is_reported_and_in_range_sum_is_exact(spark, tmp_path):
    max_long = 2**63 - 1
    shipment_rows = [
        ("O01", "FBA-A", max_long),
        *(("O02", "FBA-B", qty) for qty in (max_long, 5, -max_long)),
    ]
    shipments = make_numbered_rows(
        "order_id sku qty fc", [(*row, "BOM5") for row in shipment_rows]
    )
    run = Billing(
        Inputs(
            spark, write_tables(tmp_path, **example.TABLES | {"shipments": shipments})
        )
    )
    assert_same_rows(
        run.errors.select("order_id", "reasons"), [("O01", ["quantity_overflow"])]
    )
    assert_same_rows(
        run.billable.select("order_id", "allocated"), [("O02", 4), ("O02", 1)]
    )


@pytest.mark.parametrize("name", ["attach_product", "consolidate", "attach_net_amount"])
def test_billing_steps_flag_quantity_overflow(spark, tmp_path, name):
    shipment_rows = [("O01", "FBA-A", 2**63 - 1)] * 2 + [
        ("O02", "FBA-B", 5),
        ("O03", "FBA-B", None),
    ]
    shipments = make_numbered_rows(
        "order_id sku qty fc", [(*row, "BOM5") for row in shipment_rows]
    )
    data_dir = write_tables(tmp_path, **example.TABLES | {"shipments": shipments})
    rows = getattr(steps, name)(spark, data_dir).collect()
    assert {row.order_id for row in rows if row.overflow} == {"O01"}
    assert_same_rows(rows, run_sql_definition(name, data_dir))


@pytest.mark.parametrize(
    "job", [billing.billing_run, billing.export_ordered_report, billing.daily_close]
)
def test_published_run_cleans_up_intermediate_tables(
    spark, example_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: f"{tmp_path}/shared")
    assert len(job(spark, example_dir).collect()) == 22
    # Reading the exported CSV files back in order requires an extra scratch table.
    expected = (
        ["file", "output"] if job is billing.export_ordered_report else ["output"]
    )
    assert (
        sorted(table.name.partition("-")[0] for table in tmp_path.glob("shared/*/*"))
        == expected
    )


def test_discounts_overflowing_bigint_are_ranked_by_full_value(spark):
    lines = [
        ("R", sku, 1, 1.0, discount)
        for sku, discount in zip("ABCDE", [0.125, 1e18, 3e18, 1e60, float("inf")])
    ]
    lines = spark.createDataFrame(
        lines,
        "region string, sku string, allocated long, gross double, discount double",
    )
    expected = [
        (1, "E", None),
        (2, "D", None),
        (3, "C", None),
        (4, "B", None),
        (5, "A", 13),
    ]
    assert_same_rows(
        finance.rank_top_discounts(lines).select("rank_no", "sku", "discount_cents"),
        expected,
    )


def test_backfill_resumes_after_last_completed_day(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path)
    original_write = Version.write

    def fail_in_second_step(version, table, *args, **options):
        if version.number == 1 and table == "lines":
            raise OSError("stopped for the test")
        original_write(version, table, *args, **options)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Version, "write", fail_in_second_step)
        backfill(Billing(Inputs(spark, awkward_dir)), store, rows_per_step=30)
    assert store.read_appended("lines").count() > 0
    billing.daily_billing_backfill(
        spark, awkward_dir, store.root, until=date(2025, 5, 10)
    )
    for _ in range(2):
        result_df = billing.daily_billing_backfill(spark, awkward_dir, store.root)
        assert_same_rows(
            result_df, run_sql_definition("daily_billing_backfill", awkward_dir)
        )
        assert len(store.versions()) == 3


def test_catalogue_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    entries_df = catalogue.extract_catalogue_entries(
        Inputs(spark, write_tables(tmp_path, **generate_edge_case_inbox(seed=4)))
    )
    products_df = Inputs(spark, awkward_dir).products
    batch_store = Store(spark)
    incremental_store = Store(spark)
    catalogue.upsert_catalogue(entries_df, products_df, batch_store)
    for condition in (
        "day(modified_at) > 3",
        "day(modified_at) <= 3",
        "day(modified_at) <= 4",
    ):
        catalogue.upsert_catalogue(
            entries_df.filter(condition), products_df, incremental_store
        )
    assert_same_rows(
        catalogue.read_catalogue(incremental_store),
        catalogue.read_catalogue(batch_store),
    )
