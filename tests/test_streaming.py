"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotledger.operators.lots import IndexedLots, PreparedLots, prepare_lots
from lotledger.queries import streams
from lotledger.storage import files, store
from lotledger.streaming.runner import Pace, Sink, stream_table
from lotledger.streaming.shipments import append_unbilled_shipments
from tests.awkward import generate_edge_case_tables
from tests.raw_files import generate_edge_case_inbox
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    run_sql_definition,
    read_rows,
    write_tables,
)

TABLES = generate_edge_case_tables(seed=2) | generate_edge_case_inbox(seed=2)

# Job name -> (streaming source tables, whether the input must be ordered by seq).
JOBS = {
    "stream_unbilled_shipments": (["shipments"], True),
    "stream_stock_allocation": (["shipments"], True),
    "stream_stockout_alerts": (["shipments"], True),
    "stream_demand_upsert": (["shipments"], False),
    "stream_warehouse_throughput": (["shipments"], False),
    "stream_order_status_upsert": (["order_lines"], False),
    "stream_shipment_pricing": (["shipments", "order_lines"], False),
}


class IncrementalFileSource:
    """A data directory in which the streamed tables arrive in three parts."""

    def __init__(self, folder: Path, streamed_tables: list[str], ordered: bool) -> None:
        self.folder, self.parts = folder, {}
        folder.mkdir()
        for name, rows in TABLES.items():
            if name not in streamed_tables:
                pq.write_table(to_arrow_table(name, rows), folder / f"{name}.parquet")
                continue
            (folder / f"{name}.parquet").mkdir()
            rows = (
                sorted(rows, key=lambda row: row["seq"])
                if ordered
                else random.Random(name).sample(rows, len(rows))
            )
            first_split = len(rows) // 8
            second_split = len(rows) // 2
            self.parts[name] = [
                rows[:first_split],
                rows[first_split:second_split],
                rows[second_split:],
            ]

    def deliver(self, part: int, suffix: str = "") -> None:
        for name, parts in self.parts.items():
            path = self.folder / f"{name}.parquet" / f"{part}{suffix}.parquet"
            pq.write_table(to_arrow_table(name, parts[part]), path)
            os.utime(path, (1_700_000_000 + part,) * 2)


def inject_publish_failure(monkeypatch: pytest.MonkeyPatch, published: bool) -> None:
    """Fail the job just before it writes a batch's commit marker, or just after if `published` is true."""
    original_write_text = files.write_text

    def failing_write_text(spark, path, text):
        is_marker = "/_published/" in path
        if published or not is_marker:
            original_write_text(spark, path, text)
        if is_marker:
            raise OSError("stopped for the test")

    monkeypatch.setattr(files, "write_text", failing_write_text)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_restarts(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(store, "MERGE_INTERVAL", 2)
    source = IncrementalFileSource(tmp_path / "feed", *JOBS[name])

    def run_job():
        return getattr(streams, name)(spark, str(source.folder), str(tmp_path / "out"))

    for part, published in enumerate([True, False]):
        source.deliver(part)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            inject_publish_failure(patch, published)
            run_job()
    source.deliver(2)
    result = run_job()
    assert len(store.Store(spark, tmp_path / "out").versions()) == 3
    assert_same_rows(
        result, run_sql_definition(name, write_tables(tmp_path / "whole", **TABLES))
    )


def test_single_run_processes_multiple_micro_batches(spark, tmp_path):
    source = IncrementalFileSource(tmp_path / "feed", ["shipments"], ordered=True)
    for part in range(3):
        source.deliver(part)
    shipments = stream_table(
        spark, str(source.folder), "shipments", Pace(files_per_batch=1)
    )
    sink = Sink(store.Store(spark, tmp_path / "out"))
    result = append_unbilled_shipments(
        shipments, spark.read.parquet(f"{source.folder}/billed.parquet"), sink
    )
    assert len(sink.store.versions()) == 3
    assert_same_rows(
        result,
        run_sql_definition(
            "stream_unbilled_shipments", write_tables(tmp_path / "whole", **TABLES)
        ),
    )


@pytest.mark.parametrize(
    "name", ["stream_warehouse_throughput", "stream_stock_allocation"]
)
def test_job_starts_with_empty_source(spark, tmp_path, name):
    source = IncrementalFileSource(tmp_path / "feed", *JOBS[name])
    job = getattr(streams, name)
    assert job(spark, str(source.folder), str(tmp_path / "out")).isEmpty()
    for part in range(3):
        source.deliver(part)
    result = job(spark, str(source.folder), str(tmp_path / "out"))
    assert_same_rows(
        result, run_sql_definition(name, write_tables(tmp_path / "whole", **TABLES))
    )


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    source = IncrementalFileSource(tmp_path / "feed", ["shipments"], ordered=False)
    output_store = store.Store(spark, tmp_path / "out")
    for part in range(3):
        source.deliver(part)
    batch_config = Pace("100 milliseconds", files_per_batch=1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_warehouse_throughput,
            spark,
            str(source.folder),
            output_store.root,
            batch_config,
        )
        deadline = time.monotonic() + 120
        while (
            len(output_store.versions()) < 3
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        (query,) = spark.streams.active
        query.processAllAvailable()
        query.stop()
    expected = run_sql_definition(
        "stream_warehouse_throughput", write_tables(tmp_path / "whole", **TABLES)
    )
    assert_same_rows(future.result(), expected)


@pytest.mark.parametrize(
    "name, table",
    [("stream_demand_upsert", "demand"), ("stream_stock_allocation", "balances")],
)
def test_small_batch_does_not_rewrite_unaffected_rows(
    spark, small_dir, tmp_path, monkeypatch, name, table
):
    monkeypatch.setattr(store, "MERGE_INTERVAL", 2)
    data_dir = shutil.copytree(
        small_dir, tmp_path / "data", ignore=shutil.ignore_patterns("shipments.*")
    )
    data_dir.chmod(0o755)
    (data_dir / "shipments.parquet").mkdir()
    rows = sorted(read_rows(small_dir, "shipments"), key=lambda row: row["seq"])
    for i, batch_rows in enumerate([rows[:-20], rows[-20:-10], rows[-10:]]):
        pq.write_table(
            to_arrow_table("shipments", batch_rows),
            data_dir / f"shipments.parquet/{i}.parquet",
        )
        os.utime(data_dir / f"shipments.parquet/{i}.parquet", (1_700_000_000 + i,) * 2)
    rewritten_counts = []
    original_after = PreparedLots.after
    monkeypatch.setattr(
        PreparedLots,
        "after",
        lambda lots, *args: rewritten_counts.append(lots.rows.count())
        or original_after(lots, *args),
    )
    getattr(streams, name)(
        spark, str(data_dir), f"{tmp_path}/out", pace=Pace(files_per_batch=1)
    )
    initial_count, *delta_counts = (
        version.read(table).count()
        for version in store.Store(spark, tmp_path / "out").versions()
    )
    assert (
        0 < max(delta_counts) < initial_count / 3
        and max(rewritten_counts, default=0) < len(read_rows(small_dir, "stock")) / 3
    )


def test_batch_loads_only_lots_and_links_connected_to_its_demand(spark):
    # Each group of three pools shares a lot; the last pool has no links.
    rows = [
        (n, region, f"S{n}", f"code{n // 3}", 1.0, 5)
        for n in range(301)
        for region in "AB"
    ]
    stock = spark.createDataFrame(
        rows, ["seq", "region", "stock_sku", "scancode", "mrp", "stock"]
    )
    demand = spark.createDataFrame(
        [("A", "S4"), ("B", "S300"), ("A", None)], "region string, stock_sku string"
    )
    loaded_lots = IndexedLots(prepare_lots(stock)).open_to(demand)
    linked_pools = [("A", "S3"), ("A", "S4"), ("A", "S5")]
    assert_same_rows(loaded_lots.links.select(*demand.columns), linked_pools)
    assert_same_rows(
        loaded_lots.rows.select(*demand.columns), [*linked_pools, ("B", "S300")]
    )


def test_null_key_order_lines_are_quarantined_and_excluded_from_state(spark, tmp_path):
    streams.stream_order_status_upsert(
        spark, write_tables(tmp_path / "whole", **TABLES), str(tmp_path / "out")
    )
    null_key_seqs = [
        (row["seq"],)
        for row in TABLES["order_lines"]
        if None in (row["order_id"], row["sku"])
    ]
    assert null_key_seqs
    state = spark.read.format("statestore").load(f"{tmp_path}/out/_checkpoint")
    assert state.count() == state.select("key.*").dropna().count() > 0
    assert "RocksDB" in (tmp_path / "out/_checkpoint/offsets/0").read_text()
    assert_same_rows(
        store.Store(spark, tmp_path / "out").read_appended("quarantine").select("seq"),
        null_key_seqs,
    )


def test_reports_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    source = IncrementalFileSource(tmp_path / "feed", ["report_files"], ordered=False)

    def run_job():
        return streams.stream_report_ingest(
            spark, str(source.folder), str(tmp_path / "out")
        )

    source.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_publish_failure(patch, published=True)
        run_job()
    for part, suffix in [(0, ""), (1, "again"), (2, ""), (2, "again")]:
        source.deliver(part, suffix)
    ingest_log = run_job().collect()
    assert_same_rows(
        ingest_log,
        streams.stream_report_ingest(spark, write_tables(tmp_path / "whole", **TABLES)),
    )

    output_store = store.Store(spark, tmp_path / "out")
    assert output_store.read_appended("shipments").count() == sum(
        row.loaded_rows for row in ingest_log
    )
    assert (
        output_store.read_appended("quarantine").count()
        == sum(row.rejected_rows for row in ingest_log)
        > 0
    )
