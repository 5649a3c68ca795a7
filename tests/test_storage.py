from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lotledger.concurrency import run_concurrently
from lotledger.storage import files
from lotledger.storage import store as store_module
from lotledger.storage.scratch import (
    materialize,
    new_scratch_path,
    scratch_step,
    shared_folder,
)
from lotledger.storage.store import NoPublishedVersionError, Store
from tests.support import assert_same_rows


def test_unpublished_version_is_not_visible(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(NoPublishedVersionError):
        store.read("numbers")
    with store.publish() as version:
        version.write("numbers", spark.range(2))
    with pytest.raises(Exception, match="no space"), store.publish() as version:
        version.write_all(
            numbers=spark.range(5),
            other=spark.sql("SELECT CAST(raise_error('no space') AS INT) AS id"),
        )
    assert_same_rows(store.read("numbers"), [(0,), (1,)])
    with store.publish() as version:
        version.write("numbers", spark.range(1))
    assert_same_rows(store.read("numbers"), [(0,)])
    assert_same_rows(store.read_appended("numbers"), [(0,), (1,), (0,)])


def test_compaction_preserves_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_INTERVAL", 2)
    store, expected = Store(spark, tmp_path), {}
    for i in range(10):
        changes = {f"key{i}": i, None: -i} if i != 4 else {}
        with store.publish() as version:
            version.upsert(
                "table",
                spark.createDataFrame(changes.items(), "key string, value int"),
                ["key"],
            )
        expected |= changes
        assert_same_rows(store.read_upserted("table", ["key"]), expected.items())


def test_output_directories_are_isolated_per_run(spark, tmp_path):
    store = Store(spark, tmp_path)
    for run in range(3):
        with suppress(OSError), store.publish() as version:
            version.write(
                "report",
                spark.range(2).withColumn("run", F.lit(run)),
                partition_by=["id"],
            )
            if run == 2:
                raise OSError("stopped for the test")
    assert {row.run for row in store.read("report").collect()} == {1}
    for report_dir in tmp_path.rglob("report"):
        assert spark.read.parquet(str(report_dir)).select("run").distinct().count() == 1


def test_latest_version_lookup_avoids_full_listing(spark, tmp_path, monkeypatch):
    for i in range(1_000):
        (tmp_path / f"_published/{i:010d}").mkdir(parents=True)
        (tmp_path / f"_published/{i:010d}/{i:010d}.batch.0").touch()
    listings = []
    original_list_names = files.list_names
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: listings.append(original_list_names(*args)) or listings[-1],
    )
    assert Store(spark, tmp_path).latest().number == 999
    assert len(listings) < 25 and max(map(len, listings)) == 1


def test_publish_detects_concurrent_writer(spark, tmp_path):
    with pytest.raises(RuntimeError, match="another job"), Store(
        spark, tmp_path
    ).publish("slow"):
        with Store(spark, tmp_path).publish("fast"):
            pass
    assert [version.label for version in Store(spark, tmp_path).versions()] == ["fast"]


def test_publish_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError), Store(spark, tmp_path).publish("../elsewhere"):
        pass


def test_scratch_step_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "kept")
    with scratch_step(spark):
        (path,) = run_concurrently(spark, lambda: new_scratch_path(spark, "inner"))
        spark.range(1).write.parquet(path)
        assert path.startswith(shared_folder(spark))
    assert not Path(path).exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_mock_session(conf: dict) -> SimpleNamespace:
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        shared_folder(make_mock_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session({}))
