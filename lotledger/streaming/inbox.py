"""Ingest shipment reports from the inbox as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.numbers import sum_where
from lotledger.functions.text import file_name
from lotledger.operators.relational import keep_first, lookup_join
from lotledger.sources.inbox import Inbox, rejected_rows
from lotledger.sources.layouts import SHIPMENTS
from lotledger.sources.tables import Inputs
from lotledger.storage.buckets import build_bucket_filter
from lotledger.storage.store import Version
from lotledger.streaming.runner import Sink


def ingest_shipment_reports(report_files: DataFrame, sink: Sink) -> DataFrame:
    """Load each new shipment file into ``shipments``, ``quarantine`` and ``load_log``, and return the log.

    Files are deduplicated by path, so a redelivered file is not loaded again.
    """

    def write_batch(files: DataFrame, version: Version) -> None:
        files = sink.stage(keep_first(files, ["path"], ["modified_at"]))
        if version.number:
            loaded_files = sink.store.read_upserted(
                "load_log", ["path"], build_bucket_filter(files, "path")
            )
            files = lookup_join(
                files, loaded_files.select("path"), ["path"], "left_anti"
            )
        inbox = Inbox(
            Inputs(files.sparkSession, report_files=files), [SHIPMENTS]
        ).stored()
        records = inbox.records(SHIPMENTS)
        is_rejected = F.col("rejected")
        file_counts = records.groupBy("path").agg(
            F.count_if(~is_rejected).alias("loaded_rows"),
            F.count_if(is_rejected).alias("rejected_rows"),
            sum_where("qty", ~is_rejected).alias("packs"),
        )
        file_statuses = inbox.files.select(
            "path", F.col("problem").isNull().alias("accepted"), "problem"
        )
        version.write_all(
            shipments=records.filter(~is_rejected).select(
                "path", "row_no", *SHIPMENTS.columns
            ),
            quarantine=rejected_rows(records),
        )
        version.upsert(
            "load_log",
            lookup_join(file_statuses, file_counts, ["path"]).fillna(0),
            ["path"],
        )

    sink.run(
        report_files.filter(SHIPMENTS.matches(file_name(F.col("path")))), write_batch
    )
    return sink.store.read_upserted("load_log", ["path"])
