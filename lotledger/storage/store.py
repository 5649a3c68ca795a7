"""Publish a job's tables atomically.

A job writes its tables to directories that are not yet visible to readers, then creates one empty commit marker::

    <root>/_versions/<id>/<table>/...
    <root>/_published/<number>/<id>

Readers resolve versions from the markers, so a failed job leaves the previous version current, and a table
directory never mixes output from two runs. Nothing is overwritten or deleted, and no atomic rename is needed.
Only one job may write to a store at a time.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.concurrency import run_concurrently
from lotledger.operators.relational import keep_last
from lotledger.storage import files
from lotledger.storage.buckets import BUCKET_COLUMN, cluster_by_bucket
from lotledger.storage.scratch import COMPACT_CODEC, new_scratch_path

# A version stores only the changes to an upserted table. Every 16th version compacts the changes of the last 16,
# every 256th those of the last 256, and so on, so readers open few directories and no batch rewrites the table.
MERGE_INTERVAL = 16

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]+")


class NoPublishedVersionError(LookupError):
    """Raised when the store has no published version yet."""


@dataclass(frozen=True)
class Version:
    """A set of tables published together. Its id is ``<number>.<label>.<attempt>``, so ids sort in publish order."""

    store: Store
    id: str

    @property
    def number(self) -> int:
        return int(self.id.split(".")[0])

    @property
    def label(self) -> str:
        return self.id.split(".")[1]

    def path(self, table: str) -> str:
        return f"{self.store.root}/_versions/{self.id}/{table}"

    def has(self, table: str) -> bool:
        return files.exists(self.store.spark, self.path(table))

    def table_paths(self) -> list[str]:
        return [
            self.path(table)
            for table in files.list_names(self.store.spark, self.path(""))
        ]

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(
            json.loads(
                files.read_text(self.store.spark, f"{self.path(table)}/_schema.json")
            )
        )

    def read(self, table: str) -> DataFrame:
        return _read_versions([self], table)

    def write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        rows.write.parquet(
            self.path(table), partitionBy=list(partition_by), compression=COMPACT_CODEC
        )
        files.write_text(
            self.store.spark, f"{self.path(table)}/_schema.json", rows.schema.json()
        )

    def write_all(self, **tables: DataFrame) -> None:
        run_concurrently(
            self.store.spark,
            *[lambda name=name: self.write(name, tables[name]) for name in tables],
        )

    def upsert(self, table: str, changes: DataFrame, keys: Sequence[str]) -> None:
        """Insert or replace one row per key, clustered by the first key. Read with :meth:`Store.read_upserted`."""
        if versions_to_compact := _find_covering_versions(
            self.number - 1, after=self.number - _compaction_span(self.number)
        ):
            previous_changes = self.store._read_changes(
                versions_to_compact, table
            ).withColumn("_new", F.lit(False))
            changes = changes.withColumns({"_file": F.lit(""), "_new": F.lit(True)})
            changes = keep_last(
                previous_changes.unionByName(changes), keys, ["_new", "_file"]
            )
        self.write(table, cluster_by_bucket(changes.drop("_new", "_file"), keys[0]))


class Store:
    """Versioned output of one job. Without a ``root``, uses scratch space that lasts until the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        if not self._version(0):
            return []
        markers = self.spark.read.text(
            files.literal(f"{self.root}/_published"), recursiveFileLookup=True
        )
        return [
            Version(self, uri.rpartition("/")[2])
            for (uri,) in sorted(files.list_input_files(markers).collect())
        ]

    def count(self) -> int:
        """Count the published versions by exponential search, which relies on version numbers being contiguous."""
        upper_bound = 1
        while self._version(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda number: not self._version(number),
        )

    def find(self, label: str) -> Version | None:
        """Return the latest published version with this label, or None."""
        _validate_label(label)
        version_ids = files.list_names(
            self.spark, f"{self.root}/_versions", f"*.{label}.*"
        )
        attempts = [Version(self, version_id) for version_id in version_ids]
        return next(
            (
                attempt
                for attempt in reversed(attempts)
                if self._version(attempt.number) == attempt
            ),
            None,
        )

    @contextmanager
    def publish(self, label: str = "run") -> Iterator[Version]:
        """Yield the next version to write to, and publish it if the block exits without an error."""
        _validate_label(label)
        number = self.count()
        version = Version(self, f"{number:010d}.{label}.{uuid4().hex[:12]}")
        yield version
        if self._version(number):
            raise RuntimeError(f"another job published to {self.root} in the meantime")
        files.write_text(
            self.spark, f"{self.root}/_published/{number:010d}/{version.id}", ""
        )

    def latest(self) -> Version:
        if not (count := self.count()):
            raise NoPublishedVersionError(self.root)
        return self._version(count - 1)

    def read(self, table: str) -> DataFrame:
        """Read the latest snapshot of a table that each version replaces in full."""
        return self.latest().read(table)

    def read_appended(self, table: str) -> DataFrame:
        """Read an append-only table across all published versions."""
        return _read_versions(self.versions() or [self.latest()], table)

    def read_upserted(
        self, table: str, keys: Sequence[str], bucket_filter: Column | None = None
    ) -> DataFrame:
        """Read the latest row per key of an upserted table, optionally pruned with ``build_bucket_filter``."""
        numbers = [0, *_find_covering_versions(self.latest().number, after=0)]
        changes = self._read_changes(numbers, table, bucket_filter)
        return (
            keep_last(changes, keys, ["_file"]) if len(numbers) > 1 else changes
        ).drop("_file")

    def _read_changes(
        self, numbers: Sequence[int], table: str, bucket_filter: Column | None = None
    ) -> DataFrame:
        """Read the rows upserted by the given versions, adding a ``_file`` path column that sorts by version."""
        changes = _read_versions([self._version(number) for number in numbers], table)
        changes = changes if bucket_filter is None else changes.filter(bucket_filter)
        return changes.withColumn("_file", F.col("_metadata.file_path")).drop(
            BUCKET_COLUMN
        )

    def _version(self, number: int) -> Version | None:
        markers = files.list_names(self.spark, f"{self.root}/_published/{number:010d}")
        return Version(self, markers[0]) if markers else None


def _validate_label(label: str) -> None:
    if not _LABEL_PATTERN.fullmatch(label):
        raise ValueError(
            f"a label may hold letters, digits, '_' and '-', got {label!r}"
        )


def _compaction_span(number: int) -> int:
    """Return the number of versions whose changes this version contains, including its own."""
    return (
        MERGE_INTERVAL * _compaction_span(number // MERGE_INTERVAL)
        if number and number % MERGE_INTERVAL == 0
        else 1
    )


def _find_covering_versions(last: int, after: int) -> list[int]:
    """Return the minimal list of version numbers covering all changes in the range ``(after, last]``."""
    return (
        [*_find_covering_versions(last - _compaction_span(last), after), last]
        if last > after
        else []
    )


def _read_versions(versions: Sequence[Version], table: str) -> DataFrame:
    schema = versions[-1].schema(table)
    # Each version has a different base path, which Spark would otherwise reject for a partitioned table.
    reader = (
        versions[-1]
        .store.spark.read.schema(schema)
        .option("ignoreInvalidPartitionPaths", True)
    )
    return reader.parquet(*[version.path(table) for version in versions]).select(
        *schema.names
    )
