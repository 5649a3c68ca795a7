"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lotledger.session import is_single_process
from lotledger.storage.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Order ids and scancodes are mostly digits, which Spark's default codec compresses poorly.
COMPACT_CODEC = "zstd"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_step_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "step_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, valid until the application or the current step ends."""
    folder = _step_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{purpose}-{uuid4().hex}"


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    parent = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, parent)
    return _application_folders[cache_key]


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[TemporaryFolder]:
    """Write scratch tables created in this context to a dedicated folder, which the caller can remove later."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _step_folder.set(folder)
    try:
        yield folder
    finally:
        _step_folder.reset(token)


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit, so that they don't accumulate in long-running jobs."""
    with scratch_folder(spark) as folder:
        try:
            yield
        finally:
            folder.remove()


def materialize(
    rows: DataFrame,
    purpose: str,
    partition_by: Sequence[str] = (),
    reader: SparkSession | None = None,
    compact: bool = False,
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, using the ``reader`` session if given.

    This truncates lineage like ``checkpoint()``, but downstream reads can still prune columns, and the
    planner sees the actual size of the result when it decides whether to broadcast it.
    ``compact`` uses stronger compression, at the cost of a slightly slower write.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(
        path,
        partitionBy=list(partition_by),
        compression=COMPACT_CODEC if compact else None,
    )
    return spark.read.schema(rows.schema).parquet(path)
