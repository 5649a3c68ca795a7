"""Read tables as streams, and publish each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lotledger.sources.tables import SCHEMAS, read_table, table_path
from lotledger.storage.scratch import materialize, scratch_step
from lotledger.storage.store import Store, Version

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# The streaming jobs never evict state, so it must be stored off-heap.
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    Attributes:
        interval: the trigger interval of a long-running job, such as '1 minute'. If None, the job
            processes the available data and stops.
        files_per_batch: the maximum number of files per batch, oldest first. If None, a batch reads all new files.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, config: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream with the declared schema."""
    try:
        schema = read_table(spark, data_dir, name).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # There are no files yet to validate against the declared schema.
        schema = SCHEMAS[name].ddl()
    reader = spark.readStream.schema(schema)
    if config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", config.files_per_batch)
    # A glob pattern allows the table to be either a single file or a directory.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


@dataclass(frozen=True)
class Sink:
    """Output tables and checkpoint of a streaming job. Rerunning the job with the same sink resumes the stream."""

    store: Store
    pace: Pace = AVAILABLE_NOW

    def run(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, Version], None],
        mode: str = "append",
    ) -> None:
        """Call ``write_batch`` with each micro-batch and a new version, and publish the version on success.

        Spark replays the last batch on restart. A batch that was already published is not published again.
        """

        def publish_batch(batch: DataFrame, batch_id: int | str) -> None:
            label = f"batch-{batch_id}"
            if self.store.count() and self.store.latest().label == label:
                # Stateful operators only commit their state once the batch is fully consumed.
                batch.write.format("noop").mode("append").save()
                return
            with scratch_step(self.store.spark), self.store.publish(label) as version:
                write_batch(batch, version)

        if STATE_STORE_SETTING not in self.store.spark.conf.getAll:
            self.store.spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(publish_batch)
            .trigger(**trigger)
        )
        query = writer.option(
            "checkpointLocation", f"{self.store.root}/_checkpoint"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.store.count():
            # No files have arrived yet. Publish an empty batch so that the output tables exist.
            publish_batch(self.store.spark.createDataFrame([], stream.schema), "none")

    def stage(self, batch: DataFrame) -> DataFrame:
        """Materialize a micro-batch so that it can be read repeatedly and joined with adaptive query execution."""
        return materialize(batch, "batch", reader=self.store.spark)
