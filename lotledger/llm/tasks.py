"""Run NumPy and Arrow code over a text column in bounded chunks, and broadcast size-limited models."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    run_starts_and_lengths,
)

Model = TypeVar("Model")
# One array or list of values for each column of a schema.
Columns = Sequence[pa.Array | np.ndarray | Sequence]

CHUNK_SIZE = 1 << 20
# Fixed per-row overhead counted towards the chunk size, which also bounds the number of rows in a chunk.
ROW_SIZE = 256
MAX_MODEL_BYTES = 256 << 20
# Each Arrow batch sent to Python is buffered several times off-heap. Spark's default limit is 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20


def as_utf8_text(name: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def chunk_ranges(
    values: pa.Array, chunk_size: int = CHUNK_SIZE
) -> Iterable[tuple[int, int]]:
    """Return (start, row count) slices of about ``chunk_size`` bytes or list elements, never splitting a value."""
    lengths = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy() + ROW_SIZE)[:-1]
    return zip(*run_starts_and_lengths(run_start_mask(offsets // chunk_size)))


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns of ``schema``, computed from chunks of ``source``, replacing any columns of the same name."""
    _limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in chunk_ranges(values, chunk_size):
                yield pa.record_batch(
                    list(compute(values.slice(*chunk))), schema=arrow_schema
                ).to_struct_array()
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark doesn't inline it into downstream filters and evaluate it twice.
    compute_udf = F.arrow_udf(process_batches, output_schema).asNondeterministic()
    result_col = temp_column_name()
    columns = {name: F.col(result_col)[name] for name in output_schema.names}
    return (
        df.withColumn(result_col, compute_udf(source))
        .withColumns(columns)
        .drop(result_col)
    )


def map_chunks(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Map each chunk of rows to any number of rows of ``schema``. Chunks are sized by the ``text`` column."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_ranges(batch["text"], chunk_size):
                yield pa.record_batch(
                    list(compute(batch.slice(*chunk))), schema=arrow_schema
                )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size for the rest of the session, unless it is already set explicitly."""
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model after checking its size, and return a getter that deserializes it once per task."""
    serialized = cloudpickle.dumps(model)
    if len(serialized) > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {len(serialized):,} bytes is too large to broadcast; fit it on fewer examples"
        )
    broadcast = spark.sparkContext.broadcast(serialized)
    cache = []

    def get_model() -> Model:
        if not cache:
            cache.append(cloudpickle.loads(broadcast.value))
        return cache[0]

    return get_model


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid4().hex}"


def filter_by_annotation(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the original rows that satisfy ``condition`` on the columns ``annotate`` derives from their text."""
    annotated_df = annotate(docs.select("text", F.struct("*").alias("original")))
    return annotated_df.where(condition).select("original.*")
