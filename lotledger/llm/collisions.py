"""Find the fingerprints that occur more than once in a corpus.

A text has hundreds of fingerprints and nearly all are unique, so one Spark row each would take several times
the corpus size. They are shuffled as one array per chunk and shard instead, and only collisions become rows.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotledger.llm.arrays import (
    run_start_mask,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts_and_lengths,
)
from lotledger.llm.tasks import CHUNK_SIZE, Columns, chunk_ranges, map_chunks

SHARD_ENTRIES = 400_000
# Per key, a chunk sends at most this many entries plus one to the key's own shard. The rest are salted.
MIN_COLLISION_ENTRIES = 2


class Shards(NamedTuple):
    """A hash partitioning of fingerprints into shards that each fit in one task."""

    number: int

    @classmethod
    def for_entries(cls, spark: SparkSession, expected_entries: int) -> "Shards":
        return cls(
            max(
                spark.sparkContext.defaultParallelism,
                1 + expected_entries // SHARD_ENTRIES,
            )
        )

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Reduce each fingerprint to a key made of its shard id and its low 32 bits.

        At any corpus size, about one key in 10,000 collides by chance. Callers only use keys to generate
        candidates, so this adds a little work without affecting accuracy.
        """
        shard_ids = (fingerprints >> np.uint64(32)).astype(np.int64) % self.number
        return shard_ids << 32 | fingerprints.astype(np.uint32)

    def shared_entries(
        self,
        texts: DataFrame,
        extract_entries: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
        payload_schema: dict[str, str],
    ) -> DataFrame:
        """Return every entry whose ``key`` occurs more than once, along with its payload.

        ``extract_entries`` converts a batch of ``texts`` into 64-bit fingerprints and one array per column of
        ``payload_schema``, which maps column names to types.
        """

        def pack_entries(batch: pa.RecordBatch) -> Columns:
            chunk_entries = [
                extract_entries(batch.slice(*chunk))
                for chunk in chunk_ranges(batch["text"], CHUNK_SIZE // 2)
            ]
            fingerprints, *values = map(np.concatenate, zip(*chunk_entries))
            keys = self.keys(fingerprints)
            group_ids = (keys >> 32) * 2 + _hot_key_surplus(keys)
            order = np.argsort(group_ids, kind="stable")
            starts, lengths = run_starts_and_lengths(run_start_mask(group_ids[order]))
            shard_ids, is_salted = np.divmod(group_ids[order[starts]], 2)
            salt = int(fingerprints.sum()) % self.number
            array_columns = [
                list_array(lengths_to_offsets(lengths), column[order])
                for column in (keys.astype(np.int32), *values)
            ]
            return (
                (shard_ids + is_salted * salt) % self.number,
                shard_ids,
                *array_columns,
            )

        def find_collisions(packed: pa.Table) -> pa.Table:
            low_bits = packed["rest"].combine_chunks()
            shard_ids = np.repeat(
                packed["shard"].to_numpy(), low_bits.value_lengths().to_numpy()
            )
            keys = shard_ids << 32 | low_bits.flatten().to_numpy().view(np.uint32)
            order = np.argsort(keys)
            _, lengths = run_starts_and_lengths(run_start_mask(keys[order]))
            collision_indices = np.sort(order[np.repeat(lengths > 1, lengths)])
            values = {
                name: packed[name].combine_chunks().flatten().take(collision_indices)
                for name in payload_schema
            }
            return pa.table({"key": keys[collision_indices], **values})

        array_fields = ", ".join(
            f"{name} array<{data_type}>" for name, data_type in payload_schema.items()
        )
        packed = map_chunks(
            texts,
            pack_entries,
            f"destination long, shard long, rest array<int>, {array_fields}",
            4 * CHUNK_SIZE,
        )
        fields = ", ".join(
            f"{name} {data_type}" for name, data_type in payload_schema.items()
        )
        return packed.groupBy("destination").applyInArrow(
            find_collisions, f"key long, {fields}"
        )


def _hot_key_surplus(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the hot-key entries that can be salted to any shard to avoid skew.

    At least two entries of a hot key stay unsalted, and at least two are salted to the same destination, so both groups still collide.
    """
    order = np.argsort(keys)
    _, lengths = run_starts_and_lengths(run_start_mask(keys[order]))
    is_surplus = np.zeros(len(keys), bool)
    is_surplus[order] = (
        concat_ranges(0, lengths) >= MIN_COLLISION_ENTRIES
    ) & np.repeat(lengths >= MIN_COLLISION_ENTRIES + 2, lengths)
    return is_surplus
