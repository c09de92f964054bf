"""Sum billions of small integer records by key without shuffling each one as a Spark row.

Each task sorts and pre-aggregates its records, then emits one compressed block per destination. With very
many shards these blocks would be tiny, so the shuffle is done in multiple hops, each routing records to a
narrower range of shards. Routing depends only on a record's key and input partition, so it is
deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from geoevents.llm.arrays import (
    group_indices_by_label,
    lengths_to_offsets,
    argsort_with_run_starts,
)
from geoevents.llm.hash_arrays import as_matrix, compress_records, decompress_records

SHARD_BLOCK_SCHEMA = "shard int, block binary"
RECORDS_AT_ONCE = 2**21
MAX_DESTINATIONS = 512


@dataclass(frozen=True)
class CountShuffle:
    """Shuffles records to their shards. Records are matrices with `keys` key fields, then `amounts` value fields."""

    keys: int
    amounts: int
    shards: int
    shard_of: Callable[[np.ndarray], np.ndarray]

    def send(
        self, record_chunks: Iterable[np.ndarray], hop: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Partition, pre-aggregate and compress records into `SHARD_BLOCK_SCHEMA` rows. Must run inside a task."""
        range_width = self._range_widths()[hop]
        partition_id = TaskContext.get().partitionId()
        for records in _buffer_records(record_chunks):
            for range_id, indices in group_indices_by_label(
                self.shard_of(records[: self.keys]) // range_width
            ):
                target_shards = range(
                    range_id * range_width,
                    min((range_id + 1) * range_width, self.shards),
                )
                aggregated = self._added_up([records.take(indices, axis=1)])
                yield make_shard_block(
                    target_shards[partition_id % len(target_shards)],
                    compress_records(aggregated),
                )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Shuffle blocks from `send` into one partition per shard, adding a null block so every shard is processed."""
        for hop in range(1, len(self._range_widths())):
            blocks = blocks.repartitionById(self.shards, "shard").mapInArrow(
                partial(self._relay, hop), SHARD_BLOCK_SCHEMA
            )
        placeholder_blocks = blocks.sparkSession.range(0, self.shards, 1, 1).selectExpr(
            "int(id)", "binary(NULL)"
        )
        return blocks.union(placeholder_blocks).repartitionById(self.shards, "shard")

    def per_shard(
        self,
        shuffled_blocks: DataFrame,
        func: Callable[[int, np.ndarray], Iterable[pa.RecordBatch]],
    ) -> DataFrame:
        """Apply `func` to each shard's ID and aggregated records. It must produce `SHARD_BLOCK_SCHEMA` rows."""

        def aggregate_shard(
            shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            acc = [np.empty((self.keys + self.amounts, 0), np.uint32)]
            for records in _buffer_records(_unpack_blocks(batches)):
                acc = [self._added_up([acc.pop(), records])]
            yield from func(shard[0].as_py(), acc.pop())

        return shuffled_blocks.groupBy("shard").applyInArrow(
            aggregate_shard, SHARD_BLOCK_SCHEMA
        )

    def _range_widths(self) -> list[int]:
        """Return the number of shards per destination range at each hop."""
        num_hops = max(math.ceil(math.log(self.shards, MAX_DESTINATIONS)), 1)
        return [
            math.ceil(self.shards ** (1 / num_hops)) ** remaining_hops
            for remaining_hops in reversed(range(num_hops))
        ]

    def _relay(
        self, hop: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return self.send(_unpack_blocks(batches), hop)

    def _added_up(self, record_chunks: list[np.ndarray]) -> np.ndarray:
        """Sort records by key and sum the value fields for each key."""
        records = np.concatenate(record_chunks, axis=1)
        keys, values = np.split(records, [self.keys])
        order, starts = argsort_with_run_starts(keys)
        sums = [
            np.diff(lengths_to_offsets(field[order])[np.append(starts, len(order))])
            for field in values
        ]
        return as_matrix([*keys.take(order[starts], axis=1), *sums])


def make_shard_block(shard: int, payload: bytes) -> pa.RecordBatch:
    return pa.record_batch({"shard": np.int32([shard]), "block": [payload]})


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        decompress_records(block.as_py())
        for batch in batches
        for block in batch["block"].drop_null()
    )


def _buffer_records(record_chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer records into batches large enough to aggregate efficiently but small enough to fit in memory."""
    buffer, num_buffered = [], 0
    for chunk in record_chunks:
        buffer.append(chunk)
        num_buffered += chunk.shape[1]
        if num_buffered >= RECORDS_AT_ONCE:
            records = np.concatenate(buffer, axis=1)
            buffer = []
            num_buffered = 0
            yield records
    if buffer:
        records = np.concatenate(buffer, axis=1)
        buffer = []
        yield records
