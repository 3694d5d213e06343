"""Shuffle large numbers of small records as compressed columnar blocks.

One Spark row per token would take several times the space of the text. Instead, each task sorts its records by `shard`
and emits one Parquet block per destination. With more shards than `fan_out`, blocks would become too small, so the
records are shuffled in multiple hops, each of which narrows the range of destinations by a factor of `fan_out`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyflow.llm.batches import coalesce_tables, find_run_bounds
from tallyflow.schemas import Schema
from tallyflow.session import shuffle_partitions

BLOCK_SCHEMA = "lane int, block binary"

# Use one task per shard, capped at this multiple of the shuffle partition count.
_TASKS_PER_PARTITION = 16

ShardConsumer = Callable[[int, Iterator[pa.Table]], Iterable[pa.RecordBatch]]


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_table(block: pa.Scalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(block.as_buffer())).read(use_threads=False)


@dataclass(frozen=True)
class ShardRouter:
    """Routes records to `shards` destinations. Tasks `pack` them into `BLOCK_SCHEMA` rows, which `deliver` shuffles."""

    shards: int
    fan_out: int = 256

    @property
    def _hops(self) -> int:
        return next(hops for hops in range(1, 64) if self.fan_out**hops >= self.shards)

    def pack(self, records: pa.Table, hop: int = 0) -> pa.RecordBatch:
        """Serialize records into blocks by their integer `shard` column, preserving order within each block."""
        lanes = records["shard"].to_numpy() // self.fan_out ** (self._hops - 1 - hop)
        if (lanes[1:] < lanes[:-1]).any():
            order = np.argsort(lanes, kind="stable")
            records, lanes = records.take(order), lanes[order]
        bounds = find_run_bounds(lanes)
        blocks = pa.array(
            [_serialize_table(records[start:end]) for start, end in pairwise(bounds)],
            pa.binary(),
        )
        return pa.record_batch(
            {"lane": pa.array(lanes[bounds[:-1]], pa.int32()), "block": blocks}
        )

    def deliver(
        self,
        blocks: DataFrame,
        consume: ShardConsumer,
        schema: Schema,
        divisible: bool = False,
    ) -> DataFrame:
        """Stream the blocks of each shard through `consume(shard, tables)`, which yields batches matching `schema`.

        If `divisible` is true, adaptive query execution (AQE) may split a large shard's blocks across multiple calls.
        """
        for hop in range(1, self._hops):
            blocks = self._per_lane(
                blocks, partial(self._pass_on, hop), BLOCK_SCHEMA, divisible=True
            )
        return self._per_lane(blocks, consume, schema, divisible)

    def _pass_on(
        self, hop: int, _: int, tables: Iterator[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        return (
            self.pack(records, hop)
            for records in coalesce_tables(tables, 1024 * self.fan_out)
        )

    def _per_lane(
        self, blocks: DataFrame, consume: ShardConsumer, schema: Schema, divisible: bool
    ) -> DataFrame:
        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["lane"].to_pylist(), batch["block"])
            )
            for lane, lane_rows in groupby(rows, key=itemgetter(0)):
                yield from consume(
                    lane, (_deserialize_table(block) for _, block in lane_rows)
                )

        num_tasks = min(
            self.shards, _TASKS_PER_PARTITION * shuffle_partitions(blocks.sparkSession)
        )
        shuffled = (
            blocks.hint("rebalance", col("lane"))
            if divisible
            else blocks.repartitionById(num_tasks, "lane")
        )
        return shuffled.sortWithinPartitions("lane").mapInArrow(
            process_partition, schema
        )
