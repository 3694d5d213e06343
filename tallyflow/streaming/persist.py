"""Batch persistence through a user-supplied writer, where a replay supersedes the failed write."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyflow import files
from tallyflow.operators.joins import skew_join
from tallyflow.operators.sizing import materialize_for_join
from tallyflow.operators.state import filter_final_attempts
from tallyflow.schemas import empty_frame
from tallyflow.streaming.batches import (
    BY_DELIVERY,
    Batches,
    ReplayPolicy,
    commit_batches,
)
from tallyflow.streaming.job import Job
from tallyflow.streaming.store import Commit, JobStore

_RECEIPT_SCHEMA = pa.schema([("txid", pa.int64()), ("receipt", pa.string())])


class PartitionWriter:
    """Base class for user-supplied batch sinks. Must be picklable because `write` runs on executors."""

    def begin(self, first_txid: int, last_txid: int) -> None:
        """Called once before any partition of these batches is written."""

    def write(self, txid: int, record_batches: Iterator[pa.RecordBatch]) -> str:
        """Write one partition of one batch and return a receipt that identifies the output.

        Tasks may be retried and batches replayed, so a write is valid only once its receipt is committed.
        """
        raise NotImplementedError

    def commit(self, first_txid: int, last_txid: int) -> None:
        """Called once after all partitions of these batches are written. A restart may replay the batches."""


def _split_by_txid(
    record_batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in record_batches:
        runs, start = pc.run_end_encode(batch["txid"]), 0
        for txid, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield txid, batch.slice(start, end - start)
            start = end


def _write_partitions(df: DataFrame, writer: PartitionWriter) -> DataFrame:
    def write_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for txid, slices in groupby(_split_by_txid(record_batches), key=itemgetter(0)):
            receipt = writer.write(txid, map(itemgetter(1), slices))
            yield pa.record_batch([[txid], [receipt]], schema=_RECEIPT_SCHEMA)

    # Rebalancing keeps a small batch in one partition and spreads a large one over many.
    sorted_df = df.hint("rebalance", col("txid")).sortWithinPartitions("txid")
    return sorted_df.mapInArrow(write_partition, "txid bigint, receipt string")


def persist_batches(job: Job, stream: DataFrame, writer: PartitionWriter) -> JobStore:
    """Write each partition of every batch's final attempt with `writer`, and record one commit per batch."""

    def process_batches(commit: Commit, batches: Batches) -> None:
        has_rows = batches.last_txid is not None
        if has_rows:
            writer.begin(batches.first_txid, batches.last_txid)
        written_df = _write_partitions(
            filter_final_attempts(batches.rows), writer
        ).withColumn("write_id", lit(commit.tag))
        receipts_df = commit.append("receipts", written_df)
        commit.upsert(
            "batch_commits", receipts_df.select("txid", "write_id").distinct(), ["txid"]
        )
        if has_rows:
            writer.commit(batches.first_txid, batches.last_txid)

    return commit_batches(job, stream, process_batches, BY_DELIVERY, ReplayPolicy.EXACT)


def committed_receipts(store: JobStore) -> DataFrame:
    """Return the (txid, receipt) rows of the latest completed write of each batch."""
    receipts_df = store.read("receipts").join(
        store.read("batch_commits"), ["txid", "write_id"], "left_semi"
    )
    return receipts_df.drop("write_id")


@dataclass(frozen=True)
class ParquetFolderWriter(PartitionWriter):
    """Writes each partition to its own Parquet file and returns the file name as the receipt."""

    uri: str

    def write(self, txid: int, record_batches: Iterator[pa.RecordBatch]) -> str:
        fs, directory = files.resolve_arrow_filesystem(self.uri)
        file_name = f"batch-{txid}-{uuid.uuid4().hex}.parquet"
        first_batch = next(record_batches)
        with files.publishing(fs, f"{directory}/{file_name}") as file, pq.ParquetWriter(
            file, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], record_batches):
                writer.write_batch(batch)
        return file_name


def read_persisted(
    store: JobStore, writer: ParquetFolderWriter, schema: StructType
) -> DataFrame:
    """Read the writer's output, keeping only rows from committed files."""
    directory = files.from_uri(writer.uri)
    if not files.exists(store.spark, directory):
        return empty_frame(store.spark, schema)
    df = (
        store.spark.read.schema(schema)
        .parquet(directory)
        .withColumn("receipt", col("_metadata.file_name"))
    )
    receipts_df = materialize_for_join(committed_receipts(store).select("receipt"))
    return skew_join(df, receipts_df, ["receipt"]).drop("receipt")
