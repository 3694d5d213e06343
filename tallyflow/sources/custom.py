"""Read a user-defined source as a parallel, resumable stream."""

from __future__ import annotations

import math
import pickle
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow import files


class Source(Protocol):
    """A user-defined source made up of an append-only set of splits.

    A split is any hashable, picklable description of rows that one task can read, and must yield the same rows on
    every read. Splits are processed in discovery order, regardless of their position in the list.
    """

    schema: StructType

    def splits(self) -> Sequence[Any]:
        """Return all splits so far, oldest first."""

    def open(self, split: Any) -> Any:
        """Open a split and return a handle for `read` and `close`."""

    def read(self, handle: Any) -> Iterator[tuple | pa.RecordBatch]:
        """Yield the split's rows as tuples or Arrow batches. Arrow batches are much faster."""

    def close(self, handle: Any) -> None:
        """Release a handle. Called even if the read fails."""

    def acknowledge(self, count: int) -> None:
        """Mark the first `count` splits served as processed; they will not be read again. Must be idempotent."""

    def fail(self, splits: Sequence[Any]) -> None:
        """Handle a failed batch, whose splits will be retried. Implementing this method is optional."""


class SplitJournal:
    """An append-only log of the splits admitted to a stream. Offsets count logged splits, so they are stable.

    Each journal entry is a separate file named after its end offset.
    """

    def __init__(self, uri: str):
        self._uri = uri
        self.splits: list[Any] = []
        self.newest: list[Any] = []

    def catch_up(self) -> None:
        """Load the journal entries that this instance has not read yet."""
        fs, directory = files.resolve_arrow_filesystem(self._uri)
        for file in sorted(
            files.list_data_files(fs, directory), key=lambda file: file.path
        ):
            if int(file.base_name) > len(self.splits):
                with fs.open_input_stream(file.path) as entry:
                    self.newest = pickle.loads(entry.read())
                self.splits += self.newest

    def admit(self, available_splits: Sequence[Any], limit: int | None) -> None:
        """Append up to `limit` splits that are not already in the journal."""
        self.catch_up()
        known_splits = set(self.splits)
        if new_splits := [
            split for split in available_splits if split not in known_splits
        ][:limit]:
            fs, directory = files.resolve_arrow_filesystem(self._uri)
            with files.publishing(
                fs, f"{directory}/{len(self.splits) + len(new_splits):012d}"
            ) as entry:
                entry.write(cloudpickle.dumps(new_splits))
            self.catch_up()


class _SourceReader(DataSourceStreamReader):
    def __init__(self, source: Source, splits_per_batch: int | None, journal_uri: str):
        self._source = source
        self._splits_per_batch = splits_per_batch
        self._journal = SplitJournal(journal_uri)

    def initialOffset(self) -> dict:
        return {"splits": 0}

    def latestOffset(self) -> dict:
        self._journal.admit(self._source.splits(), self._splits_per_batch)
        return {"splits": len(self._journal.splits)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self._journal.catch_up()
        return [
            InputPartition(split)
            for split in self._journal.splits[start["splits"] : end["splits"]]
        ]

    def read(
        self, partition: InputPartition | None
    ) -> Iterator[tuple | pa.RecordBatch]:
        if partition is None:  # The batch has no splits
            return
        handle = self._source.open(partition.value)
        try:
            yield from self._source.read(handle)
        finally:
            self._source.close(handle)

    def commit(self, end: dict) -> None:
        self._source.acknowledge(end["splits"])


def stream_source(
    spark: SparkSession,
    source: Source,
    journal_dir: str,
    splits_per_batch: int | None = None,
) -> DataFrame:
    """Read a user-defined source as a stream. On restart, Spark rereads the splits of an unfinished batch.

    `journal_dir` is tied to the stream's checkpoint and must stay the same across restarts.
    """
    reader = _SourceReader(source, splits_per_batch, files.to_uri(spark, journal_dir))
    format_name = f"tallyflow_{uuid.uuid4().hex}"

    class CustomDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return reader

    spark.dataSource.register(CustomDataSource)
    return spark.readStream.format(format_name).schema(source.schema).load()


@dataclass(frozen=True)
class ParquetSource:
    """A `Source` over a Parquet file or an append-only directory. Each file's rows are divided evenly into splits."""

    uri: str
    schema: StructType
    split_bytes: int = 128 * 1024 * 1024

    def splits(self) -> list[tuple[str, int, int]]:
        fs, path = files.resolve_arrow_filesystem(self.uri)
        splits = []
        for file in sorted(
            files.list_data_files(fs, path), key=lambda file: (file.mtime_ns, file.path)
        ):
            num_splits = math.ceil(file.size / self.split_bytes)
            splits += [
                (file.path, split_index, num_splits)
                for split_index in range(num_splits)
            ]
        return splits

    def open(self, split: tuple[str, int, int]) -> tuple[pq.ParquetFile, int, int]:
        path, split_index, num_splits = split
        fs, _ = files.resolve_arrow_filesystem(self.uri)
        file = pq.ParquetFile(path, filesystem=fs, coerce_int96_timestamp_unit="us")
        num_rows = file.metadata.num_rows
        return (
            file,
            num_rows * split_index // num_splits,
            num_rows * (split_index + 1) // num_splits,
        )

    def read(self, handle: tuple[pq.ParquetFile, int, int]) -> Iterator[pa.RecordBatch]:
        file, start, end = handle
        for row_group in range(file.num_row_groups):
            num_rows = file.metadata.row_group(row_group).num_rows
            lower, upper = max(start, 0), min(end, num_rows)
            if lower < upper:
                table = file.read_row_group(
                    row_group, self.schema.names, use_threads=False
                ).slice(lower, upper - lower)
                yield from table.cast(to_arrow_schema(self.schema)).to_batches()
            start, end = start - num_rows, end - num_rows

    def close(self, handle: tuple[pq.ParquetFile, int, int]) -> None:
        handle[0].close()

    def acknowledge(self, count: int) -> None:
        """Do nothing, since processed files are left in place."""
