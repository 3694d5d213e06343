"""Bulk reads and writes against external key-value stores.

Each task opens one connection and batches thousands of keys per call. Keys are strings and values are bytes.
"""

from __future__ import annotations

import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, closing, nullcontext
from dataclasses import dataclass
from typing import Any, Protocol
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from tallyflow import files
from tallyflow.operators.joins import skew_join
from tallyflow.operators.placement import partition_by_expression
from tallyflow.operators.sizing import materialize
from tallyflow.session import shuffle_partitions

KEYS_PER_CALL = 10_000
FOLDER_PREFIX = "folder:"

_ENTRY = pa.schema([("key", pa.string()), ("value", pa.binary())])
_HBASE_PORT = 9090


class KeyValueStore(Protocol):
    """A picklable store client. The connections it opens do not need to be picklable."""

    def connect(self) -> AbstractContextManager[Any]:
        """Open a connection for `get_many` and `put_many`."""

    def get_many(self, connection: Any, keys: Sequence[str]) -> Sequence[bytes | None]:
        """Return the value for each key, or None for missing keys."""

    def put_many(self, connection: Any, entries: Mapping[str, bytes]) -> None:
        """Write all entries durably. A retried task may write them again."""


def _partition_and_sort_by_key(df: DataFrame, store: KeyValueStore) -> DataFrame:
    """Partition by the store's shard function, if any, or by key hash, then sort each partition by key.

    Using the shard function minimizes the number of shards that each task accesses.
    """
    shard = store.shard_of(col("key")) if hasattr(store, "shard_of") else F.hash("key")
    return partition_by_expression(
        df, shuffle_partitions(df.sparkSession), shard
    ).sortWithinPartitions("key")


def _slice_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, batch.num_rows, size)
    )


def put_all(
    store: KeyValueStore, entries_df: DataFrame, keys_per_call: int = KEYS_PER_CALL
) -> None:
    """Write a two-column (key, value) DataFrame to the store. Keys must be unique."""

    def put(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with store.connect() as connection:
            for chunk in _slice_batches(batches, keys_per_call):
                store.put_many(
                    connection,
                    dict(zip(chunk["key"].to_pylist(), chunk["value"].to_pylist())),
                )
        yield from ()

    typed_df = entries_df.toDF("key", "value").withColumn(
        "value", col("value").cast("binary")
    )
    _partition_and_sort_by_key(typed_df, store).mapInArrow(
        put, "key string"
    ).write.format("noop").mode("append").save()


def multi_get(
    store: KeyValueStore, keys: DataFrame, keys_per_call: int = KEYS_PER_CALL
) -> DataFrame:
    """Look up each distinct key in a single-column DataFrame and return (key, value) for those found.

    The result is materialized so that later changes to the store do not affect it.
    """

    def get(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with store.connect() as connection:
            for chunk in _slice_batches(batches, keys_per_call):
                values = pa.array(
                    store.get_many(connection, chunk["key"].to_pylist()), pa.binary()
                )
                yield pa.record_batch([chunk["key"], values], schema=_ENTRY).drop_null()

    distinct_keys_df = _partition_and_sort_by_key(
        keys.toDF("key").dropna().distinct(), store
    )
    return materialize(distinct_keys_df.mapInArrow(get, "key string, value binary"))


def enrich(
    df: DataFrame,
    key: str,
    store: KeyValueStore,
    name: str,
    keys_per_call: int = KEYS_PER_CALL,
) -> DataFrame:
    """Add a binary column `name` with the stored value for each row's `key`, or null if the key is missing."""
    lookup_df = multi_get(store, df.select(key), keys_per_call).toDF(key, name)
    return skew_join(df, lookup_df, [key], "left").select(*df.columns, name)


@dataclass(frozen=True)
class RedisHash:
    """A store backed by a single Redis hash. Requires the `redis` package on the executors."""

    url: str
    name: str

    def connect(self) -> AbstractContextManager[Any]:
        import redis

        return closing(redis.Redis.from_url(self.url))

    def get_many(self, connection: Any, keys: Sequence[str]) -> Sequence[bytes | None]:
        return connection.hmget(self.name, keys)

    def put_many(self, connection: Any, entries: Mapping[str, bytes]) -> None:
        connection.hset(self.name, mapping=entries)


@dataclass(frozen=True)
class HBaseColumn:
    """A store backed by one HBase "family:qualifier" column. Requires the `happybase` package on the executors."""

    host: str
    port: int
    table: str
    column: str

    def connect(self) -> AbstractContextManager[Any]:
        import happybase

        return closing(happybase.Connection(self.host, self.port))

    def get_many(self, connection: Any, keys: Sequence[str]) -> Sequence[bytes | None]:
        column = self.column.encode()
        row_keys = [key.encode() for key in keys]
        rows = dict(connection.table(self.table).rows(row_keys, columns=[column]))
        return [rows.get(row_key, {}).get(column) for row_key in row_keys]

    def put_many(self, connection: Any, entries: Mapping[str, bytes]) -> None:
        with connection.table(self.table).batch(wal=True) as batch:
            for key, value in entries.items():
                batch.put(key.encode(), {self.column.encode(): value})


@dataclass(frozen=True)
class FolderStore:
    """A store backed by Parquet files on shared storage, with one subdirectory per shard. Requires no server.

    Each put appends a sequentially numbered file per affected shard, and the last write for a key wins.
    """

    uri: str
    shards: int

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> FolderStore:
        """Open or create a store. The shard count is fixed at creation to the number of shuffle partitions."""
        metadata_path = f"{folder}/_shards"
        if not files.exists(spark, metadata_path):
            files.write_text_atomically(
                spark, metadata_path, str(shuffle_partitions(spark))
            )
        return cls(
            files.to_uri(spark, folder), int(files.read_text(spark, metadata_path))
        )

    def shard_of(self, key: Column) -> Column:
        return crc32(key.cast("binary")) % self.shards

    def _by_shard(self, keys: Iterable[str]) -> dict[int, list[str]]:
        keys_by_shard = defaultdict(list)
        for key in keys:
            keys_by_shard[zlib.crc32(key.encode()) % self.shards].append(key)
        return keys_by_shard

    def connect(self) -> AbstractContextManager[Any]:
        return nullcontext(files.resolve_arrow_filesystem(self.uri))

    def get_many(self, connection: Any, keys: Sequence[str]) -> Sequence[bytes | None]:
        fs, root = connection
        values_by_key = {}
        for shard, shard_keys in self._by_shard(keys).items():
            # Each call covers a narrow key range, so the range predicate skips most files via min/max statistics.
            key = pc.field("key")
            predicate = (
                (key >= min(shard_keys))
                & (key <= max(shard_keys))
                & key.isin(shard_keys)
            )
            for path in sorted(
                file.path for file in files.list_data_files(fs, f"{root}/{shard}")
            ):
                entries = pq.read_table(
                    path, filesystem=fs, filters=predicate, partitioning=None
                )
                values_by_key.update(
                    zip(entries["key"].to_pylist(), entries["value"].to_pylist())
                )
        return [values_by_key.get(key) for key in keys]

    def put_many(self, connection: Any, entries: Mapping[str, bytes]) -> None:
        fs, root = connection
        for shard, keys in self._by_shard(entries).items():
            sequence_number = len(files.list_data_files(fs, f"{root}/{shard}"))
            with files.publishing(
                fs, f"{root}/{shard}/{sequence_number:09d}-{uuid.uuid4().hex}.parquet"
            ) as file:
                pq.write_table(
                    pa.table([keys, [entries[key] for key in keys]], schema=_ENTRY),
                    file,
                )


def open_store(spark: SparkSession, address: str, name: str) -> KeyValueStore:
    """Return the store at `redis://host:port/db`, `hbase://host:port/table` or `folder:path` (shared storage).

    `name` is the Redis hash or the HBase column.
    """
    url = urlsplit(address)
    if url.scheme in ("redis", "rediss"):
        return RedisHash(address, name)
    if url.scheme == "hbase":
        return HBaseColumn(
            url.hostname, url.port or _HBASE_PORT, url.path.strip("/"), name
        )
    if address.startswith(FOLDER_PREFIX):
        return FolderStore.at(spark, address.removeprefix(FOLDER_PREFIX))
    raise ValueError(
        f"an address starts with redis://, rediss://, hbase:// or {FOLDER_PREFIX}, unlike {address!r}"
    )
