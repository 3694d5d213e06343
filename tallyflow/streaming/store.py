"""Transactional storage for a job's output: Parquet tables under one directory, updated by atomic commits.

A micro-batch usually writes several tables, such as state, results and rejected rows, and an interruption must
never leave them inconsistent. Plain Parquet has no transactions, so every write goes to a new directory and a
single manifest file then makes all of them visible::

    <output>/<table>/commit_tag=<tag>/    a part: the rows that one commit wrote to one table
    <output>/_commits/<number>.json       a manifest: the parts of every table as of that commit

Nothing is overwritten. An incomplete write appears in no manifest, so it is never read.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from tallyflow import files
from tallyflow.operators.joins import null_safe_semi_join, null_safe_anti_join
from tallyflow.operators.ranking import latest_per_key
from tallyflow.operators.sizing import fits_broadcast
from tallyflow.schemas import Schema, empty_frame

_log = logging.getLogger(__name__)

_TAG = "commit_tag"

# Optional tombstone column for keyed tables: a row where it is true deletes its key. Hidden from readers.
DELETED = "_deleted"

# A keyed table is compacted into one part once it has this many, which bounds read amplification.
MAX_KEYED_PARTS = 12

# Target bucket size. A compacted part is hash-bucketed on the first key column, so a small batch reads few buckets.
BUCKET_BYTES = 128 << 20
_BUCKET = "key_bucket"

# A superseded part is retained for this many more commits so that in-flight reads can finish.
GRACE_COMMITS = 10


class ConcurrentWriteError(RuntimeError):
    """Another process committed to the same output."""


@dataclass(frozen=True)
class TableMetadata:
    """A table's entry in a commit manifest.

    In a table with `keys`, rows in later parts supersede earlier rows with the same key, and the first part may
    be split into `buckets`.
    """

    schema: dict[str, Any]
    keys: list[str]
    tags: list[str]
    buckets: int = 0

    @property
    def has_deletions(self) -> bool:
        return any(field["name"] == DELETED for field in self.schema["fields"])

    def keys_in(self, df: DataFrame) -> list[str]:
        return [key for key in self.keys if key in df.columns]


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return pmod(xxhash64(keys[0]), lit(buckets))


class JobStore:
    """The committed tables of one job. Supports a single writer process and any number of concurrent readers.

    `marks` holds scalar metadata, such as the last batch ID, that is committed with the tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.marks: dict[str, Any] = {}
        self.tables: dict[str, TableMetadata] = {}
        self._number = self._newest_number()
        self._made: dict[str, files.OwnedPath] = {}
        self._replaced: deque[list[files.OwnedPath]] = deque()
        if self._number:
            manifest = json.loads(
                files.read_text(spark, self._record_path(self._number))
            )
            self.marks = manifest["marks"]
            self.tables = {
                name: TableMetadata(**table)
                for name, table in manifest["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(
        self,
        name: str,
        fallback_schema: Schema | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table's committed rows. If `fallback_schema` is given, a missing table is read as empty.

        If `matching` is given, the result is semi-joined to it on whichever key columns it contains.
        """
        if name not in self.tables:
            if fallback_schema is None:
                raise KeyError(
                    f"{self.root} has no table {name!r}; it has {sorted(self.tables)}"
                )
            return empty_frame(self.spark, fallback_schema)
        table = self.tables[name]
        base_tag, *delta_tags = table.tags

        def load_parts(tags: Sequence[str]) -> DataFrame:
            if table.buckets and tags == [base_tag]:
                df = self._read_buckets(name, matching)
            else:
                df = self.read_parts(name, tags, StructType.fromJson(table.schema))
            return (
                df
                if matching is None
                else null_safe_semi_join(df, matching, table.keys_in(matching))
            )

        if not table.keys or not delta_tags:
            snapshot_df = load_parts(table.tags)
        else:
            # The base part is large, so it is only filtered. Just the delta parts are deduplicated by key.
            changes_df = load_parts(delta_tags)
            latest_df = (
                latest_per_key(changes_df, table.keys, [_TAG])
                if len(delta_tags) > 1
                else changes_df
            )
            snapshot_df = null_safe_anti_join(
                load_parts([base_tag]), changes_df, table.keys
            ).union(latest_df)
        if table.has_deletions:
            snapshot_df = snapshot_df.filter(~col(DELETED))
        return snapshot_df.drop(_TAG, DELETED)

    def _read_buckets(self, name: str, matching: DataFrame | None) -> DataFrame:
        """Read a table's base part, pruning buckets that no key in `matching` hashes to."""
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        key = table.keys[0]
        df = self.read_parts(name, table.tags[:1], schema.add(_BUCKET, "long"))
        if matching is not None and key in matching.columns:
            keys_df = matching.select(col(key).cast(schema[key].dataType))
            bucket_rows = (
                keys_df.select(_bucket(table.keys, table.buckets)).distinct().collect()
            )  # At most one row per bucket.
            df = df.filter(col(_BUCKET).isin([bucket for (bucket,) in bucket_rows]))
        return df.drop(_BUCKET)

    def read_newest(self, name: str) -> DataFrame:
        """Read the rows added by the latest write to a table."""
        table = self.tables[name]
        return self.read_parts(
            name, table.tags[-1:], StructType.fromJson(table.schema)
        ).drop(_TAG)

    def read_for(
        self, name: str, batch_df: DataFrame, fallback_schema: Schema | None = None
    ) -> DataFrame:
        """Read a keyed table for a join with `batch_df`.

        A large table is prefiltered by the batch's keys if they can be broadcast, to avoid shuffling unmatched rows.
        """
        table_df = self.read(name, fallback_schema)
        if name not in self or fits_broadcast(table_df):
            return table_df
        keys_df = batch_df.select(self.tables[name].keys_in(batch_df)).distinct()
        return (
            self.read(name, matching=keys_df) if fits_broadcast(keys_df) else table_df
        )

    def part_path(self, name: str, tag: str) -> str:
        return f"{self.root}/{name}/{_TAG}={tag}"

    def read_parts(
        self, name: str, tags: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read the given parts of a table, including each row's commit tag. Tags sort in commit order."""
        tagged_schema = StructType([*schema.fields, StructField(_TAG, StringType())])
        reader = self.spark.read.schema(tagged_schema).option(
            "basePath", f"{self.root}/{name}"
        )
        df = reader.parquet(*(self.part_path(name, tag) for tag in tags))
        # Spark moves partition columns to the end, so restore the column order.
        return (
            df if df.columns == tagged_schema.names else df.select(tagged_schema.names)
        )

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Open a commit, and publish its writes atomically if the block exits without an error."""
        commit = Commit(self, f"{self._number + 1:012d}-{uuid.uuid4().hex[:12]}")
        yield commit
        self._publish(commit)
        for action in commit.follow_ups:
            action()
        self._remove_replaced()
        self._compact()

    def _record_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:012d}.json"

    def _newest_number(self) -> int:
        name = files.get_last_file_name(self.spark, f"{self.root}/_commits/[0-9]*.json")
        return int(name.removesuffix(".json")) if name else 0

    def _publish(self, commit: Commit) -> None:
        if self._newest_number() != self._number:
            raise ConcurrentWriteError(f"another process has committed to {self.root}")
        manifest = {
            "marks": commit.marks,
            "tables": {name: asdict(table) for name, table in commit.tables.items()},
        }
        manifest_file = files.OwnedPath(self.spark, self._record_path(self._number + 1))
        files.write_text_atomically(
            self.spark, manifest_file.path, json.dumps(manifest)
        )
        self._number, self.tables, self.marks = (
            self._number + 1,
            commit.tables,
            commit.marks,
        )
        self._made.update(
            (owned_path.path, owned_path)
            for owned_path in [manifest_file, *commit.parts]
        )
        _log.info("commit %d of %s: %s", self._number, self.root, self.marks)

    def _remove_replaced(self) -> None:
        """Delete superseded parts and manifests after their grace period, but only those this instance wrote."""
        live_paths = {
            self.part_path(name, tag)
            for name, table in self.tables.items()
            for tag in table.tags
        }
        live_paths.add(self._record_path(self._number))
        self._replaced.append(
            [self._made.pop(path) for path in self._made.keys() - live_paths]
        )
        if len(self._replaced) > GRACE_COMMITS:
            for expired_path in self._replaced.popleft():
                expired_path.remove()

    def _compact(self) -> None:
        tables_to_compact = [
            name
            for name, table in self.tables.items()
            if table.keys and len(table.tags) >= MAX_KEYED_PARTS
        ]
        if tables_to_compact:
            with self.commit() as commit:
                for name in tables_to_compact:
                    sizes = (
                        files.get_total_bytes(self.spark, self.part_path(name, tag))
                        for tag in self.tables[name].tags
                    )
                    commit.compact(name, buckets=sum(sizes) // BUCKET_BYTES)


class Commit:
    """A set of writes that are published atomically, at most one per table.

    Each write runs eagerly and returns a DataFrame over the written files, so later steps reuse the data
    instead of recomputing it. `store` shows the previous snapshot until this commit is published.
    """

    def __init__(self, store: JobStore, tag: str):
        self.store = store
        self.tag = tag
        self.marks = dict(store.marks)
        self.tables = dict(store.tables)
        self.parts: list[files.OwnedPath] = []
        self.follow_ups: list[Callable[[], None]] = []

    def append(
        self, name: str, df: DataFrame, folders_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table, partitioned by the `folders_by` columns."""
        return self._write(name, df, (), folders_by, self._stored_tags(name, df))

    def append_split(self, names: Sequence[str], df: DataFrame, table: Column) -> None:
        """In a single write, append each row to the table named by its `table` value, which must be in `names`."""
        existing_tags = {name: self._stored_tags(name, df) for name in names}
        staging_path = self.claim(f"_split/{self.tag}-{names[0]}")
        df.withColumn("_table", table).write.partitionBy("_table").parquet(staging_path)
        for name in names:
            files.commit_directory(
                self.store.spark,
                f"{staging_path}/_table={name}",
                self.claim(f"{name}/{_TAG}={self.tag}"),
            )
            self.tables[name] = TableMetadata(
                df.schema.jsonValue(), [], [*existing_tags[name], self.tag]
            )

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert rows, replacing stored rows with the same key. `df` must have one row per key."""
        return self._write(name, df, keys, (), self._stored_tags(name, df))

    def replace(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str] = (),
        folders_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's contents with `df`."""
        return self._write(name, df, keys, folders_by, [])

    def compact(self, name: str, buckets: int) -> None:
        """Rewrite a keyed table as one part, hash-partitioned into `buckets` directories if `buckets` > 1."""
        table = self.tables[name]
        df = self.store.read(name)
        if table.has_deletions:
            df = df.withColumn(DELETED, lit(False))
        buckets = buckets if buckets > 1 else 0
        output_df = (
            df.withColumn(_BUCKET, _bucket(table.keys, buckets)) if buckets else df
        )
        self.replace(name, output_df, table.keys, [_BUCKET] if buckets else [])
        self.tables[name] = TableMetadata(table.schema, table.keys, [self.tag], buckets)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result shared by several writes in this commit."""
        return self.replace(f"_{name}", df)

    def claim(self, name: str) -> str:
        """Register a new output directory and return its path. A later commit deletes it unless a table references it."""
        self.parts.append(
            files.OwnedPath(self.store.spark, f"{self.store.root}/{name}")
        )
        return self.parts[-1].path

    def drop(self, name: str) -> None:
        """Remove a table from the manifest if it exists."""
        self.tables.pop(name, None)

    def then(self, action: Callable[[], None]) -> None:
        """Register `action` as a post-commit callback. It is skipped if the job stops between publishing and the call."""
        self.follow_ups.append(action)

    def _stored_tags(self, name: str, new_df: DataFrame) -> list[str]:
        if name not in self.tables:
            return []
        stored_schema = StructType.fromJson(self.tables[name].schema).simpleString()
        if new_df.schema.simpleString() != stored_schema:
            raise ValueError(
                f"table {name!r} holds {stored_schema}, not {new_df.schema.simpleString()}"
            )
        return self.tables[name].tags

    def _write(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        folders_by: Sequence[str],
        existing_tags: list[str],
    ) -> DataFrame:
        part = files.OwnedPath(self.store.spark, self.store.part_path(name, self.tag))
        # Rebalancing avoids many small files per partition, while still spreading a large partition over many tasks.
        output_df = df.hint("rebalance", *map(col, folders_by)) if folders_by else df
        output_df.write.partitionBy(list(folders_by)).parquet(part.path)
        self.parts.append(part)
        self.tables[name] = TableMetadata(
            df.schema.jsonValue(), list(keys), [*existing_tags, self.tag]
        )
        return self.store.read_parts(name, [self.tag], df.schema).drop(_TAG)
