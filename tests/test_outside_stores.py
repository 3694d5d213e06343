from __future__ import annotations

import sys
import uuid
from contextlib import nullcontext
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tallyflow.jobs import hash_store, wide_column
from tallyflow.jobs.totals import aggregate_in_store
from tallyflow.sources import stores
from tests.odd_rows import encode_int64
from tests.support import (
    write_input_file,
    create_df,
    collect_sorted_rows,
    sentence,
    settings,
    stopped_before_commit,
)

ENTRIES_SCHEMA = "key string, value binary"


@pytest.fixture
def job(job):
    return replace(job, whole_batches=True)


def _fetch(spark, store, *keys):
    return collect_sorted_rows(
        stores.multi_get(
            store, create_df(spark, [(key,) for key in keys], "key string")
        )
    )


def test_enrich_deduplicates_and_batches_key_lookups(spark, tmp_path):
    class EchoStore:
        def connect(self):
            return nullcontext(tmp_path)

        def get_many(self, log_dir, keys):
            (log_dir / uuid.uuid4().hex).write_text(str(len(keys)))
            return [None if key == "0" else key.encode() for key in keys]

    df = create_df(
        spark, [(None,), *((str(n % 1_000),) for n in range(3_000))], "word string"
    )
    enriched = collect_sorted_rows(
        stores.enrich(df, "word", EchoStore(), "value", keys_per_call=100)
    )
    batch_sizes = [int(log_file.read_text()) for log_file in tmp_path.iterdir()]
    assert (
        sum(batch_sizes) == 1_000 and max(batch_sizes) == 100 and len(batch_sizes) < 20
    )
    assert len(enriched) == 3_001
    assert all(
        value == (None if word in (None, "0") else word.encode())
        for word, value in enriched
    )


def test_folder_store_upserts_and_preserves_sharding_when_reopened(spark, job):
    stores.put_all(
        stores.FolderStore.at(spark, job.output),
        create_df(spark, [("", b""), ("é", b"old")], ENTRIES_SCHEMA),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        reopened = stores.FolderStore.at(spark, job.output)
        stores.put_all(reopened, create_df(spark, [("é", b"new")], ENTRIES_SCHEMA))
        assert _fetch(spark, reopened, "", "é", "unknown") == [("", b""), ("é", b"new")]


def test_service_counts_are_exact_after_partial_write_and_restart(spark, job):
    address = "folder:" + job.output_path("service")
    # An earlier attempt at batch 1 already updated "a"; the entry for "c" is deliberately truncated.
    existing_entries = [("a", b"[1,10]"), ("b", b"[0,20]"), ("c", b"[0,3")]
    stores.put_all(
        stores.open_store(spark, address, "wc"),
        create_df(spark, existing_entries, ENTRIES_SCHEMA),
    )
    write_input_file(
        job.input, "sentences", [sentence(1, "a b c"), sentence(2, "a", txid=2)]
    )
    with stopped_before_commit(job):
        hash_store.count_into_service(job, address=address)
    entries_df = hash_store.count_into_service(job, address=address)
    assert collect_sorted_rows(entries_df) == [
        ("a", "[2,11]"),
        ("b", "[1,21]"),
        ("c", "[1,1]"),
    ]
    assert collect_sorted_rows(job.store().read("quarantine")) == [("c", "[0,3")]


def test_committed_cells_are_written_to_service_after_restart(spark, job):
    address = "folder:" + job.output_path("service")
    write_input_file(
        job.input, "word_deltas", [(1, 1, 1, "a", None), (2, 2, 1, "a", 7)]
    )
    with mock.patch.object(
        stores, "put_all", side_effect=OSError("down")
    ), pytest.raises(StreamingQueryException):
        wide_column.write_and_look_up_in_service(job, address=address)
    result_df = wide_column.write_and_look_up_in_service(job, address=address)
    assert collect_sorted_rows(result_df) == [(2, 1, 2, "a", "count", 7)]
    assert _fetch(spark, stores.open_store(spark, address, "cf:count"), "a") == [
        ("a", encode_int64(7))
    ]


def test_redis_store_uses_bulk_hash_commands(spark):
    redis = mock.Mock()
    store = stores.open_store(spark, "redis://cache.invalid:6379/0", "wc")
    with mock.patch.dict(sys.modules, redis=redis), store.connect() as connection:
        store.put_many(connection, {"a": b"1"})
        store.get_many(connection, ["a", "b"])
    redis.Redis.from_url.assert_called_once_with("redis://cache.invalid:6379/0")
    call = mock.call
    assert connection.mock_calls == [
        call.hset("wc", mapping={"a": b"1"}),
        call.hmget("wc", ["a", "b"]),
        call.close(),
    ]


def test_hbase_store_writes_with_wal_and_reads_by_column(spark):
    happybase = mock.MagicMock()
    store = stores.open_store(spark, "hbase://cells.invalid/words", "cf:count")
    table = happybase.Connection.return_value.table.return_value
    table.rows.return_value = [(b"b", {b"cf:count": b"2"})]
    with mock.patch.dict(
        sys.modules, happybase=happybase
    ), store.connect() as connection:
        store.put_many(connection, {"a": b"1"})
        assert store.get_many(connection, ["a", "b"]) == [None, b"2"]
    happybase.Connection.assert_called_once_with("cells.invalid", 9090)
    table.batch.assert_called_once_with(wal=True)
    table.batch.return_value.__enter__.return_value.put.assert_called_once_with(
        b"a", {b"cf:count": b"1"}
    )
    table.rows.assert_called_once_with([b"a", b"b"], columns=[b"cf:count"])


@pytest.mark.parametrize(
    "address", ["cache.invalid:6379", "reddis://cache.invalid", "/some/folder", ""]
)
def test_open_store_rejects_missing_or_unknown_scheme(spark, address):
    with pytest.raises(ValueError, match="starts with redis://"):
        stores.open_store(spark, address, "wc")


def test_opaque_aggregate_handles_restart_and_replay_with_different_rows(spark, job):
    write_input_file(
        job.input,
        "word_deltas",
        [(1, 1, 1, "old", 2), (2, 2, 1, "old", 9), (3, 2, 1, "new", 5)],
    )
    assert collect_sorted_rows(aggregate_in_store(job).select("word", "value.*")) == [
        ("new", 1, 5),
        ("old", 2, 9),
    ]
    write_input_file(job.input, "word_deltas", [(4, 2, 2, "other", None)])
    with mock.patch.object(stores, "put_all", side_effect=[None, OSError("down")]):
        with pytest.raises(StreamingQueryException):
            aggregate_in_store(job)
    entries_df = aggregate_in_store(job).select(
        "word", "txid", "value.*", "previous.count"
    )
    assert sorted(entries_df.collect()) == [
        ("old", 1, 1, 2, 0),
        ("other", 2, 1, None, 0),
    ]
    assert _fetch(
        spark, stores.FolderStore.at(spark, job.output_path("store")), "new", "old"
    ) == [
        ("new", b"null"),
        ("old", b'{"txid":1,"value":{"count":1,"peak":2},"previous":{"count":0}}'),
    ]


def test_transactional_aggregate_skips_applied_txids_per_composite_key(job):
    for batch_rows in (
        [(1, 1, 1, "a", 2)],
        [(1, 1, 2, "a", 2), (2, 1, 2, "a", 2), (3, 1, 2, "a", 3)],
    ):
        write_input_file(job.input, "word_deltas", batch_rows)
        entries_df = aggregate_in_store(
            job, level="transactional", keys=["word", "amount"]
        )
    assert collect_sorted_rows(entries_df.select("word", "amount", "value.count")) == [
        ("a", 2, 1),
        ("a", 3, 1),
    ]
