from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tallyflow.streaming import store as store_module
from tallyflow.streaming.store import ConcurrentWriteError
from tests.support import (
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    stopped_before_commit,
)

KEY_VALUE_SCHEMA = "key string, value int"


def _upsert(store, rows):
    with store.commit() as commit:
        commit.upsert("state", create_df(store.spark, rows, KEY_VALUE_SCHEMA), ["key"])


def test_tables_and_marks_are_committed_atomically(spark, job):
    def commit_value(value):
        with job.store().commit() as commit:
            commit.append("log", create_df(spark, [("a", value)], KEY_VALUE_SCHEMA))
            commit.replace("last", create_df(spark, [("a", value)], KEY_VALUE_SCHEMA))
            commit.marks["value"] = value

    commit_value(1)
    with stopped_before_commit(job):
        commit_value(2)
    assert (collect_sorted_rows(job.store().read("last")), job.store().marks) == (
        [("a", 1)],
        {"value": 1},
    )
    commit_value(3)
    assert collect_sorted_rows(job.store().read("log")) == [("a", 1), ("a", 3)]
    assert collect_sorted_rows(job.store().read("last")) == [("a", 3)]


def test_reads_latest_row_per_key_before_and_after_compaction(job, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_KEYED_PARTS", 4)
    store, expected = job.store(), {}
    for updates in (
        {"a": 9, "b": 9, None: 9},
        {"a": 5},
        {"a": None, None: 1},
        {"c": 0},
        {"b": 2},
    ):
        _upsert(store, updates.items())
        expected.update(updates)
        assert sorted(
            collect_sorted_rows(job.store().read("state")), key=repr
        ) == sorted(expected.items(), key=repr)
    assert len(store.tables["state"].tags) == 2


def test_cleanup_removes_only_current_run_parts_after_grace_period(
    spark, job, monkeypatch
):
    monkeypatch.setattr(store_module, "GRACE_COMMITS", 1)

    def write_part(store):
        with store.commit() as commit:
            commit.replace("last", spark.range(1))
        return Path(store.part_path("last", commit.tag))

    previous_run_part = write_part(job.store())
    store = job.store()
    parts = [write_part(store) for _ in range(3)]
    assert [part.exists() for part in [previous_run_part, *parts]] == [
        True,
        False,
        True,
        True,
    ]
    assert collect_sorted_rows(job.store().read("last")) == [(0,)]


def test_rejects_concurrent_writer(job):
    first_store = job.store()
    second_store = job.store()
    _upsert(first_store, [("a", 1)])
    with pytest.raises(ConcurrentWriteError):
        _upsert(second_store, [("a", 2)])
    assert collect_sorted_rows(job.store().read("state")) == [("a", 1)]


def test_reading_missing_table_raises_unless_schema_is_given(job):
    assert collect_sorted_rows(job.store().read("state", KEY_VALUE_SCHEMA)) == []
    with pytest.raises(KeyError, match="no table 'state'"):
        job.store().read("state")


def test_upsert_rejects_schema_mismatch(spark, job):
    store = job.store()
    _upsert(store, [("a", 1)])
    with pytest.raises(
        ValueError, match="holds struct<key:string,value:int>"
    ), store.commit() as commit:
        commit.upsert("state", spark.range(1), ["id"])


def test_small_batch_lookup_returns_latest_rows_across_all_parts_of_large_table(
    spark, job
):
    store = job.store()
    for version, step in enumerate([1, 2, 4]):
        with store.commit() as commit:
            commit.upsert(
                "state",
                spark.range(0, 20_000, step).withColumn("version", lit(version)),
                ["id"],
            )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert collect_sorted_rows(store.read_for("state", spark.range(-1, 3))) == [
            (0, 2),
            (1, 0),
            (2, 1),
        ]


def test_compacted_table_supports_bucket_pruning_and_further_deletes(
    spark, job, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_KEYED_PARTS", 2)
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 1500)
    store = job.store()
    for ids_df, is_deleted in (
        (spark.range(1000), False),
        (spark.range(5), True),
        (spark.range(6), True),
    ):
        with store.commit() as commit:
            commit.upsert(
                "state",
                ids_df.withColumn(store_module.DELETED, lit(is_deleted)),
                ["id"],
            )
    assert collect_sorted_rows(job.store().read("state")) == [
        (n,) for n in range(6, 1000)
    ]
    matched_df = store.read(
        "state", matching=spark.range(5, 7).select(col("id").cast("int"))
    )
    assert collect_sorted_rows(matched_df) == [(6,)]
    assert store.tables[
        "state"
    ].buckets > 2 and "PartitionFilters: [key_bucket" in get_physical_plan(matched_df)
