"""Tests for physical plan and scratch directory properties that matter on a cluster."""

from __future__ import annotations

from unittest import mock

import pytest

from tallyflow import files, session
from tallyflow.plans import aggregates, delivery, offsets, rows, state, stores, words
from tallyflow.streaming.sinks import commit_micro_batches
from tests.support import (
    write_input_file,
    assert_matches_sql,
    get_physical_plan,
    settings,
)

PURE_TABLE_QUERIES = [
    words.word_count,
    words.broadcast_requests,
    words.top_words_by_channel,
    aggregates.partition_aggregate,
    state.replay_guarantee_audit,
    stores.store_reconciliation,
    offsets.consumer_lag,
    offsets.offset_rewinds,
    offsets.topic_range_replay,
    delivery.delivery_failure_report,
]


@pytest.mark.parametrize("query", PURE_TABLE_QUERIES)
def test_builtin_queries_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert not [
        node
        for node in ("Python", "Arrow", "NestedLoop", "Cartesian", "SinglePartition")
        if node in plan
    ]


@pytest.mark.parametrize(
    "query", [words.split_words, rows.filter_rows, rows.row_provenance]
)
def test_row_transformations_do_not_shuffle(spark, small_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, small_dir))


@pytest.mark.parametrize("query", [words.word_count])
def test_partial_aggregation_runs_before_single_shuffle(spark, small_dir, query):
    _, before_shuffle = get_physical_plan(query(spark, small_dir)).split("Exchange")
    assert "partial_count" in before_shuffle


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir):
    assert "20, Partial" in get_physical_plan(
        words.top_words_by_channel(spark, small_dir)
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (words.live_word_query_job, words.LIVE_WORD_QUERY_JOB_SQL),
        (state.opaque_upsert, state.OPAQUE_UPSERT_SQL),
        (offsets.consumer_lag, offsets.CONSUMER_LAG_SQL),
        (offsets.topic_resume, offsets.TOPIC_RESUME_SQL),
        (offsets.range_coverage_audit, offsets.RANGE_COVERAGE_AUDIT_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_without_auto_broadcast(
    spark, odd_dir, nothing_fits_broadcast, query, sql
):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    with mock.patch.object(
        spark.conf, "get", {"spark.checkpoint.dir": f"{tmp_path}/"}.get
    ):
        scratch_dir = session.create_scratch_dir(spark)
        assert scratch_dir.startswith(
            f"{tmp_path}/tallyflow-"
        ) and scratch_dir != session.create_scratch_dir(spark)


def test_local_session_creates_scratch_dir_without_changing_config(spark):
    assert files.exists(spark, session.create_scratch_dir(spark))
    assert spark.sparkContext.getCheckpointDir() is None or spark.conf.get(
        "spark.checkpoint.dir", None
    )


def test_micro_batch_cleans_up_only_its_own_scratch_dirs(spark, job):
    scratch_dirs = [session.create_scratch_dir(spark)]
    write_input_file(job.input, "sentences", [])
    commit_micro_batches(
        job,
        job.stream("sentences"),
        lambda *_: scratch_dirs.append(session.create_scratch_dir(spark)),
    )
    assert [files.exists(spark, path) for path in scratch_dirs] == [True, False]


def test_cluster_session_requires_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.create_scratch_dir(mock_spark)


def test_defaults_preserve_existing_config_and_are_unset_on_exit(spark):
    with settings(spark, {"test.chosen": "own"}):
        with session.defaults(
            spark, {"test.chosen": "default", "test.open": "default"}
        ):
            assert (spark.conf.get("test.chosen"), spark.conf.get("test.open")) == (
                "own",
                "default",
            )
        assert (spark.conf.get("test.chosen"), spark.conf.get("test.open", None)) == (
            "own",
            None,
        )
