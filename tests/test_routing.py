from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel

from tallyflow import files
from tallyflow.jobs import routing
from tallyflow.operators.classify import train_router
from tallyflow.plans import streams
from tests.support import (
    write_input_file,
    at_hour,
    collect_sorted_rows,
    run_sql,
    sentence,
    stopped_before_commit,
    find_subdirectory_names,
)


def test_each_stream_partition_is_independently_readable(spark, job):
    write_input_file(
        job.input,
        "sentences",
        [sentence(1, "a", channel="news"), sentence(2, ""), sentence(3, None)],
    )
    routing.route_by_channel(job)
    for stream, sentence_id in {"news": 1, "default": 2, "rejected": 3}.items():
        partition_df = spark.read.parquet(job.output_path(f"streams/folder={stream}"))
        assert collect_sorted_rows(partition_df.select("stream_id", "sentence_id")) == [
            (stream, sentence_id)
        ]


@pytest.mark.parametrize(
    ("run", "folder"),
    [(routing.route_by_channel, "streams/folder=news")],
)
def test_partition_output_is_exactly_once_with_failures_before_and_after_commit(
    spark, job, run, folder
):
    write_input_file(
        job.input, "sentences", [sentence(1, "a", channel="news"), sentence(2, "b")]
    )
    run(job)
    write_input_file(job.input, "sentences", [sentence(3, "c", channel="news")])
    with stopped_before_commit(job):
        run(job)
    assert spark.read.parquet(job.output_path(folder)).count() == 1
    with mock.patch.object(files, "move_in", side_effect=[None, OSError("stopped")]):
        with pytest.raises(StreamingQueryException, match="stopped"):
            run(job)
    assert run(job).count() == 3
    assert (
        spark.read.parquet(job.output_path(folder)).count()
        == pq.read_table(job.output_path(folder)).num_rows
        == 2
    )


def test_dedup_state_retains_ids_until_their_batch_cannot_be_replayed(job):
    job = replace(job, whole_batches=True)
    write_input_file(job.input, "sentences", [sentence(1, "a")])
    routing.drop_replays(job)
    write_input_file(
        job.input,
        "sentences",
        [sentence(1, "a"), sentence(2, "a"), sentence(3, "a", txid=2)],
    )
    assert collect_sorted_rows(routing.drop_replays(job).select("sentence_id")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(job.store().read("seen_ids")) == [(3, 2)]


def test_routes_late_and_null_timestamp_rows_to_separate_table(job):
    hour_by_id = {2: 7, 3: 6.99, 4: None}
    second_batch = [
        sentence(sentence_id, "a", txid=2, time=hour and at_hour(hour))
        for sentence_id, hour in hour_by_id.items()
    ]
    write_input_file(
        job.input, "sentences", [sentence(1, "a", time=at_hour(10)), *second_batch]
    )
    routing.route_by_lateness(replace(job, whole_batches=True))
    assert collect_sorted_rows(job.store().read("on_time").select("sentence_id")) == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        job.store().read("set_aside").select("sentence_id", "route")
    ) == [(3, "late"), (4, "untimed")]


def test_sample_has_expected_size_and_is_independent_of_batching(
    spark, job, medium_dir
):
    rows = [
        tuple(row.values())
        for row in run_sql("FROM word_deltas", medium_dir).to_pylist()
    ]
    sample = collect_sorted_rows(streams.sampled_log_sink(spark, medium_dir))
    assert set(sample) <= set(rows)
    assert abs(len(sample) - len(rows) / 100) <= 0.5 * math.sqrt(len(rows)) + 3
    for start in range(2):
        write_input_file(job.input, "word_deltas", rows[start::2])
    assert (
        collect_sorted_rows(routing.log_sample(replace(job, files_per_trigger=1)))
        == sample
    )


def test_model_beats_majority_class_baseline_on_held_out_rows(spark, medium_dir):
    labels = {
        row["sentence_id"]: row["channel"]
        for row in run_sql("FROM sentences", medium_dir).to_pylist()
    }
    predictions = collect_sorted_rows(
        streams.learned_channel_routing(spark, medium_dir)
    )
    held_out = [
        (labels[sentence_id], predicted)
        for sentence_id, role, predicted in predictions
        if role == "test"
    ]
    correct_count = sum(label == predicted for label, predicted in held_out)
    majority_class_count = max(Counter(label for label, _ in held_out).values())
    assert len(predictions) == len(labels)
    assert (correct_count - majority_class_count) / len(held_out) >= 0.15


def test_held_out_labels_are_not_learned_and_unlabelled_rows_are_routed(job):
    labelled = [
        (1, "goal match", "sport"),
        (2, "goal", "sport"),
        (3, "price", "market"),
        (5, "price", "held out"),
    ]
    unlabelled = [(6, "Price!", None), (7, None, None), (8, "", None)]
    write_input_file(
        job.input,
        "sentences",
        [sentence(n, text, channel=label) for n, text, label in labelled + unlabelled],
    )
    predictions = dict(
        collect_sorted_rows(
            routing.route_by_model(job).select("sentence_id", "predicted_channel")
        )
    )
    assert [predictions[sentence_id] for sentence_id in (5, 6, 7, 8)] == [
        "market",
        "market",
        "sport",
        "sport",
    ]
    assert find_subdirectory_names(job.output_path("routed"), "folder=*") == {
        "folder=market",
        "folder=sport",
    }
    assert PipelineModel.load(job.store().marks["model"]).stages


def test_predictions_are_null_without_training_rows(job):
    write_input_file(
        job.input, "sentences", [sentence(1, "a"), sentence(5, "a", channel="news")]
    )
    predictions_df = routing.route_by_model(job).select("role", "predicted_channel")
    assert collect_sorted_rows(predictions_df) == [("test", None), ("unlabelled", None)]


def test_train_router_uses_requested_feature_count_or_raises(spark):
    training_df = spark.range(200).selectExpr(
        "string(id) AS label", "concat('word', id) AS text"
    )
    assert (
        train_router(training_df, "text", "label", features=512)
        .stages[1]
        .getNumFeatures()
        == 512
    )
    with pytest.raises(ValueError, match="200 labels leave room"):
        train_router(training_df, "text", "label")
