"""Jobs that route, deduplicate, merge and sample rows."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyflow.functions.chance import is_sampled
from tallyflow.functions.clock import HOUR, shift_timestamp
from tallyflow.functions.text import folder_name, has_text
from tallyflow.operators import classify
from tallyflow.operators.joins import find_distinct_matches, skew_join
from tallyflow.operators.ordering import id_block, max_before
from tallyflow.operators.rows import merge, route
from tallyflow.streaming.batches import Batches, ReplayPolicy, commit_batches
from tallyflow.streaming.job import Job
from tallyflow.streaming.sinks import append_to_folder, append_to_folders
from tallyflow.streaming.store import Commit


def route_by_channel(job: Job) -> DataFrame:
    """Route each sentence to its channel's stream, to 'default' if it has no channel, or to 'rejected' if it is null.

    Reads `sentences`. Appends to one subdirectory of `streams` per output stream.
    """
    channel = col("channel")
    routed = route(
        job.stream("sentences"),
        (col("sentence").isNull(), "rejected"),
        (has_text(channel), channel),
    )
    return append_to_folders(
        job,
        routed.select("stream_id", "sentence_id", "sentence"),
        "streams",
        "stream_id",
    )


def merge_texts(job: Job) -> DataFrame:
    """Merge sentences, requests and messages into one stream of (sentence_id, emitted_at, sentence).

    Reads `sentences`, `word_requests` and `tracked_messages`. Appends to the `merged` directory.
    """
    merged = merge(
        job.stream("sentences").select("sentence_id", "emitted_at", "sentence"),
        job.stream("word_requests").select("request_id", "requested_at", "args"),
        job.stream("tracked_messages").select("msg_id", "created_at", "payload"),
    )
    return append_to_folder(job, merged, "merged")


def log_sample(job: Job, *, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """Log a reproducible random sample of the (word, amount) pairs for inspection.

    Reads `word_deltas`. Appends to the `log` directory.
    """
    in_sample = is_sampled(rate, seed, "delta_id", "txid", "attempt")
    return append_to_folder(job, job.stream("word_deltas").filter(in_sample), "log")


def drop_replays(job: Job) -> DataFrame:
    """Deduplicate sentences, dropping IDs that were already processed.

    Reads `sentences` in batch order. Appends to `kept`. Only the latest batch can be replayed, so `seen_ids`
    retains only that batch's IDs.
    """

    def process_batches(commit: Commit, batches: Batches) -> None:
        seen_ids = commit.store.read("seen_ids", "sentence_id bigint, txid bigint")
        new_rows = commit.append(
            "kept", batches.rows.distinct().join(seen_ids, "sentence_id", "left_anti")
        )
        if batches.last_txid is not None:
            all_ids = seen_ids.union(new_rows.select(seen_ids.columns))
            commit.replace("seen_ids", all_ids.filter(col("txid") == batches.last_txid))

    return commit_batches(
        job, job.stream("sentences"), process_batches, replays=ReplayPolicy.NEWEST
    ).read("kept")


def route_by_lateness(job: Job, *, hours: int = 3) -> DataFrame:
    """Route sentences that are more than `hours` late or have no event time to a separate table.

    Lateness is measured against `clock`, the maximum event time of all earlier batches. Reads `sentences` in batch
    order. Appends each sentence once, with its `clock` and `route`, to either `on_time` or `set_aside`.
    """
    emitted_at = col("emitted_at")
    lateness = (
        when(emitted_at.isNull(), "untimed")
        .when(emitted_at < shift_timestamp(col("clock"), -hours * HOUR), "late")
        .otherwise("on_time")
    )

    def process_batches(commit: Commit, batches: Batches) -> None:
        previous_clock = lit(commit.marks.get("clock")).cast("bigint")
        max_times = batches.rows.groupBy("txid").agg(
            F.max(unix_micros(emitted_at)).alias("latest")
        )
        batch_times = commit.stage(
            "times",
            max_before(
                max_times, [], ["txid"], id_block("txid"), col("latest"), "before"
            ),
        )
        commit.marks["clock"] = batch_times.agg(
            greatest(F.max("latest"), previous_clock)
        ).first()[0]
        clocks = batch_times.select(
            "txid", timestamp_micros(greatest("before", previous_clock)).alias("clock")
        )
        with_clock = find_distinct_matches(
            batches.rows, clocks, lambda left, right: skew_join(left, right, ["txid"])
        )
        target_table = when(col("route") == "on_time", "on_time").otherwise("set_aside")
        commit.append_split(
            ["on_time", "set_aside"],
            with_clock.withColumn("route", lateness),
            target_table,
        )

    store = commit_batches(job, job.stream("sentences"), process_batches, rereads=True)
    return store.read("on_time").union(store.read("set_aside"))


def route_by_model(
    job: Job, *, hold_out_every: int = 5, features: int = classify.FEATURES
) -> DataFrame:
    """Train a channel classifier on labelled sentences and use it to route the unlabelled ones.

    Labelled sentences whose ID is divisible by `hold_out_every` get the `role` 'test' and are held out from
    training to measure accuracy. Reads `sentences`. Saves the model under `models` and predicts with the
    saved copy. Overwrites `predictions` and `routed`, the latter partitioned by predicted channel.
    """
    is_held_out = pmod("sentence_id", lit(hold_out_every)) == 0
    role = (
        when(col("channel").isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    deduplicated = (
        job.table("sentences").select("sentence_id", "channel", "sentence").distinct()
    )
    with job.store().commit() as commit:
        sentences = commit.stage("sentences", deduplicated.withColumn("role", role))
        model = classify.train_router(
            sentences.filter(col("role") == "train"), "sentence", "channel", features
        )
        if model is not None:
            commit.marks["model"] = path = job.output_path(f"models/{commit.tag}")
            model.save(path)
            model = PipelineModel.load(path)
        predictions = commit.replace(
            "predictions",
            classify.predict(sentences, "sentence", model, "predicted_channel"),
        )
        unlabelled = predictions.filter(col("role") == "unlabelled").select(
            "sentence_id",
            "sentence",
            "predicted_channel",
            folder_name(col("predicted_channel")).alias("folder"),
        )
        commit.replace("routed", unlabelled, folders_by=["folder"])
    return predictions
