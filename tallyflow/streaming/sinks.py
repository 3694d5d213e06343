"""Exactly-once streaming sinks: a directory, a keyed aggregate table, or one commit per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallyflow import files
from tallyflow.functions.text import folder_name
from tallyflow.operators.sizing import cached
from tallyflow.schemas import empty_frame
from tallyflow.session import defaults, short_lived_scratch
from tallyflow.streaming.job import Job
from tallyflow.streaming.store import Commit, JobStore

# State grows with key cardinality, so keep it on disk rather than on the heap. Session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_EPOCH = "epoch"
_FOLDER = "folder"
_STAGED = "staged_files"

Step = Callable[[Commit, DataFrame], object]


def run_stream(
    job: Job, writer: DataStreamWriter, checkpoint: str | None = None
) -> None:
    """Run a streaming write with the job's trigger until the input is exhausted or the query is stopped."""
    trigger = (
        {"processingTime": job.interval} if job.interval else {"availableNow": True}
    )
    checkpoint = checkpoint or job.checkpoint
    # A feed produces only one micro-batch per availableNow run.
    while True:
        with defaults(job.spark, _STATE_DEFAULTS):
            query = (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if job.interval or not job.feeds:
            return
        batch_ids = [
            progress["batchId"]
            for progress in query.recentProgress
            if "addBatch" in progress["durationMs"]
        ]
        if not batch_ids or all(
            feed.is_used_up(batch_ids[-1] + 1) for feed in job.feeds.values()
        ):
            return


def append_to_folder(
    job: Job, stream: DataFrame, name: str, checkpoint: str | None = None
) -> DataFrame:
    """Append a stream to `<output>/<name>` using Spark's file sink, and return that directory's rows."""
    path = job.output_path(name)
    run_stream(
        job, stream.writeStream.format("parquet").option("path", path), checkpoint
    )
    return job.spark.read.schema(stream.schema).parquet(path)


def append_to_folders(
    job: Job, stream: DataFrame, name: str, partition_col: str
) -> DataFrame:
    """Append a stream to `<output>/<name>`, partitioned by `partition_col`, and return the rows of all partitions.

    Spark's file sink tracks committed files only at the root, so reading a partition directory would also return
    uncommitted files. This sink stages files and moves them into place after the commit, so any reader can safely
    read a single partition directory.
    """
    path = job.output_path(name)
    output_df = stream.withColumn(_FOLDER, folder_name(col(partition_col)))

    def publish_staged_files(store: JobStore) -> None:
        if _STAGED in store.marks:
            files.move_in(job.spark, job.output_path(store.marks[_STAGED]), path)

    def process_micro_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.marks[_STAGED] = f"_staged/{commit.tag}"
        batch_df.write.partitionBy(_FOLDER).parquet(commit.claim(commit.marks[_STAGED]))
        commit.then(lambda: publish_staged_files(commit.store))

    publish_staged_files(job.store())
    commit_micro_batches(job, output_df, process_micro_batch)
    return job.spark.read.schema(output_df.schema).parquet(path).drop(_FOLDER)


def _make_idempotent_batch_handler(
    store: JobStore, step: Step
) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` function that commits `step` exactly once per micro-batch.

    Spark replays the last micro-batch after a restart. Its epoch ID is committed atomically with its tables, so it
    is reprocessed only if that commit did not complete.
    """

    def commit_epoch(batch_df: DataFrame, epoch_id: int) -> None:
        committed_epoch_id = store.marks.get(_EPOCH, -1)
        if epoch_id < committed_epoch_id:
            raise RuntimeError(
                f"the stream's checkpoint is older than the tables in {store.root}"
            )
        if epoch_id == committed_epoch_id:
            # Already committed, but the batch must still be evaluated for Spark to rebuild its own state.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(), store.commit() as commit:
            commit.marks[_EPOCH] = epoch_id
            step(commit, batch_df)

    return commit_epoch


def commit_micro_batches(
    job: Job, stream: DataFrame, step: Step, output_mode: str = "append"
) -> JobStore:
    """Run `step` on each micro-batch and commit its writes atomically, exactly once."""
    store = job.store()
    if _EPOCH in store.marks and not files.exists(job.spark, job.checkpoint):
        raise FileNotFoundError(
            f"{job.checkpoint} is gone, so there is no telling which input {store.root} holds"
        )
    run_stream(
        job,
        stream.writeStream.outputMode(output_mode).foreachBatch(
            _make_idempotent_batch_handler(store, step)
        ),
    )
    if _EPOCH not in store.marks:
        # No input yet. Run the step on an empty batch so that the job's tables exist for readers.
        with store.commit() as commit:
            step(commit, empty_frame(job.spark, stream.schema))
    return store


def materialize_aggregate(
    job: Job, aggregate_df: DataFrame, name: str, keys: Sequence[str]
) -> DataFrame:
    """Materialize a streaming aggregation as a keyed table, and return that table's rows.

    Spark's state store holds the running values, and only the keys that a micro-batch changed are upserted.
    """
    return commit_micro_batches(
        job, aggregate_df, lambda commit, df: commit.upsert(name, df, keys), "update"
    ).read(name)


def merge_into(
    commit: Commit,
    name: str,
    partial_df: DataFrame,
    keys: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge rows into a keyed table, and return the updated rows for the affected keys.

    `merge` must reduce its input to one row per key, preserve the columns, and be able to re-aggregate its own output.
    """
    if name not in commit.store:
        return commit.upsert(name, merge(partial_df), keys)
    with cached(merge(partial_df)) as updates_df:
        stored_df = commit.store.read(name, matching=updates_df)
        return commit.upsert(name, merge(updates_df.unionByName(stored_df)), keys)
