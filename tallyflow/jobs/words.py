"""Jobs that count the words in a sentence stream and answer requests from the counts."""

from __future__ import annotations

import pkgutil
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyflow.operators import words
from tallyflow.operators.sizing import materialize
from tallyflow.operators.state import filter_final_attempts
from tallyflow.operators.words import COUNTS_SCHEMA
from tallyflow.streaming import feeds
from tallyflow.streaming.batches import Batches, last_applied_txid, commit_batches
from tallyflow.streaming.job import Feed, Job
from tallyflow.streaming.join import Side, join_streams
from tallyflow.streaming.sinks import commit_micro_batches
from tallyflow.streaming.store import Commit

_ANSWERS_SCHEMA = "request_id bigint, sum bigint"
_REQUEST_FIELDS = ["request_id", "seen_txid", "args"]


def _upsert_word_counts(commit: Commit, sentences: DataFrame) -> DataFrame:
    batch_counts = words.count_words(sentences, "sentence")
    stored_counts = commit.store.read_for("counts", batch_counts, COUNTS_SCHEMA)
    return commit.upsert(
        "counts", words.merge_counts(stored_counts, batch_counts), ["word"]
    )


def create_sentence_feed(
    job: Job,
    source: str,
    passes: int | None = None,
    batch_size: int = 3,
    seed: int = 42,
) -> Feed:
    """Create a sentence feed from the named source.

    'replay' cycles through the `sentences` table and 'random' samples from it. Both emit `passes` times its row count,
    or run indefinitely if `passes` is None. 'table' reads it once through a Python source. Any other name is the
    `module:function` path of a custom `Source` factory.
    """
    if source == "table":
        return feeds.source_feed(
            job,
            feeds.table_source(job, "sentences", ["sentence_id", "txid", "sentence"]),
        )
    if source not in ("replay", "random"):
        return feeds.source_feed(job, pkgutil.resolve_name(source)())
    sentences = job.table("sentences").select("sentence_id", "sentence")
    if source == "replay":
        return feeds.replay_feed(sentences, ["sentence_id"], batch_size, passes)
    return feeds.random_feed(
        sentences,
        ["sentence_id"],
        seed,
        None if passes is None else passes * sentences.count(),
    )


def count_from_source(
    job: Job,
    *,
    source: str,
    text: str = "sentence",
    passes: int | None = None,
    batch_size: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Incrementally count the words in the `text` column of a streaming source.

    `source` is 'replay', 'random', 'table', or the `module:function` path of a custom source factory. The first two
    read `sentences` for the given number of `passes`, or indefinitely if it is None. Maintains `counts`, which can
    be read while the job runs.
    """
    feed_job = replace(
        job,
        feeds={
            "sentences": create_sentence_feed(job, source, passes, batch_size, seed)
        },
    )
    return commit_micro_batches(
        feed_job,
        feed_job.stream("sentences").select(col(text).alias("sentence")),
        _upsert_word_counts,
    ).read("counts")


def running_word_count(job: Job) -> DataFrame:
    """Emit a word's running count at each occurrence.

    Reads `sentences`. Maintains `counts` and appends (word, count, line) to `emitted`.
    """

    def process_batch(commit: Commit, sentences: DataFrame) -> None:
        commit.append(
            "emitted",
            words.counts_at_each_occurrence(_upsert_word_counts(commit, sentences)),
        )

    return commit_micro_batches(
        job, job.stream("sentences").select("sentence"), process_batch
    ).read("emitted")


def word_query(job: Job) -> DataFrame:
    """Count the words in all available sentences, then answer any unanswered requests.

    Reads `sentences` and `word_requests`. Maintains `counts` and appends (request_id, sum) to `answers`.
    """
    if job.interval:
        raise ValueError(
            "this job answers when the input runs out; use the live word query to keep running"
        )
    store = commit_micro_batches(
        job, job.stream("sentences").select("sentence"), _upsert_word_counts
    )
    unanswered = job.table("word_requests").join(
        store.read("answers", _ANSWERS_SCHEMA), "request_id", "left_anti"
    )
    with store.commit() as commit:
        commit.append(
            "answers", words.sum_request_counts(unanswered, store.read("counts"))
        )
    return store.read("answers")


def word_lookup(job: Job) -> DataFrame:
    """Store the word counts of all sentences, and look up every requested word in that store.

    Reads `sentences` and `word_requests`. Overwrites `counts`.
    """
    with job.store().commit() as commit:
        counts = commit.replace(
            "counts", words.count_words(job.table("sentences"), "sentence"), ["word"]
        )
    return words.look_up_words(job.table("word_requests"), counts)


def _record_changes(commit: Commit, batches: Batches) -> DataFrame:
    batch_counts = words.count_words(batches.rows, "sentence", ["txid"])
    stored_counts = commit.store.read_for("counts", batch_counts, COUNTS_SCHEMA)
    changes = commit.append(
        "changes", words.count_changes(stored_counts, batch_counts, batches.are_many)
    )
    commit.upsert(
        "counts", changes.groupBy("word").agg(F.max("count").alias("count")), ["word"]
    )
    return changes


def word_count_history(job: Job) -> DataFrame:
    """Merge each batch into persistent word counts and emit a changelog of the updated counts.

    Reads `sentences` in batch order. Maintains `counts` and appends (txid, word, added, count) to `changes`.
    """
    return commit_batches(
        job, job.stream("sentences").select("txid", "sentence"), _record_changes
    ).read("changes")


def _answer_requests_as_of(
    commit: Commit, requests: DataFrame, changes: DataFrame
) -> DataFrame:
    """Answer requests as of their `seen_txid`, using this commit's `changes` and only the stored history they need."""
    store = commit.store
    first_txid = commit.marks.get("first_txid") or 0
    last_txid = last_applied_txid(commit) or 0
    if store.marks.get("first_txid") is None:
        return words.sum_request_counts_as_of(requests, changes, first_txid, last_txid)
    min_seen_txid = (
        requests.filter(col("seen_txid") >= first_txid)
        .agg(F.min("seen_txid"))
        .first()[0]
    )
    if min_seen_txid is None:
        return requests.select(
            "request_id", "seen_txid", lit(0).cast("bigint").alias("sum")
        )
    start_txid = min(min_seen_txid, last_applied_txid(store))
    counts = store.read_for(
        "counts",
        materialize(words.split_words(requests, "args").select("word").distinct()),
    )
    history = words.compact_history(counts, store.read("changes"), start_txid)
    return words.sum_request_counts_as_of(
        requests, history.union(changes.select(history.columns)), start_txid, last_txid
    )


def live_word_query(job: Job) -> DataFrame:
    """Answer requests while counting continues, using the counts as of each request's `seen_txid`.

    Reads `sentences` in batch order and also streams `word_requests`. Maintains `counts` and their history in
    `changes`, and appends (request_id, seen_txid, sum) to `answers`. A request for a batch that is not yet counted
    is buffered in `waiting` until that batch is committed or the stream is marked as ended.
    """

    def process_batches(commit: Commit, batches: Batches) -> None:
        if commit.marks.get("first_txid") is None:
            commit.marks["first_txid"] = batches.first_txid
        is_applied = coalesce(
            col("seen_txid") <= lit(last_applied_txid(commit)), lit(False)
        )
        is_ready = lit(batches.final) | col("seen_txid").isNull() | is_applied
        changes = _record_changes(commit, batches)
        new_requests = batches.rows.filter(col("request_id").isNotNull()).select(
            _REQUEST_FIELDS
        )
        requests = new_requests.union(commit.store.read("waiting", new_requests.schema))
        commit.append(
            "answers",
            _answer_requests_as_of(commit, requests.filter(is_ready), changes),
        )
        commit.replace("waiting", requests.filter(~is_ready))

    sentences = job.stream("sentences").select("txid", "sentence")
    combined_stream = sentences.unionByName(
        job.stream("word_requests").select(_REQUEST_FIELDS), allowMissingColumns=True
    )
    return commit_batches(job, combined_stream, process_batches, rereads=True).read(
        "answers"
    )


def match_counts_with_deltas(
    job: Job, *, ended_tables: Sequence[str] = ()
) -> DataFrame:
    """Join each batch's word counts to the (word, amount) pairs that another stream committed in the same batch.

    Reads `sentences` and `word_deltas` in batch order; they may advance at different rates. A batch is joined once
    each stream has advanced past it or is listed in `ended_tables`. Appends (txid, word, occurrences, delta_id, amount)
    to `joined`.
    """
    counts = Side(
        job.stream("sentences").select("txid", "sentence"),
        ["word"],
        lambda df: words.count_words(df, "sentence", ["txid"]),
        "sentences" in ended_tables,
        unique=True,
    )
    deltas = Side(
        job.stream("word_deltas"),
        ["word"],
        lambda df: filter_final_attempts(df).drop("attempt"),
        "word_deltas" in ended_tables,
    )
    return join_streams(
        job, counts, deltas, ["word", "occurrences", "delta_id", "amount"]
    )
