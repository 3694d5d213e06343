"""Jobs that summarise sentences with fixed-size sketches instead of exact per-word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyflow.operators import sketches
from tallyflow.streaming.job import Job
from tallyflow.streaming.sinks import commit_micro_batches
from tallyflow.streaming.store import Commit


def vocabulary_size(job: Job) -> DataFrame:
    """Estimate the number of distinct words per channel and overall.

    Reads `sentences`. Overwrites `sketches` with one mergeable sketch per channel.
    """
    channel_sketches = sketches.build_vocabulary_sketches(
        job.table("sentences"), "sentence", ["channel"]
    )
    with job.store().commit() as commit:
        stored_sketches = commit.replace("sketches", channel_sketches)
    return sketches.estimate_vocabulary_sizes(stored_sketches, "channel")


def heavy_words(job: Job, *, share: float = 0.001, counters: int = 10_000) -> DataFrame:
    """Find heavy hitters: words that make up at least `share` of a stream, tracking only about `counters` words.

    Reads `sentences`. Maintains the sketch in `summary`.
    """
    sketch = sketches.FrequentWordsSketch(counters)

    def process_batch(commit: Commit, sentences: DataFrame) -> None:
        batch_summary = sketch.summarize(sentences, "sentence")
        commit.replace(
            "summary",
            sketch.merge(
                batch_summary.union(commit.store.read("summary", batch_summary.schema))
            ),
        )

    store = commit_micro_batches(
        job, job.stream("sentences").select("sentence"), process_batch
    )
    return sketch.report(store.read("summary"), share)


def estimated_word_query(job: Job, *, depth: int = 4, width: int = 65_536) -> DataFrame:
    """Answer word requests from a count-min sketch of the sentences.

    Reads `sentences` and `word_requests`. Overwrites `sketch` and answers from that table only.
    """
    count_min = sketches.CountMinSketch(depth, width)
    with job.store().commit() as commit:
        sketch = commit.replace(
            "sketch", count_min.build(job.table("sentences"), "sentence")
        )
    return count_min.answer(sketch, job.table("word_requests"))
