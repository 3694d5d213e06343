"""Jobs that count words by event time.

Producer clocks may lag by a day, and every row must be counted. These jobs therefore set no watermark, which
would drop late rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, unix_micros

from tallyflow.functions.clock import (
    HOUR,
    bucket_start,
    to_microseconds,
    shift_timestamp,
)
from tallyflow.operators import words
from tallyflow.operators.joins import null_safe_anti_join
from tallyflow.streaming.job import Job
from tallyflow.streaming.sinks import commit_micro_batches, merge_into
from tallyflow.streaming.store import Commit


def _read_timestamped_sentences(job: Job, *extra_cols: str) -> DataFrame:
    hour_start = bucket_start(col("emitted_at"), HOUR).alias("hour_start")
    return (
        job.stream("sentences")
        .filter(col("emitted_at").isNotNull())
        .select(hour_start, *extra_cols, "sentence")
    )


def _merge_hourly_counts(
    commit: Commit, sentences: DataFrame, *extra_group_cols: str
) -> DataFrame:
    group_cols = ["hour_start", *extra_group_cols]

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*group_cols, "word").agg(F.sum("count").alias("count"))

    return merge_into(
        commit,
        "hourly",
        words.count_words(sentences, "sentence", group_cols),
        [*group_cols, "word"],
        sum_counts,
    )


def hourly_word_counts(job: Job) -> DataFrame:
    """Maintain hourly word counts per channel, updating past hours as late rows arrive.

    Reads `sentences`. Upserts (hour_start, channel, word, count) into `hourly`.
    """
    sentences = _read_timestamped_sentences(job, "channel")
    return commit_micro_batches(
        job, sentences, lambda commit, df: _merge_hourly_counts(commit, df, "channel")
    ).read("hourly")


def rolling_top_words(job: Job, *, hours: int = 3, limit: int = 10) -> DataFrame:
    """Track the most frequent words in windows of length `hours` that slide by one hour.

    Reads `sentences`. Upserts (hour_start, word, count) into `hourly`, and the rankings of the affected
    windows into `top`.
    """

    def process_batch(commit: Commit, sentences: DataFrame) -> None:
        updates = _merge_hourly_counts(commit, sentences)
        windows = words.explode_sliding_windows(
            updates.select("hour_start").distinct(), hours
        ).distinct()
        window_hours = array(
            *(
                shift_timestamp(col("window_start"), offset * HOUR)
                for offset in range(hours)
            )
        )
        stored_counts = commit.store.read(
            "hourly",
            updates.schema,
            windows.select(explode(window_hours).alias("hour_start")),
        )
        hourly_counts = updates.union(
            null_safe_anti_join(stored_counts, updates, ["hour_start", "word"])
        )
        rankings = words.sliding_top_words(hourly_counts, hours, limit)
        updated_rankings = (
            rankings.join(windows, "window_start", "left_semi")
            if "hourly" in commit.store
            else rankings
        )
        commit.upsert("top", updated_rankings, ["window_start", "rank"])

    return commit_micro_batches(
        job, _read_timestamped_sentences(job), process_batch
    ).read("top")


def _count_and_last_seen_aggs() -> list[Column]:
    return [F.sum("count").alias("count"), F.max("last_seen").alias("last_seen")]


def recent_word_counts(job: Job, *, hours: int = 3) -> DataFrame:
    """Maintain word counts for only the latest `hours` hourly buckets of the stream.

    Reads `sentences`. Stores (hour_start, word, count, last_seen) in `recent`, evicting buckets as they expire.
    Sentences in expired buckets are filtered out before tokenisation.
    """
    hour_micros = unix_micros("hour_start")

    def process_batch(commit: Commit, sentences: DataFrame) -> None:
        latest_hour = sentences.agg(
            greatest(F.max(hour_micros), lit(commit.marks.get("newest_hour")))
        ).first()[0]
        commit.marks["newest_hour"] = latest_hour
        within_retention = hour_micros > lit(latest_hour).cast(
            "bigint"
        ) - hours * to_microseconds(HOUR)
        batch_counts = words.split_words(
            sentences.filter(within_retention), "sentence", ["hour_start", "emitted_at"]
        ).select(
            "hour_start",
            "word",
            lit(1).cast("bigint").alias("count"),
            col("emitted_at").alias("last_seen"),
        )
        retained = commit.store.read("recent", batch_counts.schema).filter(
            within_retention
        )
        commit.replace(
            "recent",
            batch_counts.union(retained)
            .groupBy("hour_start", "word")
            .agg(*_count_and_last_seen_aggs()),
        )

    recent_counts = commit_micro_batches(
        job, _read_timestamped_sentences(job, "emitted_at"), process_batch
    ).read("recent")
    return recent_counts.groupBy("word").agg(*_count_and_last_seen_aggs())
