"""Jobs for consumer offset management and message redelivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyflow.functions.text import folder_name
from tallyflow.operators import log, offsets
from tallyflow.operators.joins import null_safe_anti_join
from tallyflow.operators.log import PARTITION_KEYS, POSITION_KEYS
from tallyflow.operators.offsets import CONSUMER_PARTITION_KEYS
from tallyflow.streaming.job import Job


def resume(
    job: Job,
    *,
    topic: str = "lines",
    consumer: str = "relay",
    start: str = offsets.EARLIEST,
    max_behind: int | None = None,
) -> DataFrame:
    """Resume a consumer from its saved offsets, or from `start` where none is valid, and commit the new offsets.

    Reads `topic_log` and `offset_commits`. Appends to `messages` and upserts into `offsets` in a single commit.
    On later runs, `offsets` takes precedence over `offset_commits`. Malformed commits go to `bad_commits`.
    """
    store = job.store()
    messages_df = log.subscribe(job.table("topic_log"), topic)
    matches_consumer = col("consumer") == consumer
    latest_commits_df = offsets.get_latest_commits(
        log.subscribe(job.table("offset_commits"), topic).filter(matches_consumer)
    )
    stored_offsets_df = store.read(
        "offsets",
        latest_commits_df.select(*CONSUMER_PARTITION_KEYS, "saved_offset").schema,
    ).filter(matches_consumer)
    merged_offsets_df = null_safe_anti_join(
        latest_commits_df, stored_offsets_df, PARTITION_KEYS
    ).unionByName(stored_offsets_df, allowMissingColumns=True)
    policy = offsets.ResumePolicy(start, max_behind=max_behind)
    with store.commit() as commit:
        commit.replace(
            "bad_commits",
            latest_commits_df.filter(col("saved_offset").isNull()).drop(
                "saved_offset", "run"
            ),
        )
        positions_df = commit.stage(
            "positions",
            offsets.get_resume_positions(messages_df, merged_offsets_df, policy),
        )
        unread_df = offsets.read_from_positions(messages_df, positions_df)
        commit.append(
            "messages",
            unread_df.select(
                *POSITION_KEYS, "start_offset", log.payload_text().alias("msg")
            ),
        )
        end_offsets_df = positions_df.select(
            lit(consumer), *PARTITION_KEYS, "end_offset"
        ).toDF(*CONSUMER_PARTITION_KEYS, "saved_offset")
        commit.upsert("offsets", end_offsets_df, CONSUMER_PARTITION_KEYS)
    return store.read("messages")


def commit_progress(job: Job, *, run: str = "progress") -> DataFrame:
    """Compute the offsets each consumer can safely commit and write them as commit records for `run`.

    Reads `log_receipts`. Overwrites `progress`, whose `body` column uses the same format as `offset_commits`.
    """
    committable_df = offsets.get_committable_offsets(job.table("log_receipts"))
    with job.store().commit() as commit:
        return commit.replace(
            "progress",
            committable_df.withColumn(
                "body", offsets.build_commit_body(run, col("safe_offset"))
            ),
        )


def redeliver(job: Job) -> DataFrame:
    """Fetch each consumer's unacknowledged messages for redelivery.

    Reads `log_receipts` and `topic_log`. Overwrites `redelivery`, with one partition per consumer under
    `in_log=true` for redeliverable messages and under `in_log=false` for those no longer in the log.
    """
    unacked_df = offsets.find_unacked_messages(
        job.table("log_receipts"), job.table("topic_log")
    )
    with job.store().commit() as commit:
        output_df = unacked_df.withColumn("folder", folder_name(col("consumer")))
        redelivery_df = commit.replace(
            "redelivery", output_df, folders_by=["in_log", "folder"]
        )
    return redelivery_df.select(
        *CONSUMER_PARTITION_KEYS,
        "log_offset",
        "tries",
        "in_log",
        log.payload_text().alias("msg"),
    )
