"""Consumer offset tracking for a message log: commits, lag, and start and resume positions.

A saved offset is always the next one to read.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode_outer,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tallyflow.functions.clock import to_aware_datetime
from tallyflow.functions.documents import read_document
from tallyflow.operators.joins import find_distinct_matches, prune_state, skew_join
from tallyflow.operators.log import (
    PARTITION_KEYS,
    POSITION_KEYS,
    POSITION_SORT_KEYS,
    is_in_range,
    messages,
)
from tallyflow.operators.ordering import segment_hot_keys, with_previous
from tallyflow.operators.ranking import latest_per_key
from tallyflow.operators.sizing import materialize_for_join

EARLIEST, LATEST = "earliest", "latest"
ACK = "ack"

CONSUMER_PARTITION_KEYS = ["consumer", *PARTITION_KEYS]

# The commit body fields that hold the consumer's offset and the ID of the run that committed it.
_COMMIT_BODY_SCHEMA = "offset bigint, topology struct<id: string>"


def parse_commits(commits: DataFrame) -> DataFrame:
    """Parse `saved_offset` and `run` from each commit's `body`. Both are null if either is missing."""
    document = array(read_document(col("body"), _COMMIT_BODY_SCHEMA))
    valid_document = F.filter(
        document,
        lambda body: body["offset"].isNotNull() & body["topology"]["id"].isNotNull(),
    )
    # Using a generator ensures the document is parsed only once, even if a downstream filter references it.
    return commits.withColumn("_document", explode_outer(valid_document)).select(
        *commits.columns,
        col("_document.offset").alias("saved_offset"),
        col("_document.topology.id").alias("run"),
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Parse the latest commit per consumer and partition, without falling back to an older one if it is invalid."""
    return parse_commits(
        latest_per_key(
            commits.select(*CONSUMER_PARTITION_KEYS, "commit_id", "body"),
            CONSUMER_PARTITION_KEYS,
            ["commit_id"],
        )
    )


def build_commit_body(run_id: str, offset: Column) -> Column:
    """Build the JSON commit body for a row's consumer, topic and partition, in the format `parse_commits` reads."""
    return to_json(
        struct(
            struct(lit(run_id).alias("id"), col("consumer").alias("name")).alias(
                "topology"
            ),
            offset.alias("offset"),
            col("partition_id").alias("partition"),
            col("topic"),
        )
    )


def _start_offset(start: str | datetime) -> Column:
    """Build an aggregate for a partition's earliest offset, end offset (last + 1) or first offset from a timestamp."""
    offset = col("log_offset")
    if start == EARLIEST:
        return F.min(offset)
    if start == LATEST:
        return F.max(offset) + 1
    return coalesce(
        F.min(when(col("logged_at") >= lit(to_aware_datetime(start)), offset)),
        _start_offset(LATEST),
    )


def get_start_positions(log: DataFrame, start_time: datetime) -> DataFrame:
    """Return a new consumer's `start_offset` and number of `messages` to read, per partition and `start_mode`."""
    modes = {EARLIEST: EARLIEST, LATEST: LATEST, "timestamp": start_time}
    start_offsets = materialize_for_join(
        log.groupBy(PARTITION_KEYS).agg(
            *(_start_offset(start).alias(mode) for mode, start in modes.items())
        )
    )
    mode_aggregates = [
        struct(
            lit(mode).alias("start_mode"),
            F.max(mode).alias("start_offset"),
            count_if(col("log_offset") >= col(mode)).alias("messages"),
        )
        for mode in modes
    ]
    counts = (
        skew_join(messages(log), start_offsets, PARTITION_KEYS)
        .groupBy(PARTITION_KEYS)
        .agg(array(*mode_aggregates).alias("choices"))
    )
    return counts.select(*PARTITION_KEYS, inline("choices"))


@dataclass(frozen=True)
class ResumePolicy:
    """Rules for when a consumer resumes from its saved offset. An offset of 0 or less is always ignored.

    Attributes:
        start: The fallback start position: "earliest", "latest" or a timestamp.
        only_run: Ignore offsets saved by any other run.
        max_behind: Ignore offsets that lag `start` by more than this.
        within_log: Ignore offsets before the partition's oldest message or beyond its end offset.
    """

    start: str | datetime = EARLIEST
    only_run: str | None = None
    max_behind: int | None = None
    within_log: bool = True

    def reason(self) -> Column:
        """Return why the saved offset is ignored, or 'resumed'. A limit of None compares as null and never applies."""
        saved_offset = col("saved_offset")
        return (
            when(saved_offset.isNull(), "no_commit")
            .when(col("run") != lit(self.only_run), "other_run")
            .when(
                (saved_offset <= 0)
                | (saved_offset < col("fallback") - lit(self.max_behind)),
                "too_far_behind",
            )
            .when(
                lit(self.within_log)
                & ~saved_offset.between(col("first_offset"), col("end_offset")),
                "out_of_range",
            )
            .otherwise("resumed")
        )


def get_resume_positions(
    log: DataFrame, saved_offsets: DataFrame, policy: ResumePolicy
) -> DataFrame:
    """Resolve each partition's `start_offset`, `reason` and `end_offset` from a single consumer's saved offsets."""
    bounds = log.groupBy(PARTITION_KEYS).agg(
        _start_offset(EARLIEST).alias("first_offset"),
        _start_offset(LATEST).alias("end_offset"),
        _start_offset(policy.start).alias("fallback"),
    )
    start_offset = when(col("reason") == "resumed", col("saved_offset")).otherwise(
        col("fallback")
    )
    return (
        bounds.join(saved_offsets, PARTITION_KEYS, "left")
        .withColumn("reason", policy.reason())
        .select(
            *PARTITION_KEYS,
            "saved_offset",
            "reason",
            start_offset.alias("start_offset"),
            "end_offset",
        )
    )


def read_from_positions(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the distinct messages, with their `payload`, in each partition's [`start_offset`, `end_offset`) range."""
    return find_distinct_matches(
        log.select(*POSITION_KEYS, "payload"),
        positions.select(*PARTITION_KEYS, "start_offset", "end_offset"),
        lambda df, ranges: skew_join(df, ranges, PARTITION_KEYS).filter(is_in_range()),
    )


def _count_messages_per_interval(log: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Count the `messages` from each `start_offset` of a partition up to the next, with their `oldest` timestamp."""
    boundaries = materialize_for_join(
        start_offsets.groupBy(PARTITION_KEYS).agg(
            collect_set("start_offset").alias("starts")
        )
    )
    interval_start = array_max(
        F.filter("starts", lambda start: start <= col("log_offset"))
    )

    def assign_intervals(df: DataFrame, partition_boundaries: DataFrame) -> DataFrame:
        unread = skew_join(df, partition_boundaries, PARTITION_KEYS).filter(
            col("log_offset") >= array_min("starts")
        )
        return unread.select(*df.columns, interval_start.alias("start_offset"))

    return (
        find_distinct_matches(
            log.select(*POSITION_KEYS, "logged_at"), boundaries, assign_intervals
        )
        .groupBy(*PARTITION_KEYS, "start_offset")
        .agg(count("*").alias("messages"), F.min("logged_at").alias("oldest"))
    )


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the messages `waiting` for each consumer in each partition of the topics it has committed to.

    Consumer offsets split a partition into intervals, and each consumer's lag is the sum of the counts from its offset
    onward. Each message is therefore shuffled once, regardless of the number of consumers.
    """
    saved_offsets = materialize_for_join(
        get_latest_commits(commits).select(*CONSUMER_PARTITION_KEYS, "saved_offset")
    )
    bounds = log.groupBy(PARTITION_KEYS).agg(
        _start_offset(EARLIEST).alias("first_offset"),
        _start_offset(LATEST).alias("end_offset"),
    )
    subscriptions = (
        saved_offsets.select("consumer", "topic")
        .distinct()
        .join(bounds, "topic")
        .join(saved_offsets, CONSUMER_PARTITION_KEYS, "left")
    )
    consumer_positions = materialize_for_join(
        subscriptions.withColumn(
            "start_offset", coalesce("saved_offset", "first_offset")
        )
    )
    unread_window = Window.partitionBy(PARTITION_KEYS).orderBy(desc("start_offset"))
    lag_cols = {
        "waiting": zeroifnull(F.sum("messages").over(unread_window)),
        "oldest_waiting_at": F.min("oldest").over(unread_window),
    }
    return (
        consumer_positions.unionByName(
            _count_messages_per_interval(log, consumer_positions),
            allowMissingColumns=True,
        )
        .withColumns(lag_cols)
        .filter(isnull("messages"))
        .select(*CONSUMER_PARTITION_KEYS, "saved_offset", "end_offset", *lag_cols)
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Return the valid commits whose offset is lower than that of the previous valid commit."""
    valid_commits = (
        parse_commits(commits)
        .filter(col("saved_offset").isNotNull())
        .drop("body", "committed_at")
    )
    segment = segment_hot_keys(commits, CONSUMER_PARTITION_KEYS, "commit_id")
    lagged = with_previous(
        valid_commits,
        CONSUMER_PARTITION_KEYS,
        ["commit_id"],
        segment,
        ["saved_offset", "run"],
    )
    return lagged.filter(col("saved_offset") < col("previous.saved_offset")).select(
        "commit_id",
        *CONSUMER_PARTITION_KEYS,
        col("previous.saved_offset").alias("from_offset"),
        col("saved_offset").alias("to_offset"),
        (col("run") != col("previous.run")).alias("new_run"),
    )


def _acked() -> Column:
    return bool_or(col("outcome").eqNullSafe(ACK)).alias("acked")


def get_committable_offsets(receipts: DataFrame) -> DataFrame:
    """Return the `safe_offset` each consumer can commit: its lowest unacknowledged offset, else its `read_offset`."""
    offset = col("log_offset")
    is_pending = ~col("acked")
    read_offset = F.max(offset) + 1
    return (
        receipts.groupBy(*CONSUMER_PARTITION_KEYS, "log_offset")
        .agg(_acked())
        .groupBy(CONSUMER_PARTITION_KEYS)
        .agg(
            read_offset.alias("read_offset"),
            count_if(is_pending).alias("pending"),
            coalesce(F.min(when(is_pending, offset)), read_offset).alias("safe_offset"),
        )
    )


def find_unacked_messages(receipts: DataFrame, log: DataFrame) -> DataFrame:
    """Return each consumer's unacknowledged messages, with the number of `tries` and the `payload` if still `in_log`."""
    ack_status = (
        receipts.distinct()
        .groupBy(*CONSUMER_PARTITION_KEYS, "log_offset")
        .agg(count("*").alias("tries"), _acked())
    )
    unacked = materialize_for_join(ack_status.filter(~col("acked")))
    payloads = prune_state(
        log.select(*POSITION_KEYS, "payload"), unacked, POSITION_KEYS
    )
    distinct_payloads = payloads.dropDuplicates(POSITION_SORT_KEYS).withColumn(
        "in_log", lit(True)
    )
    in_log = col("in_log").isNotNull().alias("in_log")
    return unacked.join(distinct_payloads, POSITION_SORT_KEYS, "left").select(
        *CONSUMER_PARTITION_KEYS, "log_offset", "tries", in_log, "payload"
    )
