"""Word count aggregations and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    when,
)

from tallyflow.functions.clock import HOUR, shift_timestamp
from tallyflow.functions.text import format_count_line, words
from tallyflow.operators.aggregates import total
from tallyflow.operators.joins import join_state, prune_state, skew_join
from tallyflow.operators.ordering import (
    IDS_PER_BLOCK,
    INDEX_IN_RUN,
    RUN,
    id_block,
    running_max,
    running_sum,
    split_into_sorted_runs,
)
from tallyflow.operators.ranking import top_per_group
from tallyflow.operators.rows import expand_range
from tallyflow.operators.sizing import materialize, materialize_for_join

COUNTS_SCHEMA = "word string, count bigint"


def split_words(
    df: DataFrame, text_col: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode `text_col` into one row per word, with `keep_cols`, the zero-based `position`, and `word`."""
    return df.select(
        *keep_cols, posexplode(words(col(text_col))).alias("position", "word")
    )


def split_words_or_null(
    df: DataFrame, text_col: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Like `split_words`, but text with no words produces one row with a null `word`."""
    return df.select(
        *keep_cols, posexplode_outer(words(col(text_col))).alias("position", "word")
    )


def count_words(
    df: DataFrame, text_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count each `word` per group. With map-side aggregation, a hot key is shuffled only once per task."""
    return split_words(df, text_col, group_cols).groupBy(*group_cols, "word").count()


def merge_counts(state: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each word in `deltas` with its increment (`added`) and updated `count`."""
    joined = join_state(
        deltas.withColumnRenamed("count", "added"),
        state.select("word", "count"),
        ["word"],
    )
    return joined.withColumn("count", coalesce("count", lit(0)) + col("added"))


def counts_at_each_occurrence(changes: DataFrame) -> DataFrame:
    """Expand the output of `merge_counts` into one (word, count, line) row per new occurrence.

    A count that increased by n to c yields c-n+1 through c, so the occurrences are never shuffled or sorted.
    """
    count = col("count") - col("_later")
    expanded = expand_range(changes, "added", "_later").select(
        "word", count.alias("count")
    )
    return expanded.withColumn("line", format_count_line(col("word"), col("count")))


def running_word_counts(
    df: DataFrame, text_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Return each word occurrence with the word's running `count` in `order_cols` order."""
    runs = split_into_sorted_runs(df.select(*order_cols, text_col), order_cols)
    occurrences = split_words(runs, text_col, [*order_cols, RUN, INDEX_IN_RUN])
    running_counts = running_sum(
        occurrences, ["word"], [INDEX_IN_RUN, "position"], col(RUN), lit(1), "count"
    )
    return running_counts.drop(RUN, INDEX_IN_RUN)


def count_changes(
    state: DataFrame, batch_counts: DataFrame, many_batches: bool = True
) -> DataFrame:
    """Return (txid, word, added, count) for each (txid, word, count) in `batch_counts`, accumulating from `state`.

    If `many_batches` is false, each word has few enough rows that the running sum needs no segmenting.
    """
    deltas = batch_counts.withColumnRenamed("count", "added")
    segment = id_block("txid") if many_batches else None
    cumulative = running_sum(
        deltas, ["word"], ["txid"], segment, col("added"), "gained"
    )
    count = coalesce("count", lit(0)) + col("gained")
    return join_state(cumulative, state, ["word"], many_batches).select(
        "txid", "word", "added", count.alias("count")
    )


def look_up_words(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Look up the stored `count` of each word in each request's `args`. Unknown words get a null count."""
    request_words = split_words(requests, "args", ["request_id"])
    return skew_join(request_words, counts, ["word"], "left").select(
        "request_id", "position", "word", "count"
    )


def sum_request_counts(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum the counts of each request's words. Requests with no matching words get a `sum` of 0."""
    request_words = split_words_or_null(requests, "args", ["request_id"])
    return (
        skew_join(request_words, counts, ["word"], "left")
        .groupBy("request_id")
        .agg(total("count").alias("sum"))
    )


def compact_history(counts: DataFrame, changes: DataFrame, txid: int) -> DataFrame:
    """Keep the `changes` after batch `txid` and replace the rest with a snapshot of the counts as of that batch.

    The snapshot is derived from the current `counts` and the later changes, so older history is never read.
    """
    recent_changes = changes.filter(col("txid") > txid)
    candidates = counts.select("word", "count").union(
        recent_changes.select("word", col("count") - col("added"))
    )
    snapshot = (
        candidates.groupBy("word")
        .agg(F.min("count").alias("count"))
        .withColumn("txid", lit(txid))
    )
    return recent_changes.select(snapshot.columns).union(snapshot)


def sum_request_counts_as_of(
    requests: DataFrame, changes: DataFrame, first_txid: int, last_txid: int
) -> DataFrame:
    """Like `sum_request_counts`, but use the counts as of each request's `seen_txid`, inclusive.

    `changes` is the output of `count_changes` for batches `first_txid` to `last_txid`. Each distinct lookup key is
    sorted into its word's history and takes the preceding count, avoiding a range join of requests and batches.
    """
    # Clamp later txids and null out earlier ones, so a word has at most one lookup per batch ID in the history.
    as_of_txid = when(
        col("seen_txid") >= first_txid, least("seen_txid", lit(last_txid))
    )
    request_words = split_words_or_null(
        requests, "args", ["request_id", "seen_txid"]
    ).withColumn("txid", as_of_txid)
    lookup_keys = request_words.select("word", "txid").dropna().distinct()
    history = prune_state(
        changes.select("word", "txid", "count"), lookup_keys, ["word"]
    )
    timeline = history.unionByName(lookup_keys, allowMissingColumns=True).withColumn(
        "asks", col("count").isNull()
    )
    segment = id_block("txid") if last_txid - first_txid > IDS_PER_BLOCK else None
    # Counts never decrease, so a running max forward-fills the latest count.
    filled = running_max(
        timeline, ["word"], ["txid", "asks"], segment, col("count"), "seen"
    )
    as_of_counts = materialize_for_join(
        filled.filter("asks").select("word", "txid", "seen").dropna()
    )
    joined = skew_join(request_words, as_of_counts, ["word", "txid"], "left")
    return joined.groupBy("request_id", "seen_txid").agg(total("seen").alias("sum"))


def sum_request_counts_per_shard(
    requests: DataFrame, df: DataFrame, text_col: str, shard_col: str, shards: int
) -> DataFrame:
    """Return each request's partial `sum` of word counts per shard, where `slot` is `shard_col` modulo `shards`.

    Counts are pivoted to one column per shard, so each request is joined once rather than once per shard.
    """
    shard_id = pmod(col(shard_col), lit(shards))
    pivot_cols = [f"_slot_{shard}" for shard in range(shards)]
    counts = materialize_for_join(
        split_words(df.withColumn("slot", shard_id), text_col, ["slot"])
        .groupBy("word")
        .agg(
            *(
                count_if(col("slot") == shard).alias(name)
                for shard, name in enumerate(pivot_cols)
            )
        )
    )
    request_words = split_words_or_null(requests, "args", ["request_id"])
    sums = (
        skew_join(request_words, counts, ["word"], "left")
        .groupBy("request_id")
        .agg(*(total(c).alias(c) for c in pivot_cols))
    )
    return sums.select(
        "request_id", posexplode(array(*pivot_cols)).alias("slot", "sum")
    )


def _count_desc_order() -> list[Column]:
    return [col("count").desc(), col("word")]


def top_words(counts: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Return the `limit` most frequent words per group, with their `rank` and `share` of the group's total."""
    totals = counts.groupBy(col(group_col).alias("_group")).agg(
        F.sum("count").alias("_total")
    )
    return (
        top_per_group(counts, [group_col], _count_desc_order(), limit)
        .join(totals, col(group_col).eqNullSafe(col("_group")))
        .select(
            group_col,
            "rank",
            "word",
            "count",
            (col("count") / col("_total")).alias("share"),
        )
    )


def explode_sliding_windows(hourly_df: DataFrame, window_hours: int) -> DataFrame:
    """Explode each row into the sliding windows that contain it, replacing `hour_start` with `window_start`."""
    window_starts = array(
        *(
            shift_timestamp(col("hour_start"), -offset * HOUR)
            for offset in range(window_hours)
        )
    )
    return hourly_df.withColumn("window_start", explode(window_starts)).drop(
        "hour_start"
    )


def sliding_top_words(
    hourly_counts: DataFrame, window_hours: int, limit: int
) -> DataFrame:
    """Return the `limit` most frequent words per hour-aligned sliding window, from (hour_start, word, count) rows.

    Only the hourly counts are replicated across overlapping windows, not the individual occurrences.
    """
    window_counts = (
        explode_sliding_windows(hourly_counts, window_hours)
        .groupBy("window_start", "word")
        .agg(F.sum("count").alias("count"))
    )
    ranked = top_per_group(window_counts, ["window_start"], _count_desc_order(), limit)
    return ranked.select("window_start", "rank", "word", "count")


def vocabulary_growth(df: DataFrame, text_col: str) -> DataFrame:
    """Return the distinct word count, new word count and cumulative vocabulary size for each `txid`."""
    batch_words = (
        split_words_or_null(df, text_col, ["txid"]).select("txid", "word").distinct()
    )
    is_word = col("word").isNotNull()
    first_seen = batch_words.groupBy("word").agg(F.min("txid").alias("txid"))
    batch_stats = (
        batch_words.select("txid", is_word.alias("touched"))
        .unionByName(
            first_seen.select("txid", is_word.alias("new")), allowMissingColumns=True
        )
        .groupBy("txid")
        .agg(
            count_if("touched").alias("touched_words"),
            count_if("new").alias("new_words"),
        )
    )
    return running_sum(
        materialize(batch_stats),
        [],
        ["txid"],
        id_block("txid"),
        col("new_words"),
        "state_words",
    )
