"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    posexplode_outer,
    unix_micros,
    when,
    xxhash64,
)

from tallyflow.operators.offsets import ACK
from tallyflow.operators.sizing import with_task_group
from tallyflow.operators.words import split_words, split_words_or_null

# HyperLogLog with 2**14 registers takes at most 16 kB and has a standard error of 0.8%.
_REGISTER_BITS = 14

# A KLL sketch of this size takes about 200 kB. Its rank error is under 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8_192

# Count-min sketches are broadcast, so their size is capped.
_MAX_CELLS = 1 << 22


def _word_occurrences(
    df: DataFrame, text_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    return with_task_group(split_words_or_null(df, text_col, group_cols))


def build_vocabulary_sketches(
    df: DataFrame, text_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of the distinct words in each group."""
    # Hash the words first because the sketch ignores empty strings.
    word_hash = when(col("word").isNotNull(), xxhash64("word"))
    partials = (
        _word_occurrences(df, text_col, group_cols)
        .groupBy(*group_cols, "team")
        .agg(hll_sketch_agg(word_hash, _REGISTER_BITS).alias("own"))
    )
    return partials.groupBy(*group_cols).agg(hll_union_agg("own").alias("sketch"))


def estimate_vocabulary_sizes(sketches: DataFrame, group_col: str) -> DataFrame:
    """Estimate `distinct_words` for each group and across all groups (`scope` = 'all')."""
    per_group = sketches.select(lit(group_col).alias("scope"), group_col, "sketch")
    overall = sketches.agg(hll_union_agg("sketch").alias("sketch")).withColumn(
        "scope", lit("all")
    )
    estimate = coalesce(hll_sketch_estimate("sketch"), lit(0)).alias("distinct_words")
    return per_group.unionByName(overall, allowMissingColumns=True).select(
        "scope", group_col, estimate
    )


@dataclass(frozen=True)
class FrequentWordsSketch:
    """A frequent-items sketch that tracks about `counters` words, stored as one row (sketch, words).

    For N words in any order, it never underestimates a count and overestimates by at most 3 * N / `counters`.
    """

    counters: int = 10_000

    def summarize(self, df: DataFrame, text_col: str) -> DataFrame:
        sketch = call_function("approx_top_k_accumulate", "word", lit(self.counters))
        words = _word_occurrences(df, text_col).dropna()
        aggs = [sketch.alias("sketch"), count("*").alias("words")]
        # Merging requires at least one sketch, so add an empty one in case there are no words.
        return self.merge(
            words.groupBy("team")
            .agg(*aggs)
            .drop("team")
            .union(words.limit(0).agg(*aggs))
        )

    def merge(self, summaries: DataFrame) -> DataFrame:
        sketch = call_function("approx_top_k_combine", "sketch", lit(self.counters))
        return summaries.agg(sketch.alias("sketch"), F.sum("words").alias("words"))

    def report(self, summary: DataFrame, min_share: float) -> DataFrame:
        """Return (word, estimate) for words whose estimated share of all occurrences is at least `min_share`."""
        if (
            min_share * self.counters < 6
        ):  # The guarantee only holds for counts above twice the error bound.
            raise ValueError(
                f"{self.counters} counters cannot find words with a share of {min_share}"
            )
        items = call_function("approx_top_k_estimate", "sketch", lit(self.counters))
        estimates = summary.select("words", inline(items).alias("word", "estimate"))
        return estimates.filter(col("estimate") / col("words") >= min_share).drop(
            "words"
        )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as a table (layer, bucket, count).

    For N words, it never underestimates a count, and overestimates by more than epsilon * N with probability at most
    (1 / (epsilon * `width`)) ** `depth`.
    """

    depth: int = 4
    width: int = 65_536

    def __post_init__(self) -> None:
        if min(self.depth, self.width) < 1 or self.depth * self.width > _MAX_CELLS:
            raise ValueError(
                f"a sketch has between 1 and {_MAX_CELLS} cells, not {self.depth} by {self.width}"
            )

    def _cells(self) -> Column:
        buckets = [
            pmod(xxhash64(lit(layer), "word"), lit(self.width))
            for layer in range(self.depth)
        ]
        return posexplode_outer(when(col("word").isNotNull(), array(*buckets))).alias(
            "layer", "bucket"
        )

    def build(self, df: DataFrame, text_col: str) -> DataFrame:
        """Build a sketch of the words in `text_col`. Each task shuffles at most one row per cell for any vocabulary."""
        return (
            split_words(df, text_col)
            .select(self._cells())
            .groupBy("layer", "bucket")
            .count()
        )

    def answer(self, sketch: DataFrame, requests: DataFrame) -> DataFrame:
        """Return an `estimate` of the total count of the words in each request's `args`."""
        request_cells = split_words_or_null(requests, "args", ["request_id"]).select(
            "request_id", "position", self._cells()
        )
        word_estimates = (
            request_cells.join(broadcast(sketch), ["layer", "bucket"], "left")
            .groupBy("request_id", "position")
            .agg(F.min(coalesce("count", lit(0))).alias("count"))
        )
        return word_estimates.groupBy("request_id").agg(
            F.sum("count").alias("estimate")
        )


def ack_latency(
    receipts: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ack count (`acks`), latency `quantiles` and maximum latency (`max_us`), in microseconds.

    Quantiles use KLL sketches (Karnin, Lang and Liberty, 2016) and may vary between runs within the error bound.
    """
    latency = unix_micros("answered_at") - unix_micros("sent_at")
    summary = (
        with_task_group(
            receipts.filter((col("outcome") == ACK) & (latency >= 0)).select(
                *group_cols, latency.alias("latency")
            )
        )
        .groupBy(*group_cols, "team")
        .agg(
            count("*").alias("acks"),
            kll_sketch_agg_bigint("latency", _QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.max("latency").alias("max_us"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("acks").alias("acks"),
            kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.max("max_us").alias("max_us"),
        )
    )
    quantile_cols = [
        kll_sketch_get_quantile_bigint("sketch", lit(q)).alias(name)
        for name, q in quantiles.items()
    ]
    return summary.select(*group_cols, "acks", *quantile_cols, "max_us")
