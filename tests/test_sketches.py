"""Sketch estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import octet_length

from tallyflow.jobs.sketches import heavy_words
from tallyflow.operators.sketches import CountMinSketch, ack_latency
from tallyflow.plans import offsets, trends
from tests.support import (
    write_input_file,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    sentence,
    split_words_reference,
)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _read_sentences(data_dir):
    return run_sql("SELECT channel, sentence FROM sentences", data_dir).to_pylist()


def _count_words(rows) -> Counter:
    return Counter(
        word for row in rows for word in split_words_reference(row["sentence"])
    )


def _assert_heavy_hitters(estimates: dict, counts: Counter, min_support: float):
    threshold = counts.total() * min_support
    assert {
        word for word, count in counts.items() if count >= threshold
    } <= estimates.keys()
    assert all(counts[word] >= threshold / 2 for word in estimates)
    assert all(
        abs(estimate - counts[word]) <= threshold / 2
        for word, estimate in estimates.items()
    )


def test_vocabulary_size(spark, folder):
    rows = _read_sentences(folder)
    exact = {("all", None): len(_count_words(rows))}
    for channel in {row["channel"] for row in rows}:
        exact["channel", channel] = len(
            _count_words(row for row in rows if row["channel"] == channel)
        )
    estimates = {
        (scope, channel): n
        for scope, channel, n in collect_sorted_rows(
            trends.approx_vocabulary_size(spark, folder)
        )
    }
    assert estimates == pytest.approx(exact, rel=0.05)


def test_heavy_hitters(spark, folder):
    _assert_heavy_hitters(
        dict(collect_sorted_rows(trends.approx_heavy_words(spark, folder))),
        _count_words(_read_sentences(folder)),
        0.001,
    )


def test_heavy_hitter_state_stays_bounded_across_runs(job):
    counts = Counter()
    for run_index, heavy_hitter in enumerate(["early", "", "late"]):
        text = " ".join(
            [heavy_hitter] * 900 + [f"rare-{run_index}-{n}" for n in range(20_000)]
        )
        counts.update(split_words_reference(text))
        write_input_file(job.input, "sentences", [sentence(run_index, text)])
        estimates = dict(
            collect_sorted_rows(
                heavy_words(replace(job, files_per_trigger=1), share=0.01, counters=700)
            )
        )
        _assert_heavy_hitters(estimates, counts, 0.01)
        assert (
            job.store().read("summary").select(octet_length("sketch.sketch")).first()[0]
            < 25_000
        )


def test_word_query_never_underestimates_and_meets_error_bound_with_high_probability(
    spark, folder
):
    counts = _count_words(_read_sentences(folder))
    estimates = dict(collect_sorted_rows(trends.approx_word_query(spark, folder)))
    requests = run_sql("SELECT request_id, args FROM word_requests", folder).to_pylist()
    num_within_bound = 0
    for request in requests:
        query_words = split_words_reference(request["args"])
        overestimate = estimates[request["request_id"]] - sum(
            counts[word] for word in query_words
        )
        assert overestimate >= 0
        num_within_bound += overestimate <= len(query_words) * counts.total() / 10_000
    assert len(estimates) == len(requests) and num_within_bound >= 0.99 * len(requests)


def test_rejects_sketch_too_large_to_broadcast():
    with pytest.raises(ValueError, match="cells"):
        CountMinSketch(depth=8, width=10**7)


def test_ack_latency(spark, folder):
    exact = run_sql(
        """SELECT consumer, topic, list_sort(list(epoch_us(answered_at) - epoch_us(sent_at))) AS latencies
           FROM log_receipts WHERE outcome = 'ack' AND answered_at >= sent_at GROUP BY ALL""",
        folder,
    )
    latencies_by_group = {
        (row["consumer"], row["topic"]): row["latencies"] for row in exact.to_pylist()
    }
    result = collect_sorted_rows(offsets.approx_ack_latency(spark, folder))
    assert len(result) == len(latencies_by_group)
    for consumer, topic, ack_count, *quantiles, max_latency in result:
        latencies = latencies_by_group[consumer, topic]
        assert (ack_count, max_latency) == (len(latencies), latencies[-1])
        for value, probability in zip(quantiles, (0.5, 0.95, 0.99)):
            min_rank = bisect_left(latencies, value) + 1
            max_rank = bisect_right(latencies, value)
            tolerance = 0.002 * ack_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * ack_count
                <= max_rank + tolerance
            )


def test_ack_latency_merges_large_group_across_partitions(spark):
    num_rows = 2_000_000
    probabilities = {"median": 0.5, "tail": 0.99}
    receipts_df = spark.range(num_rows, numPartitions=40).selectExpr(
        "'relay' AS consumer",
        "'ack' AS outcome",
        "timestamp_micros(0) AS sent_at",
        "timestamp_micros(id) answered_at",
    )
    result_df = ack_latency(receipts_df, ["consumer"], probabilities)
    [(_, ack_count, *quantiles, max_latency)] = collect_sorted_rows(result_df)
    assert (ack_count, max_latency) == (
        num_rows,
        num_rows - 1,
    ) and "Coalesce" not in get_physical_plan(result_df)
    assert quantiles == pytest.approx(
        [probability * num_rows for probability in probabilities.values()],
        abs=0.002 * num_rows,
    )
