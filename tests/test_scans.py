"""Streaming jobs read each input at most twice. A micro-batch cannot be pruned, so every scan reads all its columns."""

from __future__ import annotations

from unittest import mock

import pytest

from tallyflow.plans import aggregates, delivery, stores, streams, words
from tallyflow.sources.tables import read_table
from tallyflow.streaming.job import Job
from tests.counters import collect_scans_and_shuffles
from tests.support import write_input_file, assert_matches_sql, sentence

QUERIES = [
    words.live_word_query_job,
    aggregates.reducer_aggregate,
    stores.wide_column_job,
    delivery.retry_delivery_job,
    streams.late_sentence_routing,
    streams.batch_join_out_of_step,
]


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_no_input_is_scanned_more_than_twice(spark, odd_dir, query):
    served, plain_stream = {}, Job.stream

    def counted_stream(job, name):
        counter = served[name] = spark.sparkContext.accumulator(0)

        def count(batches):
            for batch in batches:
                counter.add(batch.num_rows)
                yield batch

        stream = plain_stream(job, name)
        return stream.mapInArrow(count, stream.schema)

    with mock.patch.object(Job, "stream", counted_stream):
        query(spark, odd_dir).count()
    scans = {
        name: counter.value / read_table(spark, odd_dir, name).count()
        for name, counter in served.items()
    }
    assert scans and all(1 <= times <= 2 for times in scans.values()), scans


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_word_counts_are_computed_once_and_never_read_back_to_meet_their_deltas(
    spark, tmp_path
):
    write_input_file(
        tmp_path,
        "sentences",
        [sentence(1, " ".join(f"w{number}" for number in range(1000)))],
    )
    write_input_file(tmp_path, "word_deltas", [(1, 1, 1, "w7", 5)])
    nodes = collect_scans_and_shuffles(
        lambda: streams.batch_join_out_of_step(spark, str(tmp_path))
    )
    # One shuffle counts the words, and one joins them.
    assert [node.name for node in nodes if node.rows >= 1000] == [
        "Exchange",
        "Exchange",
    ]


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_word_counts_meet_the_deltas_of_a_hot_word_among_null_and_repeated_rows(
    spark, tmp_path
):
    write_input_file(
        tmp_path,
        "sentences",
        [
            *[sentence(1, "hot  cold hot")] * 2,
            sentence(2, None),
            sentence(3, "", txid=2),
        ],
    )
    hot = [(number, 1, 2, "hot", number) for number in range(5000)]
    odd = [
        (-1, 1, 1, "cold", 1),
        (-2, 1, 2, "cold", None),
        (-3, 1, 2, None, 1),
        (-4, 2, 1, "", 1),
        (-5, 3, 1, "", 1),
    ]
    write_input_file(tmp_path, "word_deltas", hot + odd)
    result = streams.batch_join_out_of_step(spark, str(tmp_path))
    assert result.count() == len(hot) + 2
    assert_matches_sql(result, streams.BATCH_JOIN_OUT_OF_STEP_SQL, tmp_path)
