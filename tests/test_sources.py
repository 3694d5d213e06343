from __future__ import annotations

import math
import os
import time
from collections import Counter
from dataclasses import dataclass, replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import LongType, StructType

from tallyflow.jobs import hash_store, words
from tallyflow.plans.rows import sentence_sample_source
from tallyflow.plans.words import source_fed_count_job
from tallyflow.sources import replay
from tallyflow.sources.custom import ParquetSource
from tallyflow.streaming import feeds
from tallyflow.streaming.ingest import ingest
from tests.support import (
    write_input_file,
    create_df,
    collect_sorted_rows,
    run_sql,
    sentence,
    split_words_reference,
    stopped_before_commit,
)

NUMBERS_SCHEMA = StructType().add("n", LongType())


def _collect_first_batches(stream_df, tmp_path, num_batches):
    """Collect the first `num_batches` non-empty micro-batches of an unbounded stream."""
    batches, deadline = [], time.monotonic() + 120
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.extend(
            filter(None, [collect_sorted_rows(batch_df)])
        )
    )
    query = writer.option("checkpointLocation", str(tmp_path / "checkpoint")).start()
    try:
        while len(batches) < num_batches and time.monotonic() < deadline:
            query.awaitTermination(0.1)
    finally:
        query.stop()
    return batches[:num_batches]


def test_sampling_is_uniform_with_replacement(spark, medium_dir):
    rows = run_sql(
        "SELECT sentence_id, txid, sentence FROM sentences", medium_dir
    ).to_pylist()
    rows_by_id = {row["sentence_id"]: row for row in rows}
    samples = collect_sorted_rows(sentence_sample_source(spark, medium_dir))
    assert [draw_number for draw_number, *_ in samples] == list(range(2 * len(rows)))
    assert all(
        rows_by_id[sampled_id]["sentence"] == text for _, sampled_id, text in samples
    )
    unique_ids = {
        sentence_id
        for sentence_id, count in Counter(row["sentence_id"] for row in rows).items()
        if count == 1
    }
    unsampled_ids = unique_ids - {sampled_id for _, sampled_id, _ in samples}
    assert abs(len(unsampled_ids) - math.exp(-2) * len(unique_ids)) <= 2 * math.sqrt(
        len(rows)
    )
    samples_per_batch = Counter(
        rows_by_id[sampled_id]["txid"] for _, sampled_id, _ in samples
    )
    for txid, batch_size in Counter(row["txid"] for row in rows).items():
        assert abs(samples_per_batch[txid] - 2 * batch_size) <= 6 * math.sqrt(
            2 * batch_size
        )


def test_sampling_depends_on_seed_not_partitioning(spark):
    df = create_df(
        spark,
        [(n // 2, None if n < 2 else str(n // 2)) for n in range(40)],
        "id int, text string",
    )
    samples = collect_sorted_rows(
        replay.sample_with_replacement(df, ["id"], 50, seed=1)
    )
    assert (
        collect_sorted_rows(
            replay.sample_with_replacement(df.repartition(5), ["id"], 50, seed=1)
        )
        == samples
    )
    assert (
        collect_sorted_rows(replay.sample_with_replacement(df, ["id"], 50, seed=2))
        != samples
    )


def test_streaming_sample_matches_batch_sample(spark, tmp_path):
    df = spark.range(9)
    (streamed_rows,) = _collect_first_batches(
        replay.sample_with_replacement(
            df, ["id"], replay.stream_draw_numbers(spark, 5), seed=1
        ),
        tmp_path,
        1,
    )
    assert streamed_rows == collect_sorted_rows(
        replay.sample_with_replacement(df, ["id"], len(streamed_rows), seed=1)
    )


def test_each_cycle_starts_a_new_batch_in_tables_and_streams(spark, tmp_path):
    replayed_rows = collect_sorted_rows(
        replay.replay_in_batches(spark.range(5), ["id"], batch_size=3, cycles=2)
    )
    batches = _collect_first_batches(
        replay.stream_in_batches(spark.range(5), ["id"], batch_size=3), tmp_path, 4
    )
    assert [[row[-1] for row in batch] for batch in batches] == [
        [0, 1, 2],
        [3, 4],
        [0, 1, 2],
        [3, 4],
    ]
    assert [row for batch in batches for row in batch] == replayed_rows


def test_unacknowledged_batch_is_redelivered(job, tmp_path):
    @dataclass
    class FlakySource:
        """Split n holds the numbers 10n to 10n + 9. The last split fails until the marker file `mended` exists."""

        folder: Path
        schema: StructType

        def splits(self):
            return list(range(4))

        def open(self, split):
            return split

        def read(self, split):
            for n in range(10 * split, 10 * split + 10):
                if n == 35 and not (self.folder / "mended").exists():
                    raise OSError("the source is down")
                yield (n,)

        def close(self, split):
            (self.folder / f"closed-{split}").touch()

        def acknowledge(self, count):
            (self.folder / "acknowledged").write_text(str(count))

        def fail(self, splits):
            (self.folder / "failed").write_text(str(splits))

    source = FlakySource(tmp_path, NUMBERS_SCHEMA)
    with pytest.raises(StreamingQueryException):
        ingest(job, source, "numbers", splits_per_batch=2)
    assert (tmp_path / "acknowledged").read_text() == "2" and (
        tmp_path / "closed-3"
    ).exists()
    assert (tmp_path / "failed").read_text() == "[2, 3]"
    (tmp_path / "mended").touch()
    assert collect_sorted_rows(ingest(job, source, "numbers", splits_per_batch=2)) == [
        (n,) for n in range(40)
    ]
    assert (tmp_path / "acknowledged").read_text() == "4"


def test_parquet_splits_cover_each_row_once_across_row_groups(tmp_path):
    pq.write_table(
        pa.table({"n": range(100)}), tmp_path / "numbers.parquet", row_group_size=30
    )
    (tmp_path / "_SUCCESS").write_text("not data")
    source = ParquetSource(tmp_path.as_uri(), NUMBERS_SCHEMA, split_bytes=200)
    values_per_split = [
        [n for batch in source.read(source.open(s)) for n in batch["n"].to_pylist()]
        for s in source.splits()
    ]
    assert len(values_per_split) > 4 and [
        n for values in values_per_split for n in values
    ] == list(range(100))


def test_late_file_with_older_mtime_is_ingested_once(job, tmp_path):
    (tmp_path / "numbers").mkdir()
    source = ParquetSource((tmp_path / "numbers").as_uri(), NUMBERS_SCHEMA)
    for numbers, mtime in (([0, 1, 2], 2000), ([3, 4], 1000)):
        pq.write_table(
            pa.table({"n": numbers}), path := tmp_path / "numbers" / f"{mtime}.parquet"
        )
        os.utime(path, (mtime, mtime))
        ingested_df = ingest(job, source, "numbers")
    assert collect_sorted_rows(ingested_df) == [(n,) for n in range(5)]


def test_word_counts_match_rows_from_each_source(spark, odd_dir):
    tables = (
        run_sql("FROM sentences", odd_dir),
        sentence_sample_source(spark, odd_dir).toArrow(),
    )
    input_counts, sample_counts = (
        Counter(
            w
            for text in table["sentence"].to_pylist()
            for w in split_words_reference(text)
        )
        for table in tables
    )
    expected = sorted(
        (word, count, 2 * count, sample_counts[word])
        for word, count in input_counts.items()
    )
    assert collect_sorted_rows(source_fed_count_job(spark, odd_dir)) == expected


@pytest.mark.parametrize("source", ["replay", "random", "own"])
def test_batch_ordered_job_resumes_from_feed_offset_after_restart(job, source):
    def run_job():
        table_source = feeds.table_source(
            job, "sentences", ["sentence_id", "txid", "sentence"]
        )
        feed = (
            feeds.source_feed(job, replace(table_source, split_bytes=10**6), 1)
            if source == "own"
            else None
        )
        feed = feed or words.create_sentence_feed(job, source, passes=3, batch_size=2)
        return hash_store.count_into_hash(
            replace(job, feeds={"sentences": feed}, whole_batches=True)
        )

    write_input_file(job.input, "hash_entries", [])
    for i in range(3):
        write_input_file(job.input, "sentences", [sentence(i, "a a", txid=i)])
    with stopped_before_commit(job, after=3):
        run_job()
    assert collect_sorted_rows(job.store().read("hash").select("total")) == [
        (2 if source == "own" else 6,)
    ]
    assert collect_sorted_rows(run_job().select("count")) == [
        (6 if source == "own" else 18,)
    ]
