from __future__ import annotations

import math
from collections import Counter, defaultdict

from tallyflow.plans import placement
from tests.support import assert_matches_sql, collect_sorted_rows


def _group_slots_by(df, key):
    slots = defaultdict(set)
    for value, slot in collect_sorted_rows(df.select(key, "slot")):
        slots[value].add(slot)
    return slots


def test_shuffle_distributes_rows_evenly(spark, medium_dir):
    partitioned_df = placement.repartition_shuffle(spark, medium_dir)
    sizes = Counter(collect_sorted_rows(partitioned_df.select("slot")))
    mean = sizes.total() / 16
    assert len(sizes) == 16 and all(
        abs(size - mean) <= math.sqrt(mean) for size in sizes.values()
    )
    assert_matches_sql(
        partitioned_df,
        "SELECT sentence_id, feed_id, sentence FROM sentences",
        medium_dir,
    )


def test_key_partitioning_is_consistent_across_datasets(spark, small_dir, medium_dir):
    partitioned_df = placement.repartition_by_key(spark, medium_dir)
    medium_slots = _group_slots_by(partitioned_df, "word")
    small_slots = _group_slots_by(
        placement.repartition_by_key(spark, small_dir), "word"
    )
    assert all(len(key_slots) == 1 for key_slots in medium_slots.values())
    assert set().union(*medium_slots.values()) == set(range(16))
    common_words = medium_slots.keys() & small_slots.keys()
    assert common_words and all(
        medium_slots[word] == small_slots[word] for word in common_words
    )
    assert_matches_sql(partitioned_df, "FROM word_deltas", medium_dir)


def test_partial_key_partitioning_uses_at_most_two_slots_per_key_and_splits_hot_key(
    spark, medium_dir
):
    partitioned_df = placement.repartition_partial_key(spark, medium_dir)
    slots = _group_slots_by(partitioned_df, "word")
    (((hot_key,), _),) = Counter(
        collect_sorted_rows(partitioned_df.select("word"))
    ).most_common(1)
    assert len(slots[hot_key]) == max(map(len, slots.values())) == 2
    assert_matches_sql(partitioned_df, "FROM word_deltas", medium_dir)


def test_batch_partitioning_distributes_batches_without_splitting_them(
    spark, medium_dir
):
    partitioned_df = placement.repartition_by_batch(spark, medium_dir)
    slots = _group_slots_by(partitioned_df, "txid")
    assert all(len(batch_slots) == 1 for batch_slots in slots.values())
    assert len(set().union(*slots.values())) >= 8
    assert_matches_sql(
        partitioned_df, "SELECT tuple_id, txid, tag, c FROM stream_tuples", medium_dir
    )
