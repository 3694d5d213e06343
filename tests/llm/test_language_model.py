from __future__ import annotations

import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyflow.llm.elias_fano import EliasFano, PackedIntegers
from tallyflow.llm.language_model import (
    PRIOR_WEIGHTS,
    QUANTUM,
    LanguageModel,
    score,
    train,
)
from tallyflow.llm.ngram_trie import lexicographic_argsort
from tallyflow.llm.queries import language_model_scores
from tallyflow.llm.routing import BLOCK_SCHEMA, ShardRouter
from tests.llm.corpora import (
    docs_frame,
    edge_case_docs,
    make_line,
    read_stored_docs,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

numbers = st.lists(st.integers(0, 300)) | st.lists(st.integers(0, 2**63 - 1))


class ReferenceModel:
    """Dictionary-based n-gram model that uses the same smoothing but normalises each token individually."""

    def __init__(self, texts, weights):
        self.weights = weights
        self.ngrams = Counter()
        self.histories = Counter()
        for ngram in (ngram for text in texts for ngram in self.ngrams_of(text)):
            self.ngrams.update(ngram[start:] for start in range(len(ngram)))
            self.histories.update(ngram[start:-1] for start in range(len(ngram)))
        self.words = [ngram[0] for ngram in self.ngrams if len(ngram) == 1]

    def ngrams_of(self, text):
        tokens = (
            ["start"] * len(self.weights)
            + (text or "").encode().lower().split()
            + ["end"]
        )
        return list(zip(*(tokens[offset:] for offset in range(len(self.weights) + 1))))

    def probability(self, ngram):
        mass = max(self.ngrams[ngram[-1:]], 1) / (self.histories[()] + 1)
        normaliser = 1
        for length, weight in enumerate(self.weights, 2):
            mass = self.ngrams[ngram[-length:]] + weight * mass
            normaliser = self.histories[ngram[-length:-1]] + weight * normaliser
        return mass / normaliser

    def result(self, doc_id, text):
        counts = [self.ngrams[ngram[-1:]] for ngram in self.ngrams_of(text)]
        unigram_score = sum(
            math.log10((count + 1) / (self.histories[()] + len(self.words) + 1))
            for count in counts
        )
        ngram_score = sum(
            math.log10(self.probability(ngram)) for ngram in self.ngrams_of(text)
        )
        return doc_id, len(counts), sum(map(bool, counts)), unigram_score, ngram_score


def assert_scores(result, reference_model, rows):
    def sort_results(results):
        return sorted(results, key=lambda row: (str(row[0]), row[1], row[3]))

    expected = sort_results(reference_model.result(*row) for row in rows)
    for actual_row, expected_row in zip(
        sort_results(collect_sorted_rows(result)), expected, strict=True
    ):
        assert actual_row[:4] == (*expected_row[:3], pytest.approx(expected_row[3]))
        assert actual_row[4] == pytest.approx(
            expected_row[4], abs=expected_row[1] * QUANTUM / 2
        )


@given(numbers, numbers)
def test_elias_fano_round_trip_and_successor_lookup(values, extra_targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        values + extra_targets, np.int64
    )
    sequence = EliasFano.from_arrays(iter(EliasFano.of(values).to_arrays()))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    indices, is_equal = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 * 1000, 100_000))
    assert 8 * sum(array.nbytes for array in EliasFano.of(values).to_arrays()) / len(
        values
    ) < 4 + math.log2(1000)


@given(st.lists(st.integers(-(2**40), 2**40)))
def test_packed_integers_round_trip(values):
    assert (
        PackedIntegers.of(np.array(values, np.int64))[np.arange(len(values))].tolist()
        == values
    )


@given(st.lists(st.tuples(*[st.sampled_from([-1, 0, 7, 2**30])] * 4)))
def test_lexicographic_argsort_handles_rows_too_wide_for_one_key(rows):
    assert [
        rows[i]
        for i in lexicographic_argsort(np.array(rows, np.int32).reshape(-1, 4).T)
    ] == sorted(rows)


def test_multi_hop_routing_delivers_records_to_their_shard(spark):
    router = ShardRouter(shards=20, fan_out=3)

    def pack_batches(batches):
        for batch in batches:
            yield router.pack(
                pa.table({"id": batch["id"], "shard": batch["id"].to_numpy() % 20})
            )

    def collect_shard_ids(shard, tables):
        yield pa.record_batch(
            {
                "shard": [shard],
                "ids": [sorted(pa.concat_tables(tables)["id"].to_pylist())],
            }
        )

    result = router.deliver(
        spark.range(500).mapInArrow(pack_batches, BLOCK_SCHEMA),
        collect_shard_ids,
        "shard bigint, ids array<bigint>",
    )
    assert collect_sorted_rows(result) == [
        (shard, list(range(shard, 500, 20))) for shard in range(20)
    ]


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceModel(["a b a c", "b a", ""], PRIOR_WEIGHTS)
    for history in [
        ("start", "start"),
        ("start", b"a"),
        (b"b", b"a"),
        (b"new", b"a"),
        (b"a", b"new"),
    ]:
        assert sum(
            model.probability((*history, word)) for word in [*model.words, b"new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("weights", "shard_bytes"),
    [(PRIOR_WEIGHTS, 20_000), ((3.0, 0.5, 2.0), 10**7), ((), 10**5)],
)
def test_scores_match_reference_model(spark, weights, shard_bytes):
    train_rows = [
        *((n, f"{make_line(n, 30)} Of The {make_line(n % 5, 9)}") for n in range(400)),
        *edge_case_docs(),
    ]
    rows = [
        *train_rows[390:],
        (500, "wholly unknown words"),
        (501, f"{make_line(1, 5)} new of the {make_line(777, 20)}"),
    ]
    reference_model = ReferenceModel([text for _, text in train_rows], weights)
    model = train(
        docs_frame(spark, train_rows), prior_weights=weights, shard_bytes=shard_bytes
    )
    assert (model.tokens, model.distinct_tokens) == (
        reference_model.histories[()],
        len(reference_model.words),
    )
    assert_scores(
        score(with_conflicting_columns(docs_frame(spark, rows)), model),
        reference_model,
        rows,
    )


def test_hot_bigram_does_not_skew_shards_and_saved_model_matches_reference(
    spark, tmp_path
):
    rows = [(n, " ".join(f"w{n}x{k} of the" for k in range(50))) for n in range(200)]
    train(
        docs_frame(spark, rows), path := str(tmp_path / "the model"), shard_bytes=16_000
    )
    shard_sizes = [file.stat().st_size for file in Path(path).glob("shard-*")]
    assert len(shard_sizes) >= 8 and max(shard_sizes) < 1.5 * min(shard_sizes)
    result = score(docs_frame(spark, rows[:5]), LanguageModel.load(spark, path))
    assert_scores(
        result, ReferenceModel([text for _, text in rows], PRIOR_WEIGHTS), rows[:5]
    )


def test_empty_tables(spark):
    model = train(docs_frame(spark, []))
    assert collect_sorted_rows(score(docs_frame(spark, [(1, "two words")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score(docs_frame(spark, []), model).count() == 0


def test_query_fits_training_split_and_beats_unigram_baseline_on_held_out_split(
    spark, small_dir
):
    rows = read_stored_docs(small_dir)
    result = language_model_scores(spark, small_dir)
    held_out_ids = {doc_id for doc_id, _ in rows if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    reference_model = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], PRIOR_WEIGHTS
    )
    assert_scores(result.drop("held_out", "train_tokens"), reference_model, rows)
    held_out_rows = result.filter("held_out").collect()
    assert {(row.doc_id, row.train_tokens) for row in held_out_rows} == {
        (n, reference_model.histories[()]) for n in held_out_ids
    }
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.9 * len(
        held_out_rows
    )
