from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyflow.llm.label_model import LabelModel
from tallyflow.llm.queries import toxicity_scores
from tallyflow.llm.toxicity import drop_toxic, score, train
from tallyflow.llm.voters import GENERAL_VOTERS, STRONG, count_hits, tokenize_words
from tests.llm.corpora import (
    assert_columns_pass_through,
    docs_frame,
    edge_case_docs,
    make_line,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"

# The toxic texts are synthetic test data. The second vocabulary is invented, so no general lexicon contains it.
KNOWN_TOXIC_WORDS = ["idiot", "moron", "pathetic", "stupid", "trash", "scum"]
FOREIGN_TOXIC_WORDS = [f"grzak{suffix}" for suffix in "abcdefghijklmnopqrst"]


def make_toxic_text(seed, vocabulary):
    rng = random.Random(seed)
    words = make_line(seed, 60).split()
    for word in rng.sample(vocabulary, 3):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def is_toxic(doc_id):
    return doc_id % 10 < 2


@pytest.fixture(scope="module")
def rows():
    vocabularies = [KNOWN_TOXIC_WORDS, FOREIGN_TOXIC_WORDS]
    return [
        (
            n,
            (
                make_toxic_text(n, vocabularies[n % 2])
                if is_toxic(n)
                else make_line(n, 60)
            ),
        )
        for n in range(600)
    ]


@pytest.fixture(scope="module")
def model(spark, rows):
    labels = [
        *((n, int(is_toxic(n))) for n in range(200)),
        (0, 0),
        (3, 0),
        (4, None),
        (None, 1),
        (9999, 1),
        (-8, 0),
    ]
    return train(
        with_conflicting_columns(docs_frame(spark, rows + edge_case_docs())),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def test_voters_count_whole_words_and_phrases():
    texts = pa.array(
        ["“IDIOTS”, shut up—you stupid,stupid f**k!", "a trashcan and a foolscap", ""]
    )
    hits = count_hits(GENERAL_VOTERS, texts, tokenize_words(texts))
    hits_by_voter = {
        voter.name: count for voter, count in zip(GENERAL_VOTERS, hits[0]) if count
    }
    assert hits_by_voter == {
        "name calling": 1,
        "contempt": 2,
        "dismissal": 1,
        "masked word": 1,
    }
    assert not hits[1:].any()


def test_label_model_recovers_accuracies_and_downweights_correlated_voters():
    rng = np.random.default_rng(0)
    true_labels = rng.random(20_000) < 0.2
    true_positive_rates = np.array([0.8, 0.6, 0.7, 0.3, 0.2])
    false_positive_rates = np.array([0.02, 0.05, 0.01, 0.1, 0.2])
    votes = STRONG * (
        rng.random((len(true_labels), 5))
        < np.where(true_labels[:, None], true_positive_rates, false_positive_rates)
    )
    votes = np.column_stack([votes, votes[:, 3], votes[:, 3]])
    model = LabelModel.fit(
        votes, np.ones(len(true_labels)), np.full(len(true_labels), np.nan)
    )
    assert model.accuracies[:5] == pytest.approx(
        true_positive_rates / (true_positive_rates + 4 * false_positive_rates), abs=0.03
    )
    assert model.correlations[3, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.05
    assert model.posterior(np.array([[0, 0, 0, STRONG, 0, STRONG, STRONG]]))[0] < 0.05
    assert ((model.posterior(votes) >= 0.5) == true_labels).mean() > 0.95


def test_classifies_unlabeled_texts_in_both_vocabularies(spark, rows, model):
    scores = collect_sorted_rows(
        score(docs_frame(spark, rows[200:]), model, keep=["doc_id"])
    )
    assert [
        doc_id for doc_id, value in scores if (value >= 0.5) != is_toxic(doc_id)
    ] == []
    assert b"grzak" in model.voters[-1].stems


def test_classifier_learns_out_of_lexicon_word_without_labels(spark):
    rows = [
        (
            n,
            (
                f"{make_toxic_text(n, KNOWN_TOXIC_WORDS)} snarf"
                if is_toxic(n)
                else make_line(n, 60)
            ),
        )
        for n in range(300)
    ]
    model = train(docs_frame(spark, rows), create_df(spark, [], LABELS_SCHEMA))
    clean_score, learned_word_score, toxic_score = model.scores(
        pa.array([make_line(900, 60), f"{make_line(900, 60)} snarf", rows[0][1]])
    )
    assert (
        2 * clean_score < learned_word_score and clean_score < 0.1 and toxic_score > 0.9
    )


def test_edge_case_rows_are_scored_and_kept(spark, rows, model):
    docs_df = with_conflicting_columns(docs_frame(spark, [rows[0], *edge_case_docs()]))
    scored_df = score(docs_df, model)
    scores = dict(collect_sorted_rows(scored_df.select("text", "score").distinct()))
    assert scores[None] == scores[""] and all(
        0 <= value <= 1 for value in scores.values()
    )
    assert_columns_pass_through(scored_df, replaced=["Score"])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_row_counts(
        filtered_df.select("doc_id", "text")
    ) == Counter(edge_case_docs())


def test_empty_tables(spark):
    model = train(docs_frame(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert score(docs_frame(spark, []), model).count() == 0
    assert model.scores(pa.array(["any text"]))[0] < 0.5


def test_query_meets_f1_threshold_on_held_out_labels(spark, medium_dir):
    true_labels = dict(read_stored_rows(medium_dir, "labels", "doc_id", "toxic"))
    held_out_rows = toxicity_scores(spark, medium_dir).filter("held_out").collect()
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in held_out_rows
        if row.doc_id in true_labels
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        >= 0.9
    )
