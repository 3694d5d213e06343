"""Test the pipeline on a small corpus with one seeded case per stage. All text, including toxic text, is synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_columns_pass_through,
    edge_case_docs,
    make_paragraphs,
    make_line,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, collect_row_counts

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = "which of these twelve invented rivers is the longest one in the land"
NOTICE = make_paragraphs(50, 20)

PLANTED_DOCS = [
    *((n, make_paragraphs(n, 5)) for n in range(30)),
    *(
        (n, f"{make_line(n, 20)} stupid idiot {make_line(-n - 1, 20)} pathetic moron")
        for n in range(40, 48)
    ),
    (50, f"{make_paragraphs(51, 4)}\n{NOTICE}"),
    (51, f"{make_paragraphs(52, 5)}\n{NOTICE}"),
    (52, make_paragraphs(0, 5)),
    (60, make_line(60, 3000)),
    (61, f"{make_line(60, 3000)} end"),
    (70, f"{make_line(70, 40)} {QUESTION}"),
    (71, f"Quiz: {QUESTION}?"),
]


def _write_tables(data_dir, rows):
    documents = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in rows
    ]
    tables = {
        "documents": create_arrow_table(documents, DOCUMENTS_SCHEMA),
        "labels": create_arrow_table(
            [(n, int(n >= 40)) for n in (0, 1, 2, 3, 40, 41)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": create_arrow_table([(1, QUESTION)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the stages in sequence and return the input DataFrame followed by each stage's output."""
    data_dir = _write_tables(
        tmp_path_factory.mktemp("corpus"), PLANTED_DOCS + edge_case_docs()
    )
    dfs = [
        with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, dfs[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    return dfs


@pytest.mark.parametrize(
    ("stage", "dropped", "changed"),
    [
        (1, range(40, 48), []),
        (2, [52, None, None], [51]),
        (3, [61, -2, -3, -8, None], []),
        (4, [71], [70]),
        (5, [], []),
    ],
)
def test_each_stage_drops_or_modifies_only_expected_documents(
    results, stage, dropped, changed
):
    before, after = (
        collect_row_counts(df.select("doc_id", "text"))
        for df in results[stage - 1 : stage + 1]
    )
    assert [doc_id for doc_id, _ in after - before] == changed
    assert Counter(doc_id for doc_id, _ in (before - after).elements()) == Counter(
        [*dropped, *changed]
    )


def test_preserves_input_columns_and_updates_lengths(results):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    assert_columns_pass_through(results[-1])
    assert (
        results[-1]
        .filter(
            "NOT round_trips OR NOT n_chars <=> length(text) OR n_tokens != size(token_ids)"
        )
        .isEmpty()
    )


def test_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, _write_tables(tmp_path, []))
    assert result.isEmpty() and "token_ids" in result.columns
