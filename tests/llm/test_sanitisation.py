"""Tests for PII sanitisation. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
import regex

from tallyflow.llm.personal_data import EntityType
from tallyflow.llm.queries import personal_data_spans
from tallyflow.llm.sanitisation import sanitise
from tests.counters import collect_scans_and_shuffles
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_columns_pass_through,
    digest,
    docs_frame,
    edge_case_docs,
    read_stored_docs,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(card_digits):
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 8 <= len(digits(match)) <= 15),
}


def find_entities_reference(text):
    return sorted(
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def find_revealing_terms_reference(rows):
    """Map each row to the (start, end) spans of terms that reveal a corpus entity, by pointwise mutual information."""
    word_pattern = regex.compile(r"[\p{L}\p{M}\p{N}]+")
    term_counts = Counter(
        term for _, text in rows for term in word_pattern.findall((text or "").upper())
    )
    cooccurrence_counts = Counter()
    context_counts = Counter()
    tokens_by_row = {}
    for row in set(rows):
        text = row[1] or ""
        entities, context_pairs = find_entities_reference(text), set()
        tokens = [
            (*match.span(), match[0].upper()) for match in word_pattern.finditer(text)
        ]
        tokens_by_row[row] = [
            token
            for token in tokens
            if not any(
                start <= token[0] and token[1] <= end for start, end, _ in entities
            )
        ]
        mentions = [
            (start, kind, text[start:end].upper()) for start, end, kind in entities
        ]
        mentions = sorted(
            mentions + [(start, "term", term) for start, _, term in tokens_by_row[row]]
        )
        for i, mention in enumerate(mentions):
            if mention[1] != "term":
                context_pairs |= {
                    (mention[1:], neighbour)
                    for neighbour in mentions[max(i - 5, 0) : i + 6]
                    if neighbour[1] == "term"
                }
        cooccurrence_counts.update(
            (entity, neighbour[2]) for entity, neighbour in context_pairs
        )
        context_counts.update(entity for entity, _ in context_pairs)
    revealing_terms = set()
    for (entity, term), count in cooccurrence_counts.items():
        information_content = -math.log(context_counts[entity] / term_counts.total())
        if (
            math.log(count / term_counts[term]) + information_content
            > 0.9 * information_content
        ):
            revealing_terms.add(term)
    return {
        row: [
            (start, end) for start, end, term in row_tokens if term in revealing_terms
        ]
        for row, row_tokens in tokens_by_row.items()
    }


def make_filler_text(seed):
    return " ".join(
        random.Random(seed).choices(
            "write to the office about marble market matters".split(), k=30
        )
    )


@pytest.fixture(scope="module")
def letters():
    return [
        *(
            (
                n,
                f"{make_filler_text(n)} Marjorie Quillfeather, mq@example.org, {make_filler_text(-n)}",
            )
            for n in range(1, 7)
        ),
        (7, f"{make_filler_text(7)} QUILLFEATHER {make_filler_text(8)} 192.0.2.1"),
        (8, f"{make_filler_text(9)} Quillfeather"),
        *((n, f"{make_filler_text(10)} Hapax one@example.org") for n in (9, 10)),
        *((n, make_filler_text(n)) for n in range(11, 200)),
    ]


def test_spans_match_reference_on_random_and_edge_case_rows(spark):
    fragments = [
        "a@b.co",
        "@",
        ".",
        "-",
        " ",
        "+",
        "+1 (555) 010-9999",
        "10.0.0.255",
        "256",
        "0000000000007",
        "x",
        "🙂",
    ]
    fragments += ["4111 1111 1111 1111", "4111111111111112", "_", "é", "\n"]
    rows = [
        *((n, "".join(random.Random(n).choices(fragments, k=14))) for n in range(400)),
        *edge_case_docs(),
    ]
    rows += [rows[0], (None, rows[1][1])]
    result = sanitise(with_conflicting_columns(docs_frame(spark, rows)))
    result_rows = result.select("doc_id", "spans", "text").collect()
    actual_entities = Counter(
        (doc_id, *(span[:3] for span in spans if span.kind != "term"))
        for doc_id, spans, _ in result_rows
    )
    assert actual_entities == Counter(
        (doc_id, *find_entities_reference(text)) for doc_id, text in rows
    )
    unchanged_rows = Counter(
        (doc_id, text) for doc_id, spans, text in result_rows if not spans
    )
    expected_terms = find_revealing_terms_reference(rows)
    assert unchanged_rows == Counter(
        row
        for row in rows
        if not find_entities_reference(row[1]) and not expected_terms[row]
    )
    actual_terms = Counter(
        (doc_id, *(span[:2] for span in spans if span.kind == "term"))
        for doc_id, spans, _ in result_rows
    )
    assert actual_terms == Counter((row[0], *expected_terms[row]) for row in rows)
    assert_columns_pass_through(result, replaced=["spans"])


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_revealing_terms_are_generalised_when_safe_and_otherwise_removed(
    spark, letters
):
    result = sanitise(docs_frame(spark, letters))
    texts = dict(collect_sorted_rows(result.select("doc_id", "text")))
    assert texts[1] == f"{make_filler_text(1)} Mar* , [EMAIL], {make_filler_text(-1)}"
    assert texts[7] == f"{make_filler_text(7)}  {make_filler_text(8)} [IP]"
    assert texts[9] == texts[10] == f"{make_filler_text(10)}  [EMAIL]"
    assert texts[8] == f"{make_filler_text(9)} "
    assert all(texts[doc_id] == text for doc_id, text in letters[10:])
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))


def test_everywhere_true_removes_terms_from_documents_without_entities(spark, letters):
    texts = dict(
        collect_sorted_rows(
            sanitise(docs_frame(spark, letters), everywhere=True).select(
                "doc_id", "text"
            )
        )
    )
    assert (texts[8], texts[11]) == (f"{make_filler_text(9)} ", make_filler_text(11))


def test_everywhere_false_preserves_documents_without_entities(spark, letters):
    texts = dict(
        collect_sorted_rows(
            sanitise(docs_frame(spark, letters), everywhere=False).select(
                "doc_id", "text"
            )
        )
    )
    assert texts[7] == f"{make_filler_text(7)}  {make_filler_text(8)} [IP]"
    assert all(texts[doc_id] == text for doc_id, text in [letters[7], *letters[10:]])


def test_overlapping_entities_and_very_long_inputs(spark):
    rows = [
        (1, "to 10.0.0.1@example.org or +1 10.20.30.40.5 now"),
        (2, f"{'a' * 200_000} @ {'1' * 200_000} 1.2 x@{'b.' * 50_000}c"),
        (3, "é 10.0.0.1 " * 5000),
    ]
    texts = [
        text
        for _, text in collect_sorted_rows(
            sanitise(docs_frame(spark, rows)).select("doc_id", "text")
        )
    ]
    # Every word except "1" occurs only near an entity, so it is removed unless other documents make it common.
    assert texts == [" [EMAIL]  [PHONE] ", " @  1. [EMAIL]", " [IP] " * 5000]
    background_rows = [
        (n, f"to or now {'a' * 200_000} , {'1' * 200_000} , 2 {'é ' * 1000}")
        for n in range(4, 12)
    ]
    texts = [
        text
        for _, text in collect_sorted_rows(
            sanitise(docs_frame(spark, rows + background_rows)).select("doc_id", "text")
        )
    ][:3]
    assert texts == [
        "to [EMAIL] or [PHONE] now",
        f"{'a' * 200_000} @ {'1' * 200_000} 1.2 [EMAIL]",
        "é [IP] " * 5000,
    ]


def test_empty_table(spark):
    assert sanitise(docs_frame(spark, [])).count() == 0


def test_query_lists_entity_spans_by_kind_before_term_spans(spark, medium_dir):
    result = collect_sorted_rows(personal_data_spans(spark, medium_dir))
    docs = read_stored_docs(medium_dir)
    expected_terms = find_revealing_terms_reference(docs)
    assert any(expected_terms.values())
    for row, (doc_id, text) in zip(result, docs, strict=True):
        entities = find_entities_reference(text)
        spans_by_kind = [
            [
                f"{kind}:{start}:{end}"
                for start, end, entity_kind in entities
                if entity_kind == kind
            ]
            for kind in REFERENCE_PII_RULES
        ]
        entity_spans_csv = ",".join(span for spans in spans_by_kind for span in spans)
        assert row[:6] == (
            doc_id,
            *map(len, spans_by_kind),
            digest(entity_spans_csv.encode()),
        )
        term_spans = [
            f"term:{start}:{end}" for start, end in expected_terms[doc_id, text]
        ]
        assert row[6] == ",".join(filter(None, [entity_spans_csv, *term_spans]))


def test_query_adds_term_span_for_entity_seen_in_one_document(spark, tmp_path):
    rows = [
        (1, "Hapax one@example.org"),
        *((n, make_filler_text(n)) for n in range(2, 20)),
    ]
    docs_frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(personal_data_spans(spark, str(tmp_path)))[0][6:] == (
        "email:6:21,term:0:5",
        digest(b" [EMAIL]"),
    )


def test_query_removes_revealing_terms_from_documents_without_entities(
    spark, letters, tmp_path
):
    docs_frame(spark, letters).write.parquet(str(tmp_path / "documents.parquet"))
    sanitised_text = f"{make_filler_text(9)} "
    expected = (
        f"term:{len(sanitised_text)}:{len(letters[7][1])}",
        digest(sanitised_text.encode()),
    )
    assert (
        collect_sorted_rows(personal_data_spans(spark, str(tmp_path)))[7][6:]
        == expected
    )


def get_shuffle_nodes(spark, rows):
    return [
        node
        for node in collect_scans_and_shuffles(
            lambda: sanitise(create_df(spark, rows, DOCS_SCHEMA))
        )
        if node.name == "Exchange"
    ]


def test_text_is_shuffled_once_to_locate_terms_and_their_context(spark):
    shuffles = get_shuffle_nodes(
        spark,
        [
            (1, f"{'word ' * 3000} Hapax Hapax one@example.org"),
            (2, "Hapax"),
            (3, "other"),
        ],
    )
    assert sum(shuffle.rows for shuffle in shuffles if "text" in shuffle.columns) == 2
    assert max(shuffle.rows for shuffle in shuffles) < 100


@pytest.mark.parametrize("name", ["code", "user"])
def test_word_with_entity_prefix_is_a_term_only_if_it_extends_past_the_entity(
    spark, name
):
    rows = [
        (1, "X1 Hapax"),
        *[(None, "X2tail")] * 2,
        (None, None),
        *((n, make_filler_text(n)) for n in range(2, 99)),
    ]
    spans = sanitise(docs_frame(spark, rows), [EntityType(name, "X[0-9]")]).selectExpr(
        "doc_id", "inline(spans)"
    )
    expected = [
        *[(None, 0, 2, name)] * 2,
        *[(None, 0, 6, "term")] * 2,
        (1, 0, 2, name),
        (1, 3, 8, "term"),
    ]
    assert collect_sorted_rows(spans.drop("replacement")) == expected


def test_vocabulary_is_shuffled_once_and_counts_towards_generalisation_classes(spark):
    rows = [
        (1, "Hapax one@example.org"),
        (2, " ".join(f"hap{number}" for number in range(3000))),
        (None, None),
    ]
    assert sum(shuffle.rows >= 3000 for shuffle in get_shuffle_nodes(spark, rows)) == 1
    texts = sanitise(docs_frame(spark, rows)).select("doc_id", "text")
    assert collect_sorted_rows(texts) == [(None, None), (1, "Hap* [EMAIL]"), rows[1]]
