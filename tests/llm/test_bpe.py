from __future__ import annotations

import random
import sys
from collections import Counter
from itertools import batched

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.llm.bpe import LONG_WORD_BYTES, Codec, Vocabulary, decode, encode
from tallyflow.llm.inputs import load_multilingual_vocabulary
from tallyflow.llm.queries import bpe_round_trip
from tests.llm.corpora import (
    assert_columns_pass_through,
    digest,
    docs_frame,
    edge_case_docs,
    read_stored_docs,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, create_df, collect_sorted_rows


def make_tiktoken_encoder(vocabulary):
    pattern = vocabulary.pattern
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary)


@settings(deadline=None, max_examples=50)
@given(texts=st.lists(st.text() | st.text(" \n\t\x1c\x85  'stdrevml1²ae"), max_size=8))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_unicode_character_classes_match_tiktoken():
    # A character's first byte merges with the preceding byte if and only if both are in the same word.
    pairs = [
        prefix + bytes([byte]) for prefix in (b"a", b"1", b"!") for byte in range(256)
    ]
    tokens = [*(bytes([byte]) for byte in range(256)), *pairs]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        "".join(f"a{char}\n1{char}\n!{char}\n" for char in chars)
        for chars in batched(assigned_chars, 100)
    ]
    actual_ids = Codec(vocabulary).encode(pa.array(texts)).to_pylist()
    reference_encode = make_tiktoken_encoder(vocabulary)
    assert [
        hex(ord(text[1]))
        for text, ids in zip(texts, actual_ids)
        if ids != reference_encode(text)
    ] == []


@pytest.mark.parametrize("length", [LONG_WORD_BYTES, LONG_WORD_BYTES + 1, 5000])
def test_long_word_merges_match_tiktoken(codec, expected_ids, length):
    texts = [
        "a" * length,
        "=" * length,
        "".join(random.Random(length).choices("etaoinshr", k=length)),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_ties_merge_leftmost_and_whole_word_tokens_skip_merging():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aab": 256,
        b"aa": 257,
        b"ba": 258,
        b"xyz": 259,
    }
    vocabulary = Vocabulary(ranks, r"\S+|\s+")
    texts = ["aaa", "xyz", "xyzx", "aabaa", "baaab" * 80]
    ids = Codec(vocabulary).encode(pa.array(texts)).to_pylist()
    assert ids[:3] == [[257, 97], [259], [120, 121, 122, 120]]
    assert ids == list(map(make_tiktoken_encoder(vocabulary), texts))


def test_word_cache_eviction_does_not_affect_encoding(
    vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr("tallyflow.llm.bpe._REMEMBERED_WORDS", 2)
    codec = Codec(vocabulary)
    for text in ("kalomi rentu vorni", "vorni kalomi peldo", " vorni"):
        assert codec.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_edge_case_rows(spark, vocabulary, expected_ids):
    rows = [*edge_case_docs(), (1, "<|endoftext|> is ordinary text")]
    encoded = encode(with_conflicting_columns(docs_frame(spark, rows)), vocabulary)
    assert all(
        ids == expected_ids(text or "")
        for text, ids in encoded.select("text", "token_ids").collect()
    )
    decoded = decode(encoded, vocabulary)
    assert collect_row_counts(decoded.select("doc_id", "decoded")) == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )
    assert_columns_pass_through(decoded)


def test_malformed_text_is_encoded_as_the_replacement_character(spark, vocabulary):
    # Synthetic text that is deliberately invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert collect_sorted_rows(
        encode(docs, vocabulary, keep=[], round_trip=True).select("decoded")
    ) == [("a�b".encode(),)]


def test_null_lists_decode_to_empty_bytes_and_unknown_ids_raise(codec):
    assert codec.decode(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [
        b"",
        b"",
    ]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[1, 10**6]], pa.list_(pa.int32())))


def test_empty_tables(spark, vocabulary):
    assert encode(docs_frame(spark, []), vocabulary, round_trip=True).count() == 0
    assert decode(create_df(spark, [], "token_ids array<int>"), vocabulary).count() == 0


def test_query_hashes_token_ids_and_decoded_bytes(spark, small_dir, expected_ids):
    encoded = [
        (doc_id, expected_ids(text), text)
        for doc_id, text in read_stored_docs(small_dir)
    ]
    assert collect_sorted_rows(bpe_round_trip(spark, small_dir)) == [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids)).encode()),
            digest(text.encode()),
        )
        for doc_id, ids, text in encoded
    ]
