from __future__ import annotations

import itertools
from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyflow.functions import chance, clock, codecs, entries, text
from tests.odd_rows import LONG_MAX, LONG_MIN
from tests.support import create_df, split_words_reference


def evaluate(spark, function, values, data_type):
    df = create_df(spark, enumerate(values), f"place int, value {data_type}")
    return (
        df.orderBy("place")
        .select(function(col("value")))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_only_trailing_empty_words_are_dropped(spark):
    expected = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a b  ": ["a", "b"],
        "": [""],
        "   ": [],
        "a\tb\nc": ["a\tb\nc"],
        "A a,": ["A", "a,"],
        "a\n ": ["a\n"],
        "a b　": ["a b　"],
        None: [],
    }
    assert evaluate(spark, text.words, expected, "string") == list(expected.values())


@hypothesis_settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(alphabet=" \t\naé你😀", max_size=8), min_size=30, max_size=60))
def test_word_splitting_matches_reference(spark, texts):
    assert evaluate(spark, text.words, texts, "string") == [
        split_words_reference(value) for value in texts
    ]


def test_upper_case_uses_full_unicode_mapping(spark):
    values = ["straße", "ǆ ŉ ﬁ", "istanbul ı", "é ", "пози", "你好", "100%s", ""]
    assert evaluate(spark, text.upper_case, [*values, None], "string") == [
        *map(str.upper, values),
        None,
    ]


def test_template_inserts_text_literally_and_requires_placeholder(spark):
    rendered = evaluate(
        spark,
        lambda value: text.fill_template(text.RELAY_TEMPLATE, value),
        ["hi", "", "%s %"],
        "string",
    )
    assert rendered == ["I'm hi !", "I'm  !", "I'm %s % !"]
    with pytest.raises(ValueError, match="exactly one"):
        text.fill_template("no place", lit(""))


def test_folder_names_are_path_safe_and_unique_ignoring_case(spark):
    names = evaluate(
        spark,
        text.folder_name,
        ["news", "News", "news\n", "a/b", "..", "", "x" * 999],
        "string",
    )
    assert names[0] == "news"
    assert all(name.startswith("~") and len(name) == 65 for name in names[1:])
    assert len({name.lower() for name in names}) == len(names)


def test_utf8_decoding_matches_python_for_boundary_byte_sequences(spark):
    boundary_bytes = bytes.fromhex("41 80 8f 90 9f a0 bf c0 c2 e0 e4 ed f0 f4 ff")
    values = [
        bytes(sequence)
        for size in range(5)
        for sequence in itertools.product(boundary_bytes, repeat=size)
    ]
    expected_text = [value.decode(errors="replace") for value in values]
    assert evaluate(spark, codecs.decode_utf8, values, "binary") == expected_text
    expected_malformed = [
        decoded.encode() != value for decoded, value in zip(expected_text, values)
    ]
    assert (
        evaluate(spark, codecs.is_malformed_utf8, values, "binary")
        == expected_malformed
    )


def test_int64_codec_uses_eight_big_endian_bytes(spark):
    numbers = [0, 1, -1, 2**31, LONG_MIN, LONG_MAX]
    encoded = [number.to_bytes(8, "big", signed=True) for number in numbers]
    assert evaluate(spark, codecs.encode_int64, numbers, "bigint") == encoded
    decoded = evaluate(
        spark, codecs.decode_int64, [*encoded, b"", b"\0\0\0\1", bytes(9)], "binary"
    )
    assert decoded == [*numbers, None, None, None]


def test_counters_wrap_at_64_bits(spark):
    pairs = [
        [LONG_MAX, 1],
        [LONG_MIN, -1],
        [LONG_MAX, LONG_MAX],
        [LONG_MIN, LONG_MIN],
        [2, 3],
    ]
    sums = evaluate(
        spark,
        lambda pair: codecs.wrapping_add(pair[0], pair[1]),
        pairs,
        "array<bigint>",
    )
    assert sums == [LONG_MIN, LONG_MAX, -2, 0, 5]


def test_time_buckets_and_dates_use_utc_including_before_epoch(spark):
    timestamps = [
        datetime(2025, 3, 3, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    hours = evaluate(
        spark, lambda ts: clock.bucket_start(ts, clock.HOUR), timestamps, "timestamp"
    )
    assert hours == [ts.replace(minute=0, second=0) for ts in timestamps]
    assert evaluate(spark, clock.utc_date, timestamps, "timestamp") == [
        date(2025, 3, 3),
        date(1969, 12, 31),
    ]


def test_parse_entry_requires_full_match(spark):
    malformed = [
        "",
        "[1,2",
        "[1, 2]",
        "[1,2]\n",
        "-1",
        "[1,null]",
        "[1]",
        "[1,2,3,4]",
        "1" * 19,
        "٣",
    ]
    parsed = evaluate(
        spark, entries.parse_entry, ["7", "[3,04]", "[3,4,1]", *malformed], "string"
    )
    assert [tuple(entry.values()) for entry in parsed] == [
        ("plain", None, 7, None),
        ("transactional", 3, 4, None),
        ("opaque", 3, 4, 1),
        *[("malformed", None, None, None)] * len(malformed),
    ]


def test_sampling_respects_rate_and_seed(spark):
    def sample(rate, seed):
        return {
            row.id
            for row in spark.range(20_000)
            .filter(chance.is_sampled(rate, seed, "id"))
            .collect()
        }

    assert sample(0, 1) == set()
    assert len(sample(1, 1)) == 20_000
    assert abs(len(sample(0.01, 1)) - 200) < 60
    assert sample(0.01, 1) != sample(0.01, 2)
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample(10, 1)
