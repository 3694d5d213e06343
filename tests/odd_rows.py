"""Small tables of edge-case values. All data is synthetic, including the invalid bytes and malformed JSON."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

WORDS = [
    "the",
    "the",
    "the",
    "The",
    "",
    "a,",
    "straße",
    "é",
    "é",
    "你好",
    "￮",
    "😀",
    "a\tb",
    "x\n",
    "%s",
    "\0",
]
CHANNELS = [
    None,
    "",
    "news",
    "News",
    "rejected",
    "a/b=c",
    "01",
    "чат",
    " ",
    "__HIVE_DEFAULT_PARTITION__",
    "x" * 300,
]
TOPICS = [
    "lines",
    "lines",
    "lines",
    "lines-",
    "lines-a\nb",
    "Lines",
    "lines\n",
    "headlines",
    "tallies",
    "blobs",
    "",
]
TXIDS = [-3, 0, 1, 2, 5, 16_384, 2**40]
OFFSETS = [*range(-2, 30), 16_383, 16_384, 16_385, 2**32, 2**32 + 1, 2**61]

INVALID_UTF8 = [
    b"a\xffb",
    b"\xe4\xb8",
    b"\xed\xa0\x80 x",
    b"\xc0\xaf",
    b"\xf0\x9f\x98 \x80\x80",
    "�".encode(),
]
RECORD_PAYLOADS = [
    b'[{"word":"a","count":1},{"word":"\\u00e9\\"","count":-9223372036854775808}]',
    b' [ {"count": 2, "via": {"word": 3}}, {"word": null}, {"Word": "a"}, {} ] ',
    b'[{"word":"a\xff","count":9223372036854775807}]',
    b"[]",
    b'[{"word":"a","count":9223372036854775808}]',
    b'[{"word":"a","count":1.0}]',
    b'[{"word":"a","count":"1"}]',
    b'[{"word":1,"count":1}]',
    b'[{"word":"a","count":true}]',
    b'[{"word":"a","count":1},null]',
    b'[{"word":"a","count":1},[]]',
    b'[{"word":"a","count":1}] x',
    b'[{"word":"a","count":1}]]',
    b"[{'word':'a'}]",
    b'{"word":"a","count":1}',
    b'[{"word":"a"',
    b"null",
    b"",
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    '{"offset":5}',
    '{"offset":"5","topology":{"id":"relay-3"}}',
    '{"offset":5.0,"topology":{"id":"relay-3"}}',
    '{"offset":5,"topology":{"id":3}}',
    '{"offset":5,"topology":"relay-3"}',
    '{"offset":5,"topology":{"id":"relay-3"}} }',
    '[{"offset":5,"topology":{"id":"relay-3"}}]',
    '{"offset":5,"topology":{"id":"rel',
]
ENTRIES = [
    "[1,4]",
    "[01,007]",
    "[5,999999999999999999]",
    "7",
    "[1,2,3]",
    "",
    "[1,null]",
    "[1, 2]",
    "[1,2]\n",
    "[-1,2]",
]


def encode_int64(value: int) -> bytes:
    return value.to_bytes(8, "big", signed=True)


CELL_BYTES = [
    encode_int64(5),
    encode_int64(-1),
    encode_int64(LONG_MAX),
    encode_int64(LONG_MIN),
    b"12345678",
    b"\0\0\0\1",
    b"",
]


class _EdgeCaseRowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def text(self) -> str | None:
        sentence = " ".join(self.random.choices(WORDS, k=self.random.randint(1, 8)))
        return self.pick([None, "", "   ", sentence + "  ", *[sentence] * 8])

    def time(self) -> datetime:
        step = self.pick(
            [
                timedelta(hours=1),
                timedelta(minutes=10),
                timedelta(seconds=30),
                timedelta(hours=12),
            ]
        )
        return (
            datetime(2025, 3, 4, 12, tzinfo=UTC)
            + step * self.random.randint(-3, 1)
            + self.jitter()
        )

    def jitter(self) -> timedelta:
        return timedelta(microseconds=self.pick([-1, 0, 0, 0, 1]))

    def any_time(self) -> datetime | None:
        return self.pick(
            [
                None,
                datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
                *[self.time()] * 10,
            ]
        )

    def number(self) -> int | None:
        return self.pick([None, 0, 1, 1, -1, 400, -700, INT_MIN, INT_MAX])

    def keyed(self, count: int, num_key_fields: int, row_factory) -> list[tuple]:
        """Generate `count` rows and deduplicate them on the first `num_key_fields` fields."""
        return list(
            {
                record[:num_key_fields]: record
                for record in (row_factory() for _ in range(count))
            }.values()
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def message(self) -> tuple:
        topic, text = self.pick(TOPICS), self.text()
        payloads = (
            RECORD_PAYLOADS
            if topic == "tallies"
            else [None, b"", b"", text and text.encode(), *INVALID_UTF8]
        )
        key = self.pick([None, b"", b"k", b"\xff"])
        payload = self.pick(payloads)
        return (
            topic,
            self.pick([0, 1, 2]),
            self.pick(OFFSETS),
            self.any_time(),
            key,
            payload,
        )

    def commit(self, commit_id: int) -> tuple:
        body = json.dumps(
            {
                "topology": {"id": self.pick(["relay-3", "relay-2"])},
                "offset": self.pick(OFFSETS),
            }
        )
        consumer_key = (
            self.pick(["relay", "relay", "Relay"]),
            self.pick(TOPICS[:4]),
            self.pick([0, 1, 2, 9]),
        )
        return (
            commit_id,
            *consumer_key,
            self.time(),
            self.pick([body, body, self.pick(MALFORMED_BODIES)]),
        )

    def offset_range(self) -> tuple:
        start = self.pick([LONG_MIN, *OFFSETS])
        end = self.pick(
            [max(LONG_MIN, start + self.random.randint(-1, 6))] * 4
            + [self.pick(OFFSETS)]
        )
        return (
            self.pick(TXIDS),
            self.pick([1, 1, 2]),
            self.pick(TOPICS[:4]),
            self.pick([0, 1, 9]),
            start,
            end,
        )

    def receipt(self) -> tuple:
        position = self.pick(TOPICS[:4]), self.pick([0, 9]), self.pick(OFFSETS)
        outcome = self.pick(["ack", "ack", "ACK", "fail", None])
        return (
            self.pick(["relay", "", "a/b"]),
            *position,
            self.time(),
            outcome,
            self.any_time(),
        )

    def stream_tuple(self, tuple_id: int) -> tuple:
        source = self.pick(["intake", "parse", "parse", "score", "Intake"]), self.pick(
            [0, 1, 15, 16, -1]
        )
        stream = self.pick(["main", "main", "side", "Side"])
        tag = self.pick([None, "", "t", "T", "你"])
        measures = (
            self.pick([None, 1, 2]),
            self.pick([None, -2, 0, 1, 1, 7]),
            self.number(),
        )
        anchors = (
            self.pick([None, None, tuple_id - 1, self.random.randint(-10, 160)])
            for _ in range(2)
        )
        return tuple_id, self.pick(TXIDS), *source, stream, tag, *measures, *anchors


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table. Only each table's key constraints are guaranteed to hold."""
    generator = _EdgeCaseRowGenerator(seed)
    pick, words = generator.pick, [*WORDS, "unseen"]

    def make_sentence(sentence_id: int) -> tuple:
        return (
            sentence_id,
            pick(TXIDS),
            pick([None, -1, 7, 7]),
            pick(CHANNELS),
            generator.any_time(),
            generator.text(),
        )

    def make_delta() -> tuple:
        word = pick([None, *WORDS, f"rare{pick(range(30))}"])
        return (
            pick(range(150)),
            pick(TXIDS),
            pick([1, 1, 2, 4]),
            word,
            generator.number(),
        )

    def make_cell() -> tuple:
        column = pick(["cf", "cf", "meta"]), pick(["count", "count", "peak", "Count"])
        return pick(words), *column, pick([-1, 5, LONG_MAX]), pick(CELL_BYTES)

    def make_outcome() -> tuple:
        return (
            pick(range(70)),
            pick([0, 1, 1, 2, 2, 3, 4, 5, LONG_MAX]),
            pick([True, False, False]),
            generator.any_time(),
        )

    return {
        "documents": [
            (doc_id, generator.text(), None, None, None) for doc_id in range(20)
        ],
        "sentences": generator.with_copies(
            [make_sentence(i * 3 - 20) for i in range(150)]
        ),
        "word_requests": [
            (
                n,
                pick([None, -9, 3, LONG_MAX, *TXIDS]),
                generator.time(),
                generator.text(),
            )
            for n in range(40)
        ],
        "word_deltas": generator.keyed(200, 3, make_delta),
        "hash_entries": generator.keyed(
            40, 2, lambda: (pick(["wc", "wc", "WC"]), pick(words), pick(ENTRIES))
        ),
        "wide_cells": generator.keyed(90, 4, make_cell),
        "topic_log": generator.with_copies(generator.keyed(900, 3, generator.message)),
        "log_receipts": generator.with_copies(
            [generator.receipt() for _ in range(200)]
        ),
        "offset_commits": [generator.commit(i * 1000) for i in range(80)],
        "batch_ranges": generator.keyed(80, 4, generator.offset_range),
        "tracked_messages": [
            (n, pick([None, "", "r", "R"]), generator.time(), generator.text())
            for n in range(-3, 60)
        ],
        "delivery_outcomes": generator.with_copies(
            generator.keyed(600, 2, make_outcome)
        ),
        "stream_tuples": [
            generator.stream_tuple(tuple_id) for tuple_id in range(-5, 150)
        ],
    }
