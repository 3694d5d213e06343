"""Tests for broker configuration, with a fake connector that records its inputs. No real broker is required."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceStreamWriter,
    InputPartition,
    WriterCommitMessage,
)
from tallyflow.sources.broker import Broker

BOOTSTRAP_SERVERS = "broker.invalid:9092"


@pytest.fixture
def connector(spark, tmp_path):
    class Subscription(DataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def latestOffset(self):
            return {"next": 2}

        def partitions(self, start, end):
            return [InputPartition(range(start["next"], end["next"]))]

        def read(self, partition):
            return (
                (b"key", b"m%d" % offset, "lines", 0, offset, None)
                for offset in partition.value
            )

    class Producer(DataSourceStreamWriter):
        def write(self, records):
            for record in records:
                (tmp_path / f"sent-{uuid.uuid4().hex}").write_text(
                    json.dumps([record.topic, record.value.decode()])
                )
            return WriterCommitMessage()

    class Sent(DataSourceReader):
        def read(self, partition):
            for file in tmp_path.glob("sent-*"):
                topic, value = json.loads(file.read_text())
                yield None, value.encode(), topic, 0, 0, None

    class Recorder(DataSource):
        def schema(self):
            return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

        def noted(self, reader_or_writer):
            (tmp_path / type(reader_or_writer).__name__).write_text(
                json.dumps(dict(self.options))
            )
            return reader_or_writer

        def streamReader(self, schema):
            return self.noted(Subscription())

        def streamWriter(self, schema, overwrite):
            return self.noted(Producer())

        def reader(self, schema):
            return self.noted(Sent())

    spark.dataSource.register(Recorder)
    return Recorder.name()


def test_subscription_supports_topic_pattern_and_starting_timestamp():
    options = Broker(BOOTSTRAP_SERVERS, consumer={"fetch.max.bytes": "9"}).subscription(
        "lines.*",
        is_pattern=True,
        start=datetime.fromtimestamp(2, UTC),
        messages_per_trigger=7,
        skip_lost_offsets=True,
    )
    assert options == {
        "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
        "kafka.fetch.max.bytes": "9",
        "subscribePattern": "lines.*",
        "startingTimestamp": "2000",
        "startingOffsetsByTimestampStrategy": "latest",
        "maxOffsetsPerTrigger": "7",
        "failOnDataLoss": "false",
    }


def test_assignment_sets_exact_starting_and_ending_offsets():
    options = Broker(BOOTSTRAP_SERVERS).assignment("lines", {3: range(5, 9)})
    assert [
        json.loads(options[name])
        for name in ("assign", "startingOffsets", "endingOffsets")
    ] == [
        {"lines": [3]},
        {"lines": {"3": 5}},
        {"lines": {"3": 9}},
    ]
