"""Kafka source and sink. Topics are read with the same schema as a stored message log.

Requires Spark's Kafka connector on the classpath: `--packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2`.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallyflow.functions.clock import to_aware_datetime

# A record counts as sent once the partition leader acknowledges it.
DEFAULT_PRODUCER_CONFIG = {"acks": "1"}


def _to_log_schema(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("logged_at"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
    )


@dataclass(frozen=True)
class Broker:
    """Connection settings for a Kafka broker.

    Attributes:
        servers: Bootstrap servers, as "host:port,host:port".
        consumer, producer: Kafka client properties, such as "fetch.max.bytes" or "acks".
        connector: The Spark data source format used to connect to the broker.
    """

    servers: str
    consumer: Mapping[str, str] = field(default_factory=dict)
    producer: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def _client_options(self, properties: Mapping[str, str]) -> dict[str, str]:
        return {
            f"kafka.{key}": value
            for key, value in {**properties, "bootstrap.servers": self.servers}.items()
        }

    def subscription(
        self,
        topics: str,
        *,
        is_pattern: bool = False,
        start: str | datetime = "earliest",
        messages_per_trigger: int | None = None,
        skip_lost_offsets: bool = False,
    ) -> dict[str, str]:
        """Build options for `stream` or `read` that subscribe to comma-separated topics or a topic pattern.

        `start` is "earliest", "latest" or a timestamp, and is ignored once the stream has checkpointed offsets.
        If those offsets are no longer in the log, the stream fails unless `skip_lost_offsets` is set.
        """
        options = self._client_options(self.consumer)
        options["subscribePattern" if is_pattern else "subscribe"] = topics
        options["failOnDataLoss"] = str(not skip_lost_offsets).lower()
        if start in ("earliest", "latest"):
            options["startingOffsets"] = start
        else:
            options["startingTimestamp"] = str(
                int(to_aware_datetime(start).timestamp() * 1000)
            )
            options["startingOffsetsByTimestampStrategy"] = "latest"
        if messages_per_trigger is not None:
            options["maxOffsetsPerTrigger"] = str(messages_per_trigger)
        return options

    def assignment(
        self, topic: str, offset_ranges: Mapping[int, range]
    ) -> dict[str, str]:
        """Build options for `read` that replay a past batch from an exact offset range per partition."""
        return {
            **self._client_options(self.consumer),
            "assign": json.dumps({topic: list(offset_ranges)}),
            "startingOffsets": json.dumps(
                {topic: {partition: r.start for partition, r in offset_ranges.items()}}
            ),
            "endingOffsets": json.dumps(
                {topic: {partition: r.stop for partition, r in offset_ranges.items()}}
            ),
        }

    def stream(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        return _to_log_schema(
            spark.readStream.format(self.connector).options(**options).load()
        )

    def read(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        return _to_log_schema(
            spark.read.format(self.connector).options(**options).load()
        )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of (topic, key, value) with at-least-once delivery."""
        options = self._client_options({**DEFAULT_PRODUCER_CONFIG, **self.producer})
        return (
            df.select("topic", "key", "value")
            .writeStream.format(self.connector)
            .options(**options)
        )
