"""Ingest a user-defined source into a job's output directory."""

from __future__ import annotations

import json

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyflow import files
from tallyflow.sources.custom import Source, SplitJournal
from tallyflow.streaming.feeds import SPLIT_JOURNAL, source_feed
from tallyflow.streaming.job import Job


def _processed_splits(query: StreamingQuery) -> int:
    return (
        json.loads(query.lastProgress.json)["sources"][0]["endOffset"]["splits"]
        if query.lastProgress
        else 0
    )


def ingest(
    job: Job, source: Source, name: str, splits_per_batch: int | None = None
) -> DataFrame:
    """Append every row of a source exactly once to `<output>/<name>`, and return the resulting table."""
    path = job.output_path(name)
    stream = source_feed(job, source, splits_per_batch).stream
    writer = stream.writeStream.format("parquet").option(
        "checkpointLocation", job.checkpoint
    )
    # Python data sources do not support the availableNow trigger, so run the query until it is idle.
    query = writer.trigger(processingTime=job.interval or "0 seconds").start(path)
    try:
        if job.interval:
            query.awaitTermination()
        else:
            query.processAllAvailable()
    except StreamingQueryException:
        journal = SplitJournal(files.to_uri(job.spark, job.output_path(SPLIT_JOURNAL)))
        journal.catch_up()
        if hasattr(source, "fail") and len(journal.splits) > _processed_splits(query):
            source.fail(journal.newest)
        raise
    finally:
        query.stop()
    if num_processed := _processed_splits(query):
        # Spark only acknowledges a batch when the next one starts, so acknowledge the last batch explicitly.
        source.acknowledge(num_processed)
    return job.spark.read.schema(source.schema).parquet(path)
