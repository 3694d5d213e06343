"""Run a job or a predefined query by name."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyflow import files, plans
from tallyflow.jobs import (
    consumers,
    delivery,
    hash_store,
    routing,
    sketches,
    topics,
    totals,
    trends,
    wide_column,
    words,
)
from tallyflow.session import build_session
from tallyflow.sources.tables import SCHEMAS
from tallyflow.streaming.job import Job

JOBS: dict[str, Callable[..., DataFrame]] = {
    "running-word-count": words.running_word_count,
    "word-query": words.word_query,
    "live-word-query": words.live_word_query,
    "count-from-source": words.count_from_source,
    "match-counts-with-deltas": words.match_counts_with_deltas,
    "word-lookup": words.word_lookup,
    "word-count-history": words.word_count_history,
    "hourly-word-counts": trends.hourly_word_counts,
    "rolling-top-words": trends.rolling_top_words,
    "recent-word-counts": trends.recent_word_counts,
    "vocabulary-size": sketches.vocabulary_size,
    "heavy-words": sketches.heavy_words,
    "estimated-word-query": sketches.estimated_word_query,
    "word-totals": totals.word_totals,
    "aggregate-in-store": totals.aggregate_in_store,
    "persist-deltas": totals.persist_deltas,
    "count-into-hash": hash_store.count_into_hash,
    "count-into-service": hash_store.count_into_service,
    "export-hashes": hash_store.export_hashes,
    "enrich-from-store": hash_store.enrich_from_store,
    "write-and-look-up": wide_column.write_and_look_up,
    "write-and-look-up-in-service": wide_column.write_and_look_up_in_service,
    "add-to-counters": wide_column.add_to_counters,
    "put-fields": wide_column.put_fields,
    "enrich-from-cells": wide_column.enrich_from_cells,
    "relay": topics.relay,
    "relay-on-broker": topics.relay_on_broker,
    "publish-sentences": topics.publish_sentences,
    "watch-topics": topics.watch_topics,
    "measure-throughput": topics.measure_throughput,
    "archive": topics.archive,
    "latest-by-key": topics.latest_by_key,
    "filter-resends": topics.filter_resends,
    "unpack-records": topics.unpack_records,
    "record-ranges": topics.record_ranges,
    "count-words-in-ranges": topics.count_words_in_ranges,
    "resume": consumers.resume,
    "commit-progress": consumers.commit_progress,
    "redeliver": consumers.redeliver,
    "track-deliveries": delivery.track_deliveries,
    "redrive-dead-letters": delivery.redrive_dead_letters,
    "find-timeouts": delivery.find_timeouts,
    "receive-messages": delivery.receive_messages,
    "send-messages": delivery.send_messages,
    "route-by-channel": routing.route_by_channel,
    "route-by-lateness": routing.route_by_lateness,
    "route-by-model": routing.route_by_model,
    "merge-texts": routing.merge_texts,
    "drop-replays": routing.drop_replays,
    "log-sample": routing.log_sample,
}

# Maps a job to the upstream job whose output directory it may reuse.
_FOLLOWS = {"redrive-dead-letters": "track-deliveries"}

# argparse options for job-specific parameters, keyed by type annotation prefix.
_ARGUMENT_FORMS = {
    "int": {"type": int},
    "float": {"type": float},
    "Sequence": {"nargs": "+"},
    "Mapping": {"type": json.loads, "metavar": "JSON"},
}


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_table_location(text: str) -> tuple[str, str]:
    name, path = _parse_assignment(text)
    if name not in SCHEMAS:
        raise argparse.ArgumentTypeError(
            f"there is no table {name!r}; the tables are {', '.join(SCHEMAS)}"
        )
    return name, path


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--input",
        default=".",
        help="folder that holds each input table as <name>.parquet",
    )
    add(
        "--conf",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    add("--export", metavar="PATH", help="write the result to this new Parquet folder")
    add("--show", type=int, default=0, metavar="N", help="print N rows of the result")
    return parser


def _build_job_parser() -> argparse.ArgumentParser:
    parser = _build_common_parser()
    add = parser.add_argument
    add(
        "--output",
        required=True,
        help="folder for the job's tables; use it again to continue",
    )
    add(
        "--table",
        type=_parse_table_location,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="a table elsewhere",
    )
    add(
        "--files-per-trigger",
        type=int,
        metavar="N",
        help="most files of each input in one micro-batch",
    )
    add(
        "--pace",
        type=_parse_table_location,
        action="append",
        default=[],
        metavar="NAME=N",
        help="the same for one input",
    )
    add(
        "--sentences-from",
        metavar="SOURCE",
        help="stream sentences from 'replay', 'random' or module:function",
    )
    add(
        "--interval",
        help="keep running, and look for input this often, such as '10 seconds'",
    )
    add(
        "--whole-batches",
        action="store_true",
        help="promise that no batch is cut between micro-batches",
    )
    add(
        "--leave-open",
        action="store_true",
        help="hold the newest batch back, as more of it may follow",
    )
    add("--ended", action="store_true", help="declare that no more input will come")
    add(
        "--set-aside-stale",
        action="store_true",
        help="set batches aside that come too late, instead of failing",
    )
    return parser


def _get_keyword_parameters(job_fn: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job_fn).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    type_kwargs = next(
        (
            kwargs
            for prefix, kwargs in _ARGUMENT_FORMS.items()
            if parameter.annotation.startswith(prefix)
        ),
        {},
    )
    if parameter.default is parameter.empty:
        extra_kwargs = {"required": True}
    else:
        extra_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"), **type_kwargs, **extra_kwargs
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_fn in JOBS.items():
        description = inspect.getdoc(job_fn)
        job_parser = subparsers.add_parser(
            name,
            parents=[_build_job_parser()],
            help=description.splitlines()[0],
            description=description,
        )
        for parameter in _get_keyword_parameters(job_fn):
            _add_parameter(job_parser, parameter)
    query_parser = subparsers.add_parser(
        "query", parents=[_build_common_parser()], help="Run a ready-made query once."
    )
    query_parser.add_argument(
        "name",
        choices=sorted(plans.catalog()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.set_defaults(show=20)
    return parser


def _claim_output(job: Job, name: str) -> None:
    """Reserve the output directory for one job, since reusing another job's checkpoint would skip input."""
    marker_path = job.output_path("_job")
    if not files.exists(job.spark, marker_path):
        files.write_text_atomically(job.spark, marker_path, name)
    owner = files.read_text(job.spark, marker_path)
    if owner not in (name, _FOLLOWS.get(name)):
        raise SystemExit(
            f"{job.output} holds the output of {owner}; give {name} a folder of its own"
        )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = Job(
        spark,
        options.input,
        options.output,
        tables=dict(options.table),
        files_per_trigger=options.files_per_trigger,
        paces={name: int(count) for name, count in options.pace},
        interval=options.interval,
        whole_batches=options.whole_batches,
        leave_open=options.leave_open,
        ended=options.ended,
        set_aside_stale=options.set_aside_stale,
    )
    _claim_output(job, options.job)
    if options.sentences_from:
        job = replace(
            job,
            feeds={
                "sentences": words.create_sentence_feed(job, options.sentences_from)
            },
        )
    job_fn = JOBS[options.job]
    return job_fn(
        job,
        **{
            parameter.name: getattr(options, parameter.name)
            for parameter in _get_keyword_parameters(job_fn)
        },
    )


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyflow").setLevel(logging.INFO)
    spark = build_session(f"tallyflow {options.job}", dict(options.conf))
    result_df = (
        plans.catalog()[options.name](spark, options.input)
        if options.job == "query"
        else _run_job(spark, options)
    )
    if options.export:
        result_df.write.parquet(options.export)
        result_df = spark.read.parquet(options.export)
    if options.show:
        result_df.show(options.show)
