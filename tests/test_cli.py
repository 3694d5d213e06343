from __future__ import annotations

import pytest

from tallyflow import cli
from tests.support import write_input_file, message, collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_runs_job_by_name_with_job_specific_options(spark, job, tmp_path, capsys):
    write_input_file(job.input, "topic_log", [message(1, b"hello", topic="news")])
    table_arg = f"topic_log={job.input_path('topic_log')}"
    export_path = str(tmp_path / "export")
    options = [
        "--topic",
        "news",
        "--template",
        "<%s>",
        "--show",
        "5",
        "--export",
        export_path,
    ]
    cli.main(["relay", "--table", table_arg, "--output", job.output, *options])
    assert "<hello>" in capsys.readouterr().out
    assert collect_sorted_rows(spark.read.parquet(export_path).select("message")) == [
        ("<hello>",)
    ]


@pytest.mark.parametrize(
    ("arguments", "name", "value"),
    [
        (["log-sample", "--rate", "0.5"], "rate", 0.5),
        (["resume", "--max-behind", "7"], "max_behind", 7),
        (["put-fields", "--fields", "a", "b"], "fields", ["a", "b"]),
        (
            ["relay-on-broker", "--servers=x", "--producer-properties", '{"a":"1"}'],
            "producer_properties",
            {"a": "1"},
        ),
    ],
)
def test_parses_options_by_type(arguments, name, value):
    assert (
        getattr(cli.build_parser().parse_args([*arguments, "--output", "out"]), name)
        == value
    )


@pytest.mark.parametrize(
    "arguments",
    [["no-such-job"], ["count-into-service"], ["relay", "--table", "typo=x"]],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main([*arguments, "--output", "out"])


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_rejects_output_directory_used_by_another_job(job):
    write_input_file(job.input, "topic_log", [message(1, b"hello")])
    path_args = ["--input", job.input, "--output", job.output]
    cli.main(["archive", *path_args])
    with pytest.raises(SystemExit, match="holds the output of archive"):
        cli.main(["latest-by-key", *path_args])
