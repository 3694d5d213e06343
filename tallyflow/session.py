"""Spark session configuration and shared scratch directories."""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import SparkSession

from tallyflow.files import OwnedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Threads share the session config, so one must not mistake another's temporary defaults for explicit settings.
_defaults_lock = threading.RLock()

_scoped_scratch_paths: ContextVar[list[OwnedPath]] = ContextVar("short_lived_scratch")


def build_session(
    app_name: str = "tallyflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the library's default config, overridden by `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply `settings` for the duration of the block, skipping keys already set on the session."""
    with _defaults_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@cache
def _get_local_temp_dir() -> str:
    """Return a private temporary directory for local mode, deleted on process exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tallyflow-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory on shared storage that survives executor loss and is deleted on application exit."""
    scratch_dir = OwnedPath(
        spark, f"{_get_shared_dir(spark)}/tallyflow-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    _scoped_scratch_paths.get([]).append(scratch_dir)
    return scratch_dir.path


@contextmanager
def tracked_scratch() -> Iterator[list[OwnedPath]]:
    """Yield a list that tracks the scratch directories created in this block, so the caller can delete them."""
    scratch_dirs: list[OwnedPath] = []
    token = _scoped_scratch_paths.set(scratch_dirs)
    try:
        yield scratch_dirs
    finally:
        _scoped_scratch_paths.reset(token)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch directories created in this block on exit, so they don't accumulate in long-running jobs."""
    with tracked_scratch() as scratch_dirs:
        try:
            yield
        finally:
            for scratch_dir in scratch_dirs:
                scratch_dir.remove()
