"""File utilities for the shared file system that Spark is configured to use."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow.fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _make_temp_sibling_path(path: str) -> str:
    return f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def commit_directory(spark: SparkSession, staged: str, target: str) -> None:
    """Rename the staging directory to `target`. If nothing was staged, `target` is an empty directory."""
    (fs, staging_dir), (_, target_dir) = _locate(spark, staged), _locate(spark, target)
    fs.mkdirs(staging_dir)
    fs.mkdirs(target_dir.getParent())
    if not fs.rename(staging_dir, target_dir):
        raise OSError(f"could not publish {target}")


def move_in(spark: SparkSession, staged: str, target: str) -> None:
    """Move part files from the subdirectories of `staged` to the matching subdirectories of `target`."""
    fs, pattern = _locate(spark, f"{staged}/*/part-*")
    fs.mkdirs(_locate(spark, target)[1])
    for source_path in (status.getPath() for status in fs.globStatus(pattern) or ()):
        _, target_path = _locate(
            spark,
            f"{target}/{source_path.getParent().getName()}/{source_path.getName()}",
        )
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not publish {target_path}")


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves to the same location on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def from_uri(uri: str) -> str:
    """Percent-decode a URI from `to_uri`, since Spark expects unescaped paths."""
    return unquote(uri)


def get_last_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the file name of the last glob match in sort order, or None if nothing matches."""
    fs, hadoop_path = _locate(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a new text file atomically, so readers never see a partial write."""
    fs, target_path = _locate(spark, path)
    _, temp_path = _locate(spark, _make_temp_sibling_path(path))
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"could not publish {path}")


class OwnedPath:
    """A file or directory that this process creates and can safely delete. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _locate(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def make_temporary_folder(self) -> None:
        """Create the directory and register it for deletion on application exit."""
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)


def resolve_arrow_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and path for Python tasks, which cannot access the Hadoop API."""
    scheme, colon, rest = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        _ARROW_SCHEMES.get(scheme, scheme) + colon + rest
    )


def list_data_files(
    system: pyarrow.fs.FileSystem, path: str
) -> list[pyarrow.fs.FileInfo]:
    """List data files at or below a path. As in Spark, names starting with a dot or underscore are hidden."""
    info = system.get_file_info(path)
    if info.is_file:
        return [info]
    entries = system.get_file_info(
        pyarrow.fs.FileSelector(path, recursive=True, allow_not_found=True)
    )
    return [
        entry
        for entry in entries
        if entry.is_file and not re.search(r"/[._]", entry.path[len(path) :])
    ]


@contextmanager
def publishing(
    system: pyarrow.fs.FileSystem, path: str
) -> Iterator[pyarrow.NativeFile]:
    """Open a hidden temporary file for a Python task to write, and move it to `path` on success."""
    temp_path = _make_temp_sibling_path(path)
    system.create_dir(posixpath.dirname(path))
    with system.open_output_stream(temp_path) as stream:
        yield stream
    system.move(temp_path, path)
