"""Folder utilities for any Spark-supported file system, built on the Hadoop FileSystem API."""

from __future__ import annotations

import os
import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

Location = str | os.PathLike

# Matches Spark write output: part files, partition folders, markers, staging folders and checksums.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|[^=]+=.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"
)


def child(folder: Location, name: str) -> str:
    """Join a folder path and an entry name. Also works for URIs, which `pathlib` would corrupt."""
    return f"{os.fspath(folder).rstrip('/')}/{name}"


def _open(spark: SparkSession, location: Location):
    path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: Location) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = _open(spark, location)
    return fs.exists(path)


def is_same_path(spark: SparkSession, left: Location, right: Location) -> bool:
    """Return whether two locations resolve to the same fully qualified path."""
    fs_paths = (_open(spark, location) for location in (left, right))
    return len({fs.makeQualified(path).toString() for fs, path in fs_paths}) == 1


def entries(spark: SparkSession, folder: Location) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, path = _open(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def list_empty_files(spark: SparkSession, folder: Location) -> list[str]:
    """Return the names of a folder's zero-byte files, or an empty list if it does not exist."""
    fs, path = _open(spark, folder)
    statuses = fs.listStatus(path) if fs.exists(path) else []
    return [s.getPath().getName() for s in statuses if not s.getLen() and s.isFile()]


def read_first_lines(spark: SparkSession, location: Location) -> dict[str, str]:
    """Read a file, or each non-hidden file in a folder, up to the first LF, keyed by path."""
    fs, path = _open(spark, location)
    hadoop = spark._jvm.org.apache.hadoop
    first_lines = {}
    codecs = hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    for status in fs.listStatus(path) if fs.exists(path) else []:
        file_path = status.getPath()
        if status.isFile() and file_path.getName()[0] not in "._":
            stream = fs.open(file_path)
            codec = codecs.getCodec(file_path)
            line = hadoop.io.Text()
            with closing(
                codec.createInputStream(stream) if codec else stream
            ) as input_stream:
                hadoop.util.LineReader(input_stream, b"\n").readLine(line)
            first_lines[file_path.toString()] = line.toString()
    return first_lines


def escape_glob(location: Location) -> str:
    """Escape glob metacharacters so that readers match the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", os.fspath(location))


def _create_unique_folder(spark: SparkSession, parent: Location) -> str:
    folder = child(parent, f"tillroll-{uuid.uuid4().hex}")
    fs, path = _open(spark, folder)
    fs.mkdirs(path)
    return folder


def folder_until_exit(spark: SparkSession, parent: Location) -> str:
    """Create a folder under `parent` that is deleted when the application exits."""
    folder = _create_unique_folder(spark, parent)
    fs, path = _open(spark, folder)
    fs.deleteOnExit(path)
    return folder


class TemporaryFolder:
    """A new temporary folder under `parent`. Only folders created this way can be removed."""

    def __init__(self, spark: SparkSession, parent: Location):
        self.path = _create_unique_folder(spark, parent)
        self._file_system, self._made = _open(spark, self.path)

    def remove(self) -> None:
        """Recursively delete the folder if it still exists."""
        self._file_system.delete(self._made, True)


def require_safe_to_overwrite(spark: SparkSession, folder: Location) -> None:
    """Raise FileExistsError if the folder contains anything other than previous Spark output.

    Spark's overwrite mode clears its target, so this guards against data loss from a mistyped path.
    """
    for name in entries(spark, folder):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"will not overwrite {folder}: {name} is not an earlier output"
            )
