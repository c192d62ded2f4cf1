"""Helpers for small files and directory listings on any file system that Spark supports."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import quote

import pyarrow.fs
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMPLETION_MARKER = "_COMPLETED"


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and path objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified (absolute, with its scheme) so that executors can resolve it."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def open_task_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for a qualified path, for use inside a Python task."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def write_json(spark: SparkSession, path: str, document: Mapping[str, Any]) -> None:
    """Write one small JSON document, such as settings or run metadata."""
    filesystem, hadoop_path = resolve(spark, path)
    with closing(filesystem.create(hadoop_path, True)) as stream:
        stream.write(
            json.dumps(document, ensure_ascii=False, indent=2, default=str).encode()
        )


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a document written by :func:`write_json`."""
    filesystem, hadoop_path = resolve(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


@contextmanager
def completion_marker(spark: SparkSession, output_dir: str) -> Iterator[None]:
    """Mark ``output_dir`` complete once the ``with`` block succeeds.

    An existing marker is first reset to ``running``, so partially overwritten output is not reported as complete.
    """
    marker_path = f"{output_dir}/{COMPLETION_MARKER}"
    if exists(spark, marker_path):
        write_json(spark, marker_path, {"status": "running"})
    yield
    write_json(spark, marker_path, {"status": "completed"})


def is_complete(spark: SparkSession, output_dir: str) -> bool:
    """Return whether the last run that wrote to ``output_dir`` completed."""
    marker_path = f"{output_dir}/{COMPLETION_MARKER}"
    return (
        exists(spark, marker_path)
        and read_json(spark, marker_path)["status"] == "completed"
    )
