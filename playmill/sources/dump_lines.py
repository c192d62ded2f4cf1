"""Read unpacked dumps as a table of text lines: ``dump_name, member_path, line_no, line``."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, regexp_replace

from playmill.sources.store import StoredObject, read_store
from playmill.sources.tables import is_parquet_table, read_parquet
from playmill.sources.text_chunks import (
    RANGE_BYTES,
    iter_line_chunks,
    read_object_lines,
    read_range_lines,
)

DUMP_LINES_SCHEMA = "dump_name string, member_path string, line_no bigint, line string"


def read_dump_lines(
    spark: SparkSession,
    path: str,
    file_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read dump lines from a Parquet table (``*.parquet``) or from a directory with one subdirectory per dump.

    ``file_filter`` filters a DataFrame by ``dump_name`` and ``member_path``. For a directory it is applied to the
    listing, which includes hidden files, so only matching files are opened. Files larger than ``range_bytes`` are
    split across tasks.
    """
    if is_parquet_table(path):
        return file_filter(read_parquet(spark, path, DUMP_LINES_SCHEMA))
    return read_split_file_lines(file_filter(read_dump_files(spark, path)), range_bytes)


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``dump_name`` and ``member_path`` for every file without reading its text. May contain duplicates."""
    if is_parquet_table(path):
        return read_parquet(spark, path, DUMP_LINES_SCHEMA).select(
            "dump_name", "member_path"
        )
    return with_dump_file_columns(read_store(spark, path))


def with_dump_file_columns(objects: DataFrame) -> DataFrame:
    """Add ``dump_name`` and ``member_path``, parsed from object keys of the form ``dump/member``."""
    return objects.select("*", *_dump_and_member_columns())


def read_split_file_lines(
    objects: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read lines like :func:`read_whole_file_lines`, but split files larger than ``range_bytes`` across tasks."""
    if range_bytes < 1:
        raise ValueError("a range must hold at least one byte")
    needs_split = col("size_bytes") > range_bytes
    lines = read_whole_file_lines(objects.filter(~needs_split))
    if objects.filter(needs_split).isEmpty():
        return lines
    return lines.union(
        read_range_lines(objects.filter(needs_split), range_bytes).select(
            *_dump_and_member_columns(), "line_no", "line"
        )
    )


def read_whole_file_lines(objects: DataFrame) -> DataFrame:
    """Read the lines of files keyed ``dump/member``, with each file read by a single task."""

    def read_chunks(obj: StoredObject) -> Iterator[dict[str, Any]]:
        with io.BufferedReader(obj.open()) as stream:
            yield from iter_line_chunks(stream)

    return read_object_lines(objects, read_chunks, {}).select(
        *_dump_and_member_columns(), "line_no", "line"
    )


def _dump_and_member_columns() -> list[Column]:
    return [
        regexp_extract("object_key", "^([^/]*)/", 1).alias("dump_name"),
        regexp_replace("object_key", "^[^/]*/", "").alias("member_path"),
    ]
