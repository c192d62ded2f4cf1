"""Split files and byte streams into numbered lines for parallel parsing."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from typing import IO, Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    posexplode_outer,
    sequence,
    split,
)

from playmill.operators.partitioning import task_per_block
from playmill.operators.ranking import with_preceding_aggregates
from playmill.scratch import checkpoint
from playmill.sources import files
from playmill.sources.store import StoredObject, map_objects

CHUNK_BYTES = 1 << 20
# Text from objects above this size is shuffled before parsing; smaller objects are parsed by the task that reads them.
LARGE_OBJECT_BYTES = 4 << 20
RANGE_BYTES = 128 << 20


def iter_line_chunks(stream: IO[bytes]) -> Iterator[dict[str, Any]]:
    """Split a stream into line-aligned chunks, each with its starting line number."""
    first_line = 1
    while chunk := stream.read(CHUNK_BYTES) + stream.readline():
        yield {"first_line": first_line, "chunk": chunk.removesuffix(b"\n")}
        first_line += chunk.count(b"\n")


def read_object_lines(
    objects: DataFrame,
    read_chunks: Callable[[StoredObject], Iterable[dict[str, Any]]],
    fields: dict[str, pa.DataType],
) -> DataFrame:
    """Return ``object_key``, ``fields``, ``line_no`` and ``line`` for the chunks that ``read_chunks`` yields.

    Chunks use the :func:`iter_line_chunks` format. Rows without a chunk are passed through with a null ``line``.
    """
    chunk_fields = {**fields, "first_line": pa.int64(), "chunk": pa.binary()}
    is_large = col("size_bytes") > LARGE_OBJECT_BYTES
    chunks = map_objects(objects.filter(~is_large), read_chunks, chunk_fields).union(
        map_objects(objects.filter(is_large), read_chunks, chunk_fields).hint(
            "rebalance"
        )
    )
    return _explode_numbered_lines(chunks, list(fields))


def read_range_lines(objects: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return ``object_key, line_no, line`` for uncompressed files, reading byte ranges in parallel.

    Each range reads the lines that follow its line feeds, even past the end of the range, so a split boundary can fall
    anywhere, including inside a multi-byte character. A first pass counts the line feeds in each range, and their
    running total determines the line numbers.
    """
    start_offsets = sequence(
        lit(0), greatest(col("size_bytes") - 1, lit(0)), lit(range_bytes)
    )
    ranges = checkpoint(
        objects.select("object_key", "location", explode(start_offsets).alias("start"))
    )
    n_ranges = ranges.count()

    def repartition_ranges(df: DataFrame) -> DataFrame:
        task_id = pmod(
            F.hash("object_key") + floor(col("start") / range_bytes),
            lit(max(n_ranges, 1)),
        )
        return task_per_block(
            df.withColumn("task", task_id.cast("int")), "task", n_ranges
        ).drop("task")

    def add_line_feed_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                _count_line_feeds(row["location"], row["start"], range_bytes)
                for row in batch.to_pylist()
            ]
            yield batch.append_column("n_feeds", pa.array(counts, pa.int64()))

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for chunk in _iter_range_chunks(
                row["location"], row["start"], range_bytes, row["feeds_before"] or 0
            ):
                yield pa.RecordBatch.from_pylist(
                    [{"object_key": row["object_key"], **chunk}]
                )

    with_counts = checkpoint(
        repartition_ranges(ranges).mapInArrow(
            add_line_feed_counts, f"{ranges.schema.toDDL()}, n_feeds long"
        )
    )
    with_offsets = with_preceding_aggregates(
        with_counts,
        ["object_key"],
        ["start"],
        {"feeds_before": (F.sum, col("n_feeds"))},
    )
    ranges_to_read = with_offsets.filter((col("start") == 0) | (col("n_feeds") > 0))
    return _explode_numbered_lines(
        repartition_ranges(ranges_to_read).mapInArrow(
            read_chunks, "object_key string, first_line long, chunk binary"
        ),
        [],
    )


def _open_at_offset(location: str, offset: int) -> io.BufferedReader:
    filesystem, path = files.open_task_filesystem(location)
    stream = io.BufferedReader(filesystem.open_input_file(path), CHUNK_BYTES)
    stream.seek(offset)
    return stream


def _count_line_feeds(location: str, start: int, size: int) -> int:
    with _open_at_offset(location, start) as stream:
        return sum(
            stream.read(min(CHUNK_BYTES, size - offset)).count(b"\n")
            for offset in range(0, size, CHUNK_BYTES)
        )


def _iter_range_chunks(
    location: str, start: int, size: int, preceding_line_feeds: int
) -> Iterator[dict[str, Any]]:
    with _open_at_offset(location, start) as stream:
        first_line = 1
        if start:
            stream.readline()
            first_line = preceding_line_feeds + 2
        while (remaining_bytes := start + size - stream.tell()) >= 0:
            if not (
                chunk := stream.read(min(remaining_bytes, CHUNK_BYTES))
                + stream.readline()
            ):
                break
            yield {"first_line": first_line, "chunk": chunk.removesuffix(b"\n")}
            first_line += chunk.count(b"\n")


def _explode_numbered_lines(chunks: DataFrame, fields: list[str]) -> DataFrame:
    lines = split(make_valid_utf8(col("chunk").cast("string")), "\n")
    return chunks.select("*", posexplode_outer(lines).alias("offset", "line")).select(
        "object_key",
        *fields,
        (col("first_line") + col("offset")).alias("line_no"),
        "line",
    )
