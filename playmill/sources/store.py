"""Read the object store as a table: ``object_key, size_bytes, modified_at, object_bytes, location``.

For a store backed by a Parquet table, each row holds the object's bytes inline. For a directory or bucket, each row
holds the object's location instead and tasks stream from it, so objects can be of any size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Any

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    make_valid_utf8,
    sha2,
    substr,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playmill.operators.partitioning import (
    MAX_TASKS,
    cores,
    repartition_for_fan_out,
    repartition_small_scan,
    task_per_block,
)
from playmill.operators.ranking import with_preceding_aggregates
from playmill.scratch import checkpoint
from playmill.session import enable_skew_join_optimization
from playmill.sources import files
from playmill.sources.tables import is_parquet_table, read_parquet

DAILY_DUMPS_PREFIX = "raw/listens/incrementals/"
FULL_DUMPS_PREFIX = "raw/listens/full/"
METADATA_DUMPS_PREFIX = "raw/metadata/"
LISTEN_ARCHIVE_SUFFIX = ".tar.zst"
METADATA_ARCHIVE_SUFFIX = ".tar.xz"

OBJECTS_SCHEMA = "object_key string, size_bytes bigint, modified_at timestamp_ntz, object_bytes binary"

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modificationTime": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
    }
)
# Directories at this depth are distributed across tasks, and each is listed recursively by a single task.
_PARALLEL_LISTING_DEPTH = 3
_ROWS_PER_BATCH = 64
# Target input size per task, and the estimated cost of opening an object, both in bytes.
_TARGET_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 64 << 10


@dataclass(frozen=True)
class StoredObject:
    """A task-side handle to one object in the store."""

    key: str
    content: pa.Buffer | None
    location: str | None

    def open(self) -> pa.NativeFile:
        """Open the object as a binary input stream."""
        if self.location is None:
            return pa.BufferReader(self.content)
        filesystem, path = files.open_task_filesystem(self.location)
        return filesystem.open_input_stream(path, compression=None)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store from a Parquet table (``*.parquet``) or by listing a directory or bucket."""
    if is_parquet_table(path):
        return objects_from_table(read_parquet(spark, path, OBJECTS_SCHEMA))
    enable_skew_join_optimization(spark)
    root = files.qualify_path(spark, path).rstrip("/")
    if not files.exists(spark, root):
        raise FileNotFoundError(f"no store at {path}")
    listing = spark.range(1, numPartitions=1).select(
        lit(root).alias("path"), lit(None).cast("long").alias("length")
    )
    for depth in range(_PARALLEL_LISTING_DEPTH + 1):
        expand_dirs = partial(
            _expand_directories, to_the_end=depth == _PARALLEL_LISTING_DEPTH
        )
        listing = repartition_for_fan_out(
            listing.mapInArrow(expand_dirs, from_arrow_schema(_LISTING_SCHEMA))
        )
    return objects_from_listing(_repartition_by_size(checkpoint(listing)), root)


def _repartition_by_size(listing: DataFrame) -> DataFrame:
    """Balance partitions by total file size. Spark would otherwise size them by the small listing itself."""
    cost = col("length") + _OPEN_COST_BYTES
    total_cost = listing.agg(F.sum(cost)).first()[0] or 0
    n_tasks = min(max(total_cost // _TARGET_TASK_BYTES, cores(listing)), MAX_TASKS)
    with_offsets = with_preceding_aggregates(
        listing, [], ["path"], {"before": (F.sum, cost)}
    )
    task_id = (zeroifnull("before") / (total_cost // n_tasks + 1)).cast("int")
    return task_per_block(with_offsets.withColumn("task", task_id), "task", n_tasks)


def _expand_directories(
    batches: Iterator[pa.RecordBatch], to_the_end: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each directory row (null length) with its contents. Spark's own listing would omit empty files."""
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        rows = [entry]
        if entry["length"] is None:
            filesystem, directory = files.open_task_filesystem(entry["path"])
            rows = [
                dict(
                    zip(
                        _LISTING_SCHEMA.names,
                        (
                            entry["path"] + info.path.removeprefix(directory),
                            info.mtime,
                            info.size,
                        ),
                    )
                )
                for info in filesystem.get_file_info(
                    pyarrow.fs.FileSelector(directory, recursive=to_the_end)
                )
                if info.is_file or not to_the_end
            ]
        yield pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)


def objects_from_table(table: DataFrame) -> DataFrame:
    """Add a null ``location`` to objects whose bytes are stored inline."""
    return table.withColumn("location", lit(None).cast("string"))


def objects_from_listing(listing: DataFrame, root: str) -> DataFrame:
    """Convert a listing (``path, modificationTime, length``) of ``root`` to object rows without reading the files."""
    prefix = files.qualify_path(listing.sparkSession, root).rstrip("/") + "/"
    return listing.select(
        substr("path", lit(len(prefix) + 1)).alias("object_key"),
        col("length").alias("size_bytes"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("modified_at"),
        lit(None).cast("binary").alias("object_bytes"),
        col("path").alias("location"),
    )


def key_has_prefix_and_suffix(prefix: str, suffix: str) -> Column:
    """Return a predicate matching objects whose key starts with ``prefix`` and ends with ``suffix``."""
    return col("object_key").startswith(prefix) & col("object_key").endswith(suffix)


def map_objects(
    objects: DataFrame,
    read_rows: Callable[[StoredObject], Iterable[dict[str, Any]]],
    fields: dict[str, pa.DataType],
) -> DataFrame:
    """Flat-map ``read_rows`` over the objects, returning ``object_key`` and the given fields."""
    schema = pa.schema({"object_key": pa.string(), **fields})

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored_objects = (
            StoredObject(key.as_py(), content.as_buffer(), location.as_py())
            for batch in batches
            for key, content, location in zip(*batch.columns)
        )
        rows = (
            {"object_key": obj.key, **row}
            for obj in stored_objects
            for row in read_rows(obj)
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    input_df = repartition_small_scan(
        objects.select("object_key", "object_bytes", "location")
    )
    return input_df.mapInArrow(read_partition, from_arrow_schema(schema))


def compute_object_digests(objects: DataFrame) -> DataFrame:
    """Return ``object_key, sha256`` for each object."""

    def compute_digest(obj: StoredObject) -> Iterator[dict[str, Any]]:
        with obj.open() as stream:
            yield {"sha256": hashlib.file_digest(stream, "sha256").hexdigest()}

    return _compute_inline_or_streamed(
        objects, "sha256", sha2("object_bytes", 256), compute_digest
    )


def read_object_texts(objects: DataFrame) -> DataFrame:
    """Return ``object_key, text`` for small UTF-8 text objects."""

    def read_text(obj: StoredObject) -> Iterator[dict[str, Any]]:
        with obj.open() as stream:
            yield {"text": stream.read().decode(errors="replace")}

    return _compute_inline_or_streamed(
        objects, "text", make_valid_utf8(col("object_bytes").cast("string")), read_text
    )


def _compute_inline_or_streamed(
    objects: DataFrame,
    name: str,
    inline_expr: Column,
    read_rows: Callable[[StoredObject], Iterable[dict[str, Any]]],
) -> DataFrame:
    """Compute a string column in the JVM for inline objects, and by streaming in a Python task for the rest."""
    inline_df = objects.where(col("location").isNull()).select(
        "object_key", inline_expr.alias(name)
    )
    return inline_df.union(
        map_objects(
            objects.where(col("location").isNotNull()), read_rows, {name: pa.string()}
        )
    )
