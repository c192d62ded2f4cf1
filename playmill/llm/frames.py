"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextvars import copy_context
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from playmill.llm.arrays import lengths_to_offsets, iter_segment_batches
from playmill.operators.partitioning import MAX_TASKS, cores
from playmill.scratch import checkpoint, scratch_scope
from playmill.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    enable_skew_join_optimization,
    configured,
    trim_driver_memory,
)

# Intermediate tables hold high-cardinality hashes, which do not benefit from dictionary encoding.
_WRITER_OPTIONS = {"parquet.enable.dictionary": "false"}

# Bytes of text a task processes at a time, sized so that its temporary arrays stay in the CPU cache.
_SLICE_BYTES = 1 << 19
_LARGE_TASK_BYTES = 128 << 20

# Maximum number of 64-bit keys to broadcast; a hash table of this size takes about 60 MB.
BROADCAST_KEYS = 1_000_000


def materialize(df: DataFrame, settings: Mapping[str, str] | None = None) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, applying any extra ``settings``, and clean up its shuffle files."""
    enable_skew_join_optimization(df.sparkSession)
    trim_driver_memory(df.sparkSession)
    with configured(df.sparkSession, {**SHUFFLE_CLEANUP_SETTINGS, **(settings or {})}):
        return checkpoint(df, _WRITER_OPTIONS)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build_df())


@dataclass
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object along with its class, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, preventing downstream filters from re-evaluating it."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, explode(array(struct_col)))
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def document_key() -> Column:
    """Return the key that identifies and sorts documents: ``doc_id`` (nulls first), then a hash of the text.

    Rows with the same id but different text are distinct documents; exact duplicates count as one.
    """
    # Match the stored key's type exactly, so joins need no cast and can reuse an earlier shuffle.
    return struct("doc_id", xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Left join a key-value table and add the fields of ``build_struct(value)``. The value is null if unmatched."""
    key_col = unique_column_name(df, "key")
    value_col = unique_column_name(df, "value")
    joined_df = df.withColumn(key_col, key).join(
        lookup_df.toDF(key_col, value_col), key_col, "left"
    )
    return with_struct_fields(joined_df, build_struct(col(value_col))).drop(
        key_col, value_col
    )


def semi_join_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Keep rows whose 64-bit ``key`` is in ``keys``, a materialized single-column table that is broadcast if small."""
    name = unique_column_name(df, "wanted")
    keys = keys.toDF(name)
    lookup_df = (
        broadcast(keys)
        if keys.count() <= BROADCAST_KEYS
        else keys.distinct().hint("rebalance")
    )
    return df.join(lookup_df, key == col(name), "left_semi")


def coalesce_small_partitions(df: DataFrame) -> DataFrame:
    """Coalesce small partitions, without a shuffle or idle cores, for work that is cheaper per row in larger tasks."""
    n_tasks = (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        // _LARGE_TASK_BYTES
    )
    return df if n_tasks > MAX_TASKS else df.coalesce(max(n_tasks, cores(df)))


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that hold about ``_SLICE_BYTES`` of text, or a single oversized text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in iter_segment_batches(
            lengths_to_offsets(sizes), _SLICE_BYTES
        ):
            yield batch[start:stop]


def add_columns_in_batches(
    df: DataFrame,
    fields_ddl: str,
    compute: Callable[
        [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, Sequence]]
    ],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the ``fields_ddl`` columns and remove ``drop``. ``compute`` yields a task's rows with their new columns."""
    added_schema = StructType.fromDDL(fields_ddl)
    excluded_names = {name.lower() for name in (*added_schema.names, *drop)}
    passthrough_indices = [
        index
        for index, name in enumerate(df.columns)
        if name.lower() not in excluded_names
    ]
    schema = StructType(
        [*(df.schema[index] for index in passthrough_indices), *added_schema]
    )
    names = schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, new_columns in compute(
            pa.RecordBatch.from_struct_array(batch[0]) for batch in batches
        ):
            yield pa.record_batch(
                [*rows.select(passthrough_indices).columns, *new_columns], names=names
            )

    # Wrap the columns in a struct so that mapInArrow does not parse names such as "a.b" as nested field paths.
    return df.select(struct("*").alias("row")).mapInArrow(append_columns, schema)


def map_texts(
    docs: DataFrame,
    fields_ddl: str,
    compute: Callable[[pa.Array], Sequence],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the ``fields_ddl`` columns, which ``compute`` derives from each slice of texts, and remove ``drop``."""
    return add_columns_in_batches(
        docs,
        fields_ddl,
        lambda batches: (
            (rows, compute(rows["text"])) for rows in iter_text_slices(batches)
        ),
        drop,
    )
