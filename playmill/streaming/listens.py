"""Streaming ingestion of listen dumps. Late data is never dropped, and batch replays are idempotent."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, max_by, struct, when

from playmill.plans import dumps, listens
from playmill.scratch import checkpoint
from playmill.sources import files
from playmill.sources.archives import read_archive_lines
from playmill.sources.batch_store import BatchStore, TableSpec, hash_bucketer
from playmill.sources.dump_lines import with_dump_file_columns, read_split_file_lines
from playmill.sources.store import (
    DAILY_DUMPS_PREFIX,
    LISTEN_ARCHIVE_SUFFIX,
    key_has_prefix_and_suffix,
)
from playmill.sources.tables import write_table
from playmill.sources.text_chunks import RANGE_BYTES
from playmill.streaming.arrivals import run_available_now, run_foreach_batch

_LISTENS_SCHEMA = (
    f"dump_name string, member_path string, line_no bigint, {dumps.FLAT_LISTEN_SCHEMA}"
)
_LEDGER_SCHEMA = """
    object_key string, status string, n_files bigint, n_listens bigint,
    first_listen timestamp_ntz, last_listen timestamp_ntz
"""


def ingest_listens(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse a stream of dump lines, append the results to the ``listens`` table and return that table."""
    listens_df = dumps.dump_listens(lines)
    path = f"{output_dir}/listens"
    run_available_now(
        listens_df.writeStream.format("parquet").option("path", path), output_dir
    )
    return lines.sparkSession.read.schema(listens_df.schema).parquet(path)


def _parse_listen_files(objects: DataFrame, range_bytes: int) -> DataFrame:
    """Parse the listen files in a batch of extracted files. Other files are never opened."""
    return dumps.dump_listens(
        read_split_file_lines(
            with_dump_file_columns(objects).filter(dumps.is_listen_file()), range_bytes
        )
    )


def ingest_files(
    objects: DataFrame, output_dir: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Parse a stream of extracted files, append the results to the ``listens`` table and return that table.

    Files larger than ``range_bytes`` are split across tasks. Line numbering needs a running sum, which streaming
    does not support, so each micro-batch runs as a batch job. It writes partition ``batch=N``, overwritten on replay.
    """
    spark = objects.sparkSession
    path = f"{output_dir}/listens"
    if files.exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(
            f"the file log of {path} would hide new batches from its readers; choose another output"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(
            _parse_listen_files(batch_df, range_bytes), path, f"batch={batch_id}"
        )

    run_foreach_batch(objects, output_dir, write_batch)
    if not files.exists(spark, path):
        return spark.createDataFrame([], _LISTENS_SCHEMA)
    return spark.read.schema(_LISTENS_SCHEMA).parquet(path).drop("batch")


def open_play_count_store(spark: SparkSession, output_dir: str) -> BatchStore:
    """Open the store for the ``counts`` table maintained by :func:`count_plays`."""

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(listens.USER_TRACK_KEY).agg(
            *listens.merge_play_aggregates()
        )

    return BatchStore(
        spark,
        output_dir,
        {
            "counts": TableSpec(
                listens.PLAY_COUNTS_SCHEMA,
                merge_counts,
                hash_bucketer(*listens.USER_TRACK_KEY),
            )
        },
    )


def count_plays(lines: DataFrame, output_dir: str) -> DataFrame:
    """Incrementally update and return play counts per user and track from a stream of dump lines."""
    return _update_play_counts(lines, output_dir, dumps.dump_listens)


def count_file_plays(
    objects: DataFrame, output_dir: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Like :func:`count_plays`, for a stream of extracted files. Files over ``range_bytes`` are split across tasks."""
    return _update_play_counts(
        objects, output_dir, partial(_parse_listen_files, range_bytes=range_bytes)
    )


def _update_play_counts(
    stream_df: DataFrame,
    output_dir: str,
    parse_listens: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_play_count_store(batch_df.sparkSession, output_dir).commit(
            batch_id, counts=listens.play_counts(parse_listens(batch_df))
        )

    run_foreach_batch(stream_df, output_dir, commit_batch)
    return open_play_count_store(stream_df.sparkSession, output_dir).read("counts")


def open_archive_store(spark: SparkSession, output_dir: str) -> BatchStore:
    """Open the store for the ``listens`` and ``ledger`` tables, which :func:`ingest_archives` commits together."""

    def deduplicate_attempts(ledger: DataFrame) -> DataFrame:
        best_attempt = max_by(struct(*ledger.columns[1:]), col("status") == "ingested")
        return (
            ledger.groupBy("object_key")
            .agg(best_attempt.alias("attempt"))
            .select("object_key", "attempt.*")
        )

    table_specs = {
        "listens": TableSpec(f"object_key string, {dumps.FLAT_LISTEN_SCHEMA}"),
        "ledger": TableSpec(_LEDGER_SCHEMA, deduplicate_attempts),
    }
    return BatchStore(spark, output_dir, table_specs)


def ingest_archives(objects: DataFrame, output_dir: str) -> DataFrame:
    """Extract and parse the daily dumps in a stream of store objects and return the ingestion ledger.

    An archive redelivered in a later batch is reprocessed only if its earlier attempts failed.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = open_archive_store(batch_df.sparkSession, output_dir)
        ingested = store.read("ledger").filter(col("status") == "ingested")
        lines = dumps.decode_lines(
            read_archive_lines(batch_df.join(ingested, "object_key", "left_anti"))
        )
        is_listen = dumps.is_accepted()
        parsed_df = checkpoint(
            lines.filter(is_listen | col("line").isNull()).drop(
                "member_path", "line_no", "line"
            )
        )
        ledger = parsed_df.groupBy("object_key").agg(
            when(bool_or("readable"), "ingested").otherwise("failed").alias("status"),
            F.max("n_files").alias("n_files"),
            count_if(is_listen).alias("n_listens"),
            *listens.period(),
        )
        store.commit(
            batch_id,
            listens=parsed_df.filter(is_listen).drop(
                "readable", "n_files", "is_object"
            ),
            ledger=ledger,
        )

    run_foreach_batch(
        objects.filter(
            key_has_prefix_and_suffix(DAILY_DUMPS_PREFIX, LISTEN_ARCHIVE_SUFFIX)
        ),
        output_dir,
        ingest_batch,
    )
    return open_archive_store(objects.sparkSession, output_dir).read("ledger")
