"""Incremental streaming jobs that process the files added to an inbox since the last run, then stop.

An inbox contains Parquet files with the input table's rows or, with ``raw``, the original extracted files or
archives. An extracted file larger than ``range_bytes`` is split across multiple tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from playmill.operators.totals import count_table_rows
from playmill.plans.festival_index import WRITES_SCHEMA
from playmill.plans.library import EVENTS_SCHEMA
from playmill.sources.dump_lines import DUMP_LINES_SCHEMA
from playmill.sources.store import OBJECTS_SCHEMA, objects_from_table
from playmill.sources.text_chunks import RANGE_BYTES
from playmill.streaming import library, listens, vectors
from playmill.streaming.arrivals import read_object_stream, read_parquet_stream


def stream_listens(
    spark: SparkSession,
    inbox: str,
    output: str,
    files_per_batch: int | None = None,
    raw: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Append listens from new dump files to the ``listens`` table."""
    if raw:
        listens_df = listens.ingest_files(
            read_object_stream(spark, inbox, files_per_batch), output, range_bytes
        )
    else:
        listens_df = listens.ingest_listens(
            read_parquet_stream(spark, inbox, DUMP_LINES_SCHEMA, files_per_batch),
            output,
        )
    return count_table_rows(n_listens=listens_df)


def stream_play_counts(
    spark: SparkSession,
    inbox: str,
    output: str,
    files_per_batch: int | None = None,
    raw: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Update the stored play counts from new dump files."""
    if raw:
        counts = listens.count_file_plays(
            read_object_stream(spark, inbox, files_per_batch), output, range_bytes
        )
    else:
        counts = listens.count_plays(
            read_parquet_stream(spark, inbox, DUMP_LINES_SCHEMA, files_per_batch),
            output,
        )
    return count_table_rows(n_pairs=counts)


def stream_archives(
    spark: SparkSession,
    inbox: str,
    output: str,
    files_per_batch: int | None = None,
    raw: bool = False,
) -> DataFrame:
    """Extract and parse new daily archives, recording each one in the ingestion ledger."""
    if raw:
        objects = read_object_stream(spark, inbox, files_per_batch)
    else:
        objects = objects_from_table(
            read_parquet_stream(spark, inbox, OBJECTS_SCHEMA, files_per_batch)
        )
    ledger = listens.ingest_archives(objects, output)
    return ledger.groupBy("status").agg(
        count("*").alias("n_archives"), F.sum("n_listens").alias("n_listens")
    )


def stream_likes(
    spark: SparkSession, inbox: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Apply new library events to the stored likes."""
    events = read_parquet_stream(spark, inbox, EVENTS_SCHEMA, files_per_batch)
    return count_table_rows(n_likes=library.apply_like_stream(events, output))


def stream_playlists(
    spark: SparkSession, inbox: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Apply new library events to the stored playlists."""
    events = read_parquet_stream(spark, inbox, EVENTS_SCHEMA, files_per_batch)
    return count_table_rows(n_playlists=library.apply_playlist_stream(events, output))


def stream_vectors(
    spark: SparkSession, inbox: str, index: str, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert new vector writes into the festival index, and count accepted and rejected writes."""
    return vectors.upsert_vector_stream(
        read_parquet_stream(spark, inbox, WRITES_SCHEMA, files_per_batch), index
    ).report()
