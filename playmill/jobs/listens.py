"""Jobs that ingest and transform the listen history."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from playmill.operators.totals import count_table_rows
from playmill.plans import dumps as dump_plans
from playmill.plans import listens as listen_plans
from playmill.scratch import checkpoint
from playmill.sources import files, play_csv
from playmill.sources.batch_store import BatchStore, TableSpec, hash_bucketer
from playmill.sources.dump_lines import read_dump_files, read_dump_lines
from playmill.sources.export_files import (
    read_period,
    read_zone_map,
    with_export_file,
    zone_map,
)
from playmill.sources.tables import read_parquet, write_table

MAX_BATCH_DUMPS = 1000


def _read_dump_listens(
    spark: SparkSession,
    dumps: str,
    condition: Column | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Read listens from the listen files that match ``condition``; no other files are read."""

    def select_files(files_df: DataFrame) -> DataFrame:
        return dump_plans.filter_listen_files(
            files_df if condition is None else files_df.filter(condition), max_files
        )

    return dump_plans.parse_accepted_listens(
        read_dump_lines(spark, dumps, select_files)
    )


def parse_dumps(
    spark: SparkSession, dumps: str, output: str, max_files: int | None = None
) -> DataFrame:
    """Parse the listen files of extracted dumps into the flat ``listens`` table, skipping invalid lines."""
    listens = _read_dump_listens(spark, dumps, max_files=max_files)
    return listen_plans.summarize_listens(write_table(listens, output, "listens"))


def build_zone_map(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Write the ``zone_map`` table with the row count and time range of each export file.

    If ``output`` already has a zone map, files with unchanged size and modification time reuse their entries,
    so their footers are not read again.
    """
    path = f"{output}/zone_map"
    previous_zones = (
        read_zone_map(spark, path) if files.exists(spark, f"{path}/_SUCCESS") else None
    )
    zones = write_table(
        checkpoint(zone_map(spark, export, previous_zones)), output, "zone_map"
    )
    return zones.agg(
        count("*").alias("n_files"),
        count("problem").alias("n_unusable"),
        F.sum("n_rows").alias("n_rows"),
    )


def filter_export(
    spark: SparkSession,
    export: str,
    output: str,
    start: datetime,
    end: datetime,
    zones: str | None = None,
) -> DataFrame:
    """Filter an export to a time range (UTC, both ends inclusive) and publish it as ``listens``.

    The output is partitioned by source file. Run metadata is written after the data, then a completion marker.
    ``zones`` is the path to a table from ``build_zone_map``, which avoids reading the footers of the files it covers.
    """
    source = read_period(
        zone_map(spark, export, zones and read_zone_map(spark, zones)), start, end
    )
    filtered = source.rows.withColumn("source_file", col("export_file"))
    with files.completion_marker(spark, output):
        written = write_table(filtered, output, "listens", partition_by=["source_file"])
        metadata = {
            "source": export,
            "start": start,
            "end": end,
            "processed_at": datetime.now(timezone.utc),
            "output_bytes": files.total_bytes(spark, f"{output}/listens"),
            "skipped_files": source.skipped,
        }
        files.write_json(spark, f"{output}/metadata.json", metadata)
    return written.agg(
        count("*").alias("n_rows_kept"),
        count_distinct("export_file").alias("n_files_kept"),
        lit(len(source.skipped)).alias("n_files_skipped"),
    )


def sample_export(
    spark: SparkSession, export: str, output: str, n_files: int = 10
) -> DataFrame:
    """Copy the first ``n_files`` export files (``0.parquet`` onwards) to the ``sample`` table and profile each."""
    file_names = [f"{index}.parquet" for index in range(n_files)]
    sample = with_export_file(read_parquet(spark, export)).filter(
        col("export_file").isin(file_names)
    )
    with_source_file = sample.withColumn("source_file", col("export_file"))
    written = write_table(
        with_source_file, output, "sample", partition_by=["source_file"]
    )
    return listen_plans.profile_export_files(written).withColumn(
        "columns", lit(sample.columns)
    )


def partition_history(spark: SparkSession, listens: str, output: str) -> DataFrame:
    """Write listens to the ``history`` table, partitioned by year and month, and summarise each month."""
    partition_cols = ["listen_year", "listen_month"]
    # Rebalancing writes a small month as one file while still splitting a skewed month across many tasks.
    rebalanced = listen_plans.with_year_month(read_parquet(spark, listens)).hint(
        "rebalance", *partition_cols
    )
    return listen_plans.summarize_by_month(
        write_table(rebalanced, output, "history", partition_by=partition_cols)
    )


def consolidate(spark: SparkSession, export: str, dumps: str, output: str) -> DataFrame:
    """Merge the export and the daily dumps into the deduplicated ``plays`` table."""
    dump_listens = _read_dump_listens(spark, dumps)
    history = listen_plans.merge_listen_sources(
        read_parquet(spark, export), dump_listens
    )
    return write_table(history, output, "plays").agg(
        count("*").alias("n_plays"),
        F.sum("n_export").alias("n_from_export"),
        F.sum("n_dump").alias("n_from_dumps"),
    )


def export_play_csv(
    spark: SparkSession,
    listens: str,
    output: str,
    chunk_records: int = play_csv.CHUNK_RECORDS,
) -> DataFrame:
    """Write one CSV record (user, track key) per play to the new directory ``output``."""
    valid_plays = listen_plans.filter_plays(read_parquet(spark, listens)).filter(
        dump_plans.is_accepted()
    )
    play_csv.write_play_csv(valid_plays, output, chunk_records)
    return count_table_rows(n_records=valid_plays)


def import_play_csv(spark: SparkSession, csv: str, output: str) -> DataFrame:
    """Aggregate CSV chunks of (user, track key) records into the ``play_counts`` table."""
    counts = (
        play_csv.read_play_csv(spark, csv)
        .groupBy(listen_plans.USER_TRACK_KEY)
        .agg(count("*").alias("play_count"))
    )
    written = write_table(counts, output, "play_counts")
    return written.agg(
        count("*").alias("n_pairs"), F.sum("play_count").alias("n_plays")
    )


def open_play_count_store(spark: SparkSession, path: str) -> BatchStore:
    """Open the store used by :func:`merge_dumps`, which holds play ``counts`` and the ``dumps`` already merged."""

    def merge_counts(counts: DataFrame) -> DataFrame:
        play_count, *timestamp_aggs = listen_plans.merge_play_aggregates()
        return counts.groupBy(listen_plans.USER_TRACK_KEY).agg(
            play_count, F.sum("new_plays").alias("new_plays"), *timestamp_aggs
        )

    bucketer = hash_bucketer(*listen_plans.USER_TRACK_KEY)
    tables = {
        "counts": TableSpec(
            f"{listen_plans.PLAY_COUNTS_SCHEMA}, new_plays bigint",
            merge_counts,
            bucketer,
        ),
        "dumps": TableSpec(
            "dump_name string", lambda dump_names: dump_names.distinct()
        ),
    }
    return BatchStore(spark, path, tables)


def iter_pending_dump_batches(
    spark: SparkSession, dumps: str, processed_dumps: DataFrame, batches: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield (dump names, listens) for unprocessed dumps in name order, split into roughly ``batches`` batches."""
    dump_names = read_dump_files(spark, dumps).select("dump_name").distinct()
    pending = checkpoint(dump_names.join(processed_dumps, "dump_name", "left_anti"))
    n_pending = pending.count()
    batch_size = min(math.ceil(n_pending / batches), MAX_BATCH_DUMPS) or 1
    for offset in range(0, n_pending, batch_size):
        # Collect the names so the filter is pushed down to the scan, which then skips the other dumps.
        batch = pending.orderBy("dump_name").offset(offset).limit(batch_size).collect()
        in_batch = col("dump_name").isin([row.dump_name for row in batch])
        yield pending.filter(in_batch), _read_dump_listens(spark, dumps, in_batch)


def merge_dumps(
    spark: SparkSession, export: str, dumps: str, output: str, batches: int = 1
) -> DataFrame:
    """Incrementally merge new dumps into the stored play counts, without recomputing the full history.

    The first run initialises the counts from ``export``. Each batch's counts and dump names are committed
    atomically, so an interrupted run never loses or double-counts a dump.
    """
    store = open_play_count_store(spark, output)
    if store.next_batch() == 0:
        store.commit(
            0,
            counts=listen_plans.play_counts(read_parquet(spark, export)).withColumn(
                "new_plays", lit(0)
            ),
        )

    previously_merged = store.read("dumps")
    for dump_names, listens in iter_pending_dump_batches(
        spark, dumps, previously_merged, batches
    ):
        counts = listen_plans.play_counts(listens).withColumn(
            "new_plays", col("play_count")
        )
        store.commit(store.next_batch(), counts=counts, dumps=dump_names)
    merged = store.read("dumps")
    return count_table_rows(
        n_dumps=merged,
        n_pairs=store.read("counts"),
        n_dumps_merged_now=merged.subtract(previously_merged),
    )
