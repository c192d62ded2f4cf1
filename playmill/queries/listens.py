"""Queries on the listen history and the daily dumps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmill.jobs import listens as jobs
from playmill.plans import dumps, listens, sessions
from playmill.scratch import new_scratch_path
from playmill.sources.tables import read_parquet, read_table, table_path

YEAR_BOUNDS = datetime(2025, 1, 1), datetime(2025, 12, 31, 23, 59, 59)


def parse_listen_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON lines of the extracted dumps into flattened, validated listens."""
    output_dir = new_scratch_path(spark, "parsed")
    jobs.parse_dumps(spark, table_path(data_dir, "dump_lines"), output_dir)
    return read_parquet(spark, f"{output_dir}/listens")


def dump_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each extracted file is a listen file, with its valid and invalid line counts."""
    return dumps.build_file_report(read_table(spark, data_dir, "dump_lines"))


def filter_export_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the export to listens from 2025, preserving the source schema and values."""
    output_dir = new_scratch_path(spark, "year")
    jobs.filter_export(spark, table_path(data_dir, "listens"), output_dir, *YEAR_BOUNDS)
    schema = read_table(spark, data_dir, "listens").schema
    return read_parquet(spark, f"{output_dir}/listens", schema).select(schema.names)


def export_filter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file counts of the rows read and retained by the 2025 filter."""
    return listens.compute_period_filter_stats(
        read_table(spark, data_dir, "listens"), *YEAR_BOUNDS
    )


def sample_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the export's first ten files as a sample and return each file's row count and time range."""
    return jobs.sample_export(
        spark, table_path(data_dir, "listens"), new_scratch_path(spark, "sample")
    ).drop("columns")


def listens_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the listen history by year and month and return per-partition statistics."""
    return jobs.partition_history(
        spark, table_path(data_dir, "listens"), new_scratch_path(spark, "history")
    )


def consolidate_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export and the daily dumps into one deduplicated play history."""
    output_dir = new_scratch_path(spark, "history")
    jobs.consolidate(
        spark,
        table_path(data_dir, "listens"),
        table_path(data_dir, "dump_lines"),
        output_dir,
    )
    return read_parquet(spark, f"{output_dir}/plays")


def merge_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play counts after an initial load from the export and merging the daily dumps in three batches."""
    output_dir = new_scratch_path(spark, "play-counts")
    jobs.merge_dumps(
        spark,
        table_path(data_dir, "listens"),
        table_path(data_dir, "dump_lines"),
        output_dir,
        batches=3,
    )
    return jobs.open_play_count_store(spark, output_dir).read("counts")


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listens table's row count, distinct name counts, time range and percentage of valid rows."""
    return listens.summarize_listens(read_table(spark, data_dir, "listens"))


def approx_listening_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of users, tracks and artists, per month and overall."""
    return listens.summarize_listens_approx(read_table(spark, data_dir, "listens"))


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's plays into sessions at inactivity gaps of more than thirty minutes."""
    return sessions.sessions(read_table(spark, data_dir, "listens"))


def next_track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tracks that most often follow each track within a session."""
    return sessions.next_tracks(read_table(spark, data_dir, "listens"))
