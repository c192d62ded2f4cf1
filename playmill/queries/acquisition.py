"""Queries on the dump mirrors and the object store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from playmill.jobs import acquisition as jobs
from playmill.plans import mirrors, store_audit
from playmill.scratch import new_scratch_path
from playmill.sources.store import read_store
from playmill.sources.tables import read_parquet, read_table, table_path

YEAR = 2025


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_store(spark, table_path(data_dir, "store_objects"))


def _load_published_and_stored_dumps(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    pages = read_table(spark, data_dir, "mirror_pages")
    return mirrors.list_published_dumps(pages), mirrors.list_stored_dumps(
        _store(spark, data_dir)
    )


def plan_incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published daily dumps newer than the latest stored dump, in fetch order."""
    return mirrors.build_sync_plan(*_load_published_and_stored_dumps(spark, data_dir))


def missing_dump_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all published daily dumps missing from the store, including gaps that an incremental sync skips."""
    return mirrors.find_missing_dumps(
        *_load_published_and_stored_dumps(spark, data_dir)
    )


def latest_full_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full-history dump in each fetched mirror listing."""
    return mirrors.get_latest_full_dumps(read_table(spark, data_dir, "mirror_pages"))


def store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object count and total size for each store prefix."""
    return store_audit.build_inventory(_store(spark, data_dir))


def verify_dump_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each catalogue archive's checksum against the manifest in its directory."""
    return store_audit.checksum_statuses(_store(spark, data_dir))


def extract_dump_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all daily dumps and return one row per extracted file or unreadable archive."""
    output_dir = new_scratch_path(spark, "daily-dumps")
    jobs.extract_archives(spark, table_path(data_dir, "store_objects"), output_dir)
    status = when(col("outcome") == "failed", "failed").when(
        col("member_path").isNotNull(), "extracted"
    )
    manifest = (
        read_parquet(spark, f"{output_dir}/manifest")
        .withColumn("status", status)
        .dropna(subset="status")
    )
    return manifest.select(
        "object_key", "member_path", "status", "member_bytes", "sha256"
    )


def extract_year_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 2025 listen files from the full-history archives and return their manifest."""
    output_dir = new_scratch_path(spark, "year")
    jobs.extract_year(spark, table_path(data_dir, "store_objects"), output_dir, YEAR)
    return (
        read_parquet(spark, f"{output_dir}/manifest")
        .dropna(subset="member_path")
        .drop("outcome", "stored_path")
    )
