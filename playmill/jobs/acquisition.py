"""Jobs for planning dump mirror syncs and for auditing and extracting stored archives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from playmill.operators.totals import count_table_rows
from playmill.plans import mirrors, store_audit
from playmill.sources.archives import unpack_archives
from playmill.sources.store import (
    DAILY_DUMPS_PREFIX,
    FULL_DUMPS_PREFIX,
    LISTEN_ARCHIVE_SUFFIX,
    key_has_prefix_and_suffix,
    read_store,
)
from playmill.sources.tables import read_parquet, write_table


def plan_sync(
    spark: SparkSession,
    pages: str,
    store: str,
    output: str,
    limit: int | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Write the daily dumps still to be fetched to the ``fetch_plan`` table and report counts.

    A dry run returns the plan without writing anything.
    """
    published = mirrors.list_published_dumps(read_parquet(spark, pages))
    stored = mirrors.list_stored_dumps(read_store(spark, store))
    plan = mirrors.build_sync_plan(published, stored, limit)
    if dry_run:
        return plan.orderBy("fetch_order")
    return count_table_rows(
        n_published=published,
        n_stored=stored,
        n_new=write_table(plan, output, "fetch_plan"),
    )


def take_inventory(
    spark: SparkSession,
    store: str,
    prefixes: Sequence[str] = store_audit.STORE_PREFIXES,
) -> DataFrame:
    """Count the objects and bytes under each prefix of a store."""
    return store_audit.build_inventory(read_store(spark, store), prefixes)


def verify_checksums(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Verify the catalogue archives against their manifests and write the ``checksums`` table."""
    statuses = store_audit.checksum_statuses(read_store(spark, store))
    return store_audit.summarize_checksums(write_table(statuses, output, "checksums"))


def extract_archives(
    spark: SparkSession, store: str, output: str, limit: int | None = None
) -> DataFrame:
    """Extract the daily dumps, or the first ``limit`` by name, into ``files/`` and list them in ``manifest``.

    Already extracted archives are skipped, and an unreadable archive does not fail the job.
    """
    archives = read_store(spark, store).filter(
        key_has_prefix_and_suffix(DAILY_DUMPS_PREFIX, LISTEN_ARCHIVE_SUFFIX)
    )
    if limit is not None:
        selected_keys = archives.select("object_key").orderBy("object_key").limit(limit)
        archives = archives.join(selected_keys, "object_key", "left_semi")
    manifest = write_table(
        unpack_archives(archives, f"{output}/files", DAILY_DUMPS_PREFIX, str),
        output,
        "manifest",
    )
    per_archive = manifest.groupBy("object_key", "outcome").agg(
        count("member_path").alias("n_files")
    )
    return per_archive.agg(
        *(
            count_if(col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in ("extracted", "skipped", "failed")
        ),
        zeroifnull(F.sum("n_files")).alias("n_files"),
    )


def extract_year(spark: SparkSession, store: str, output: str, year: int) -> DataFrame:
    """Extract one year's directory from the full-history archives into ``files-YEAR/`` and list it in ``manifest``.

    The report lists archives that are unreadable or have no data for that year.
    """

    def get_target_path(member_path: str) -> str | None:
        return (
            member_path.split("/", 2)[2] if f"/listens/{year}/" in member_path else None
        )

    archives = read_store(spark, store).filter(
        key_has_prefix_and_suffix(FULL_DUMPS_PREFIX, LISTEN_ARCHIVE_SUFFIX)
    )
    manifest = write_table(
        unpack_archives(
            archives, f"{output}/files-{year}", FULL_DUMPS_PREFIX, get_target_path
        ),
        output,
        "manifest",
    )
    problem = when(col("outcome") == "failed", "unreadable").otherwise(
        f"nothing for {year}"
    )
    return manifest.filter(col("member_path").isNull()).select(
        "object_key", problem.alias("problem")
    )
