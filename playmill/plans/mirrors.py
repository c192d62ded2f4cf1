"""Parse dump mirror listings and determine which dumps still need to be fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    max_by,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    struct,
    substr,
)

from playmill.operators.ranking import with_row_number
from playmill.sources.store import DAILY_DUMPS_PREFIX, LISTEN_ARCHIVE_SUFFIX

# Listing page patterns for daily dump folder links and full dump file names (current and legacy formats).
DAILY_FOLDER_LINK_PATTERN = r'href="(music-dump-[0-9]+-[0-9]+-[0-9]+-incremental)/"'
FULL_DUMP_PATTERN = r"music-listens-dump-[0-9]+-[0-9]+-full\.tar\.zst"
LEGACY_FULL_DUMP_PATTERN = r"music-listens-dump-[0-9]+-[0-9]+\.tar\.zst"


def list_published_dumps(pages: DataFrame) -> DataFrame:
    """Return each daily dump's ``file_name``, its ``url`` from the latest page that lists it, and ``n_pages``."""
    folders = array_distinct(
        regexp_extract_all("html", lit(DAILY_FOLDER_LINK_PATTERN), 1)
    )
    listings = (
        pages.select("url", "fetched_at", "fetch_id", explode(folders).alias("folder"))
        .groupBy("folder")
        .agg(
            max_by("url", struct("fetched_at", "fetch_id")).alias("mirror"),
            count("*").alias("n_pages"),
        )
    )
    file_name = concat(
        regexp_replace("folder", "^music-dump-", "music-listens-dump-"),
        lit(LISTEN_ARCHIVE_SUFFIX),
    )
    url = concat_ws("/", rtrim("mirror", lit("/")), "folder", file_name)
    return listings.select(file_name.alias("file_name"), url.alias("url"), "n_pages")


def list_stored_dumps(objects: DataFrame) -> DataFrame:
    """Return the ``file_name`` of every object under the daily dumps prefix."""
    stored = objects.filter(col("object_key").startswith(DAILY_DUMPS_PREFIX))
    return stored.select(
        substr("object_key", lit(len(DAILY_DUMPS_PREFIX) + 1)).alias("file_name")
    )


def _is_after_watermark(stored: DataFrame) -> Column:
    """Return true for file names that sort after the maximum stored name, or for all names if none is stored."""
    return coalesce(
        col("file_name") > stored.agg(F.max("file_name")).scalar(), lit(True)
    )


def build_sync_plan(
    published: DataFrame, stored: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return the dumps newer than the latest stored dump, numbered in fetch order."""
    new_dumps = published.filter(_is_after_watermark(stored)).select("file_name", "url")
    plan = with_row_number(new_dumps, "fetch_order", ["file_name"], start=1)
    return plan if limit is None else plan.filter(col("fetch_order") <= limit)


def find_missing_dumps(published: DataFrame, stored: DataFrame) -> DataFrame:
    """Return published dumps that are not stored; ``is_gap`` flags those before the watermark, which a sync skips."""
    missing = published.join(stored, "file_name", "left_anti")
    return missing.select(
        "file_name", "n_pages", (~_is_after_watermark(stored)).alias("is_gap")
    )


def get_latest_full_dumps(pages: DataFrame) -> DataFrame:
    """Return the latest full dump per page, falling back to legacy names if none uses the current format."""
    current_dump, legacy_dump = (
        array_max(regexp_extract_all("html", lit(pattern), 0))
        for pattern in (FULL_DUMP_PATTERN, LEGACY_FULL_DUMP_PATTERN)
    )
    latest = pages.select(
        "fetch_id", "url", coalesce(current_dump, legacy_dump).alias("latest_dump")
    )
    return latest.withColumn(
        "used_fallback",
        coalesce(~col("latest_dump").rlike(FULL_DUMP_PATTERN), lit(False)),
    )
