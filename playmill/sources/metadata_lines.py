"""Read the catalogue dumps as a table of JSON lines: ``entity, dump_date, line_no, line``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, try_to_date

from playmill.scratch import checkpoint
from playmill.sources.archives import read_archive_lines
from playmill.sources.store import (
    METADATA_ARCHIVE_SUFFIX,
    METADATA_DUMPS_PREFIX,
    key_has_prefix_and_suffix,
    read_store,
)
from playmill.sources.tables import is_parquet_table, read_parquet

METADATA_LINES_SCHEMA = "entity string, dump_date date, line_no bigint, line string"

# Each archive is named after its entity, and its parent directory name starts with the dump date.
_ARCHIVE_KEY_PATTERN = r"/([0-9]{8})[^/]*/([^/]+)\.tar\.xz$"


def read_metadata_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read metadata lines from a Parquet table (``*.parquet``) or from the archives in an object store directory."""
    if is_parquet_table(path):
        return read_parquet(spark, path, METADATA_LINES_SCHEMA)
    return checkpoint(read_metadata_archive_lines(read_store(spark, path)))


def read_metadata_archive_lines(objects: DataFrame) -> DataFrame:
    """Read the lines of the catalogue archives in ``objects``, skipping unreadable archives."""
    lines = read_archive_lines(
        objects.filter(
            key_has_prefix_and_suffix(METADATA_DUMPS_PREFIX, METADATA_ARCHIVE_SUFFIX)
        )
    )
    date_str, entity = (
        regexp_extract("object_key", _ARCHIVE_KEY_PATTERN, group) for group in (1, 2)
    )
    dump_date = try_to_date(date_str, "yyyyMMdd")
    return lines.select(
        entity.alias("entity"), dump_date.alias("dump_date"), "line_no", "line"
    ).dropna()
