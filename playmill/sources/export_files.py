"""Read a columnar listen export, whose Parquet files may be corrupt or have different schemas.

A *zone map* is a table of per-file statistics from the Parquet footers, used for file pruning. It is filtered in
Spark, so only the paths of files that may hold rows in a period are collected to the driver and planned for scanning.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, unix_millis, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import NumericType, TimestampType

from playmill.functions.times import instant
from playmill.operators.partitioning import repartition_for_fan_out
from playmill.sources import files

# Candidate names for the play timestamp column, in order of preference.
TIME_COLUMNS = ("listened_at", "timestamp", "ts", "created")

_FILE_IDENTITY_COLUMNS = ["path", "size_bytes", "modified_ms"]
# Time bounds are in epoch seconds, and infinite when a footer has no usable min/max statistics.
_ZONE_MAP_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        **dict.fromkeys(("size_bytes", "modified_ms", "n_rows"), pa.int64()),
        **dict.fromkeys(("layout", "time_column", "problem"), pa.string()),
        **dict.fromkeys(("first_time", "last_time"), pa.float64()),
    }
)
_UNITS_PER_SECOND = {"milliseconds": 1e3, "microseconds": 1e6, "nanoseconds": 1e9}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PeriodScan:
    """The export ``rows`` within a period and the paths of the unusable files that were ``skipped``."""

    rows: DataFrame
    skipped: list[str]


def zone_map(
    spark: SparkSession, path: str, previous: DataFrame | None = None
) -> DataFrame:
    """Return one row per file under ``path``, reading footers in tasks and reusing ``previous`` for unchanged files."""
    parquet_files = spark.read.load(
        path, format="binaryFile", recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    listing = parquet_files.select(
        "path", "length", unix_millis("modificationTime")
    ).toDF(*_FILE_IDENTITY_COLUMNS)
    if previous is None:
        return listing.mapInArrow(_read_footers, from_arrow_schema(_ZONE_MAP_SCHEMA))
    new_stats = repartition_for_fan_out(
        listing.join(previous, _FILE_IDENTITY_COLUMNS, "left_anti")
    ).mapInArrow(_read_footers, previous.schema)
    return previous.join(listing, _FILE_IDENTITY_COLUMNS, "left_semi").unionByName(
        new_stats
    )


def read_zone_map(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored :func:`zone_map`."""
    return spark.read.schema(from_arrow_schema(_ZONE_MAP_SCHEMA)).parquet(path)


def read_period(zones: DataFrame, start: datetime, end: datetime) -> PeriodScan:
    """Read rows with timestamps from ``start`` to ``end`` inclusive (UTC), and warn about unusable files.

    The time predicate is pushed down to the Parquet scan. The result has the columns of all usable files, including
    those outside the period. The source file name is added as ``export_file`` unless that column already exists.
    """
    start_ts, end_ts = (_assume_utc(bound).timestamp() for bound in (start, end))
    overlaps = (col("first_time") <= math.ceil(end_ts)) & (
        col("last_time") >= math.floor(start_ts)
    )
    selected_path = when(col("problem").isNotNull() | overlaps, col("path"))
    groups = zones.groupBy("layout", "time_column", "problem").agg(
        F.min("path"), sort_array(collect_list(selected_path))
    )

    reader = zones.sparkSession.read
    scans = []
    skipped = []
    for _, time_column, problem, sample_path, paths in sorted(
        groups.collect(), key=lambda group: group[-2]
    ):
        if problem:
            log.warning("skipping %s: %s", ", ".join(paths), problem)
            skipped += paths
        elif paths:
            scan = with_export_file(reader.parquet(*paths))
            scans.append(scan.where(_period_predicate(scan, time_column, start, end)))
        else:
            scans.append(with_export_file(reader.parquet(sample_path)).limit(0))
    if not scans:
        raise ValueError("the export has no readable Parquet file with a time column")
    return PeriodScan(
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), scans),
        skipped,
    )


def with_export_file(scan: DataFrame) -> DataFrame:
    """Add the source file name to a file scan as ``export_file``, unless that column already exists."""
    return (
        scan
        if "export_file" in scan.columns
        else scan.withColumn("export_file", col("_metadata.file_name"))
    )


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [file | _read_footer_stats(file["path"]) for file in batch.to_pylist()],
            _ZONE_MAP_SCHEMA,
        )


def _read_footer_stats(path: str) -> dict[str, object]:
    filesystem, fs_path = files.open_task_filesystem(path)
    with filesystem.open_input_file(fs_path) as source:
        try:
            footer = pq.read_metadata(source)
        except (pa.ArrowInvalid, OSError) as error:
            if isinstance(error, OSError) and "thrift" not in str(error):
                raise
            return {"problem": "unreadable"}
    schema = footer.schema.to_arrow_schema()
    time_column = next((name for name in TIME_COLUMNS if name in schema.names), None)
    if time_column is None:
        return {"problem": "no time column"}
    time_bounds = list(_iter_row_group_time_bounds(footer, time_column))
    return {
        "n_rows": footer.num_rows,
        "layout": str(schema.remove_metadata()),
        "time_column": time_column,
        "first_time": min(time_bounds, default=None),
        "last_time": max(time_bounds, default=None),
    }


def _iter_row_group_time_bounds(
    footer: pq.FileMetaData, time_column: str
) -> Iterator[float]:
    """Yield the min and max timestamp of each row group, skipping empty and all-null groups."""
    column_paths = [column.path for column in footer.schema]
    for row_group in map(footer.row_group, range(footer.num_row_groups)):
        stats = (
            row_group.column(column_paths.index(time_column)).statistics
            if time_column in column_paths
            else None
        )
        if not row_group.num_rows or (stats and stats.null_count == row_group.num_rows):
            continue
        logical_type = (
            json.loads(stats.logical_type.to_json())
            if stats and stats.has_min_max
            else {}
        )
        if logical_type.get("Type") == "Timestamp":
            yield from (
                value / _UNITS_PER_SECOND[logical_type["timeUnit"]]
                for value in (stats.min_raw, stats.max_raw)
            )
        elif logical_type and type(stats.min) in (int, float):
            yield from map(float, (stats.min, stats.max))
        else:
            yield from (-math.inf, math.inf)


def _assume_utc(dt: datetime) -> datetime:
    return dt.replace(tzinfo=dt.tzinfo or timezone.utc)


def _period_predicate(
    scan: DataFrame, time_column: str, start: datetime, end: datetime
) -> Column:
    """Build a range predicate with bounds in the column's stored type: epoch seconds, instants or wall-clock times."""
    bounds = [_assume_utc(start), _assume_utc(end)]
    data_type = scan.schema[time_column].dataType
    if isinstance(data_type, NumericType):
        return col(time_column).between(*(int(bound.timestamp()) for bound in bounds))
    return col(time_column).between(
        *(bounds if isinstance(data_type, TimestampType) else map(instant, bounds))
    )
