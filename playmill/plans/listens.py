"""The listen history: plays, play counts, source merging and summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    month,
    nullif,
    try_divide,
    when,
    xxhash64,
    year,
)

from playmill.functions.times import instant
from playmill.functions.track_keys import track_key
from playmill.operators.totals import cross_join_totals
from playmill.plans.dumps import is_accepted
from playmill.scratch import checkpoint

USER_TRACK_KEY = ["user_name", "track_key"]
PLAY_COUNTS_SCHEMA = "user_name string, track_key string, play_count bigint, first_listen timestamp_ntz, last_listen timestamp_ntz"

_DISTINCT_COUNT_COLUMNS = {
    "n_users": "user_name",
    "n_track_names": "track_name",
    "n_artists": "artist_name",
}
# HyperLogLog sketches with 2^14 registers have a relative error of about 0.8%.
_SKETCH_BITS = 14


def is_play() -> Column:
    """Return true for listens with a non-null user and track name; empty strings are valid."""
    return col("user_name").isNotNull() & col("track_name").isNotNull()


def filter_plays(listens: DataFrame) -> DataFrame:
    """Keep listens that have a user and a track, and add their ``track_key``."""
    return listens.filter(is_play()).withColumn("track_key", track_key())


def period() -> list[Column]:
    """Return aggregate expressions for the first and last listen timestamps."""
    return [
        F.min("listened_at").alias("first_listen"),
        F.max("listened_at").alias("last_listen"),
    ]


def play_aggregates() -> list[Column]:
    """Return aggregate expressions for the play count and time range."""
    return [count("*").alias("play_count"), *period()]


def merge_play_aggregates() -> list[Column]:
    """Return aggregate expressions that merge the :func:`play_aggregates` of disjoint sets of plays."""
    return [
        F.sum("play_count").alias("play_count"),
        F.min("first_listen").alias("first_listen"),
        F.max("last_listen").alias("last_listen"),
    ]


def play_counts(listens: DataFrame) -> DataFrame:
    """Aggregate plays per user and track key, without applying any thresholds."""
    return filter_plays(listens).groupBy(USER_TRACK_KEY).agg(*play_aggregates())


def merge_listen_sources(export: DataFrame, dumps: DataFrame) -> DataFrame:
    """Union and deduplicate plays from both sources, counting each play's occurrences per source.

    The deduplication key is user, timestamp and track key, so listens without a timestamp are dropped.
    """
    columns = [
        "user_name",
        "listened_at",
        "artist_name",
        "track_name",
        "recording_mbid",
    ]
    combined = export.select(*columns, lit(True).alias("exported")).union(
        dumps.select(*columns, lit(False))
    )
    return (
        combined.filter(is_accepted() & col("listened_at").isNotNull())
        .groupBy("user_name", "listened_at", track_key())
        .agg(
            F.min(nullif(lower("recording_mbid"), lit(""))).alias("recording_mbid"),
            count_if("exported").alias("n_export"),
            count_if(~col("exported")).alias("n_dump"),
        )
    )


def summarize_listens(listens: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct counts, time range and percentage of rows that are plays."""
    return listens.agg(
        count("*").alias("n_rows"),
        *(
            count_distinct(column).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
        *period(),
        count_if(is_play()).alias("n_clean"),
    ).withColumn("clean_pct", try_divide(100 * col("n_clean"), "n_rows"))


def summarize_listens_approx(listens: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct counts, per month and overall.

    Requires only one scan and a small shuffle.
    """
    listened_at = col("listened_at")
    sketches = (
        hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _SKETCH_BITS
        ).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    monthly_stats = listens.groupBy(
        year(listened_at).alias("year"), month(listened_at).alias("month")
    ).agg(count("*").alias("n_listens"), *sketches)
    label = when(col("year").isNull(), "unknown").otherwise(
        format_string("%04d-%02d", "year", "month")
    )
    # Add a placeholder so the overall row is present even when the input is empty.
    overall = listens.sparkSession.range(1).select(
        lit("all").alias("period"), lit(0).alias("n_listens")
    )
    return (
        monthly_stats.withColumn("period", explode(array(label, lit("all"))))
        .unionByName(overall, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("n_listens").alias("n_listens"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )


def with_year_month(listens: DataFrame) -> DataFrame:
    """Add the UTC ``listen_year`` and ``listen_month``."""
    return listens.withColumns(
        {"listen_year": year("listened_at"), "listen_month": month("listened_at")}
    )


def summarize_by_month(dated_listens: DataFrame) -> DataFrame:
    """Return the listen count, distinct user count and time range per year and month."""
    return dated_listens.groupBy("listen_year", "listen_month").agg(
        count("*").alias("n_listens"),
        count_distinct("user_name").alias("n_users"),
        *period(),
    )


def profile_export_files(listens: DataFrame) -> DataFrame:
    """Return the row count and time range of each export file."""
    return listens.groupBy("export_file").agg(count("*").alias("n_rows"), *period())


def compute_period_filter_stats(
    listens: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count rows between ``start`` and ``end`` (inclusive) per export file, with totals across all files."""
    in_period = col("listened_at").between(instant(start), instant(end))
    file_stats = checkpoint(
        listens.groupBy("export_file")
        .agg(count("*").alias("n_rows"), count_if(in_period).alias("n_kept"))
        .withColumn("file_kept", col("n_kept") > 0)
    )
    totals = file_stats.agg(
        F.sum("n_kept").alias("total_rows_kept"),
        count_if("file_kept").alias("total_files_kept"),
    )
    return cross_join_totals(file_stats, totals)
