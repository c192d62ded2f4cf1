"""Parse the JSON lines of listen dumps into flat, validated listens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, get, substring_index, when

from playmill.functions.json_lines import with_json_object
from playmill.functions.text import has_text
from playmill.functions.times import from_epoch_seconds
from playmill.sources.archives import read_archive_lines

# Schema for parsing a listen line; all other fields are ignored.
LISTEN_FIELDS = """
    user_name: string,
    listened_at: bigint,
    track_metadata: struct<
        track_name: string,
        artist_name: string,
        release_name: string,
        additional_info: struct<recording_mbid: string, release_mbid: string, artist_mbids: array<string>>
    >
"""
FLAT_LISTEN_SCHEMA = """
    user_name string, listened_at timestamp_ntz, track_name string, artist_name string, release_name string,
    recording_mbid string, release_mbid string, artist_mbid string
"""
_FILE_KEY = ["dump_name", "member_path"]


def is_listen_file() -> Column:
    """True for files without an extension, and for JSON files whose name contains "listen"."""
    file_name = substring_index("member_path", "/", -1)
    is_json = file_name.endswith(".json") | file_name.endswith(".jsonl")
    return ~file_name.contains(".") | (is_json & file_name.rlike("(?i)listen"))


def is_accepted() -> Column:
    """True for decoded lines with a non-blank user name and track name."""
    return has_text("user_name") & has_text("track_name")


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add the flattened listen columns and ``is_object`` to every line. Unparseable values become null."""
    listen = col("listen")
    track = listen["track_metadata"]
    additional_info = track["additional_info"]
    flat_columns = {
        "is_object": listen.isNotNull(),
        "user_name": listen["user_name"],
        "listened_at": from_epoch_seconds(listen["listened_at"]),
        "track_name": track["track_name"],
        "artist_name": track["artist_name"],
        "release_name": track["release_name"],
        "recording_mbid": additional_info["recording_mbid"],
        "release_mbid": additional_info["release_mbid"],
        "artist_mbid": get(additional_info["artist_mbids"], 0),
    }
    return (
        with_json_object(lines, "listen", LISTEN_FIELDS)
        .withColumns(flat_columns)
        .drop("listen")
    )


def parse_accepted_listens(lines: DataFrame) -> DataFrame:
    """Parse lines into flat listens and keep the accepted ones, passing through any extra input columns."""
    return decode_lines(lines).filter(is_accepted()).drop("line", "is_object")


def filter_listen_files(df: DataFrame, max_files: int | None = None) -> DataFrame:
    """Filter dump lines or a file listing to listen files, optionally only the first ``max_files`` by path."""
    filtered = df.filter(is_listen_file())
    if max_files is None:
        return filtered
    return filtered.join(
        filtered.select(_FILE_KEY).distinct().orderBy(_FILE_KEY).limit(max_files),
        _FILE_KEY,
        "left_semi",
    )


def dump_listens(dump_lines: DataFrame) -> DataFrame:
    """Parse listens from the listen files of extracted dumps."""
    return parse_accepted_listens(filter_listen_files(dump_lines))


def extract_archive_listens(archives: DataFrame) -> DataFrame:
    """Parse listens from all files in the readable archives, keeping the source ``object_key``."""
    return parse_accepted_listens(
        read_archive_lines(archives).select("object_key", "line")
    )


def build_file_report(dump_lines: DataFrame) -> DataFrame:
    """Count the blank, malformed, incomplete and accepted lines per file, and flag the listen files."""
    line_status = (
        when(is_accepted(), "accepted")
        .when(col("is_object"), "incomplete")
        .when(col("line").rlike(r"[^ \t\r\n]"), "malformed")
        .otherwise("blank")
    )
    statuses = ("blank", "malformed", "incomplete", "accepted")
    return (
        decode_lines(dump_lines)
        .withColumn("verdict", line_status)
        .groupBy(_FILE_KEY)
        .agg(
            is_listen_file().alias("is_listen_file"),
            count("*").alias("n_lines"),
            *(
                count_if(col("verdict") == status).alias(f"n_{status}")
                for status in statuses
            ),
        )
    )
