"""The interchange format for plays: headerless CSV of user name and track key, one record per play."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHUNK_RECORDS = 1_000_000

# RFC 4180 quoting with no whitespace trimming or newline translation, so any text round-trips unchanged.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_play_csv(
    plays: DataFrame, path: str, records_per_file: int = CHUNK_RECORDS
) -> None:
    """Write ``user_name, track_key`` to a new directory of CSV part files.

    Multiline CSV is not splittable, so the records per file are capped to allow parallel reads.
    """
    writer = plays.select("user_name", "track_key").write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=records_per_file
    )
    writer.csv(path, quoteAll=True)


def read_play_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all part files under ``path`` as one DataFrame with two string columns."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, "user_name string, track_key string", multiLine=True
    )
