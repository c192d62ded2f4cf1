"""Export user libraries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from playmill.plans import library
from playmill.sources.tables import read_parquet, read_json_lines, write_json_lines


def export_libraries(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Aggregate the library event log into the ``libraries`` JSON dataset, with one document per user."""
    documents = library.build_user_documents(
        read_parquet(spark, events, library.EVENTS_SCHEMA)
    )
    return write_json_lines(documents, output, "libraries").agg(
        count("*").alias("n_users"),
        *(F.sum(size(name)).alias(f"n_{name}") for name in ("likes", "playlists")),
    )


def read_libraries(spark: SparkSession, directory: str) -> DataFrame:
    """Read the documents written by :func:`export_libraries`."""
    return read_json_lines(spark, f"{directory}/libraries", library.DOCUMENT_SCHEMA)
