"""Scheduled refresh: extract the catalogue and the listen history, join them, and derive features.

Given a run date, each stage reads and writes in a subdirectory named after that date. A stage overwrites only its
own tables, so it can be retried independently and rerunning a date is safe.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from playmill.operators.totals import count_table_rows
from playmill.plans import metadata as catalogue
from playmill.plans.dumps import extract_archive_listens
from playmill.plans.features import Features
from playmill.session import run_concurrently
from playmill.sources.metadata_lines import read_metadata_lines
from playmill.sources.store import (
    FULL_DUMPS_PREFIX,
    LISTEN_ARCHIVE_SUFFIX,
    key_has_prefix_and_suffix,
    read_store,
)
from playmill.sources.tables import read_parquet, write_table, write_tables


def _dated_path(base_dir: str, run_date: date | None) -> str:
    return f"{base_dir}/{run_date.isoformat()}" if run_date else base_dir


def read_entities(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read the four entity tables written by :func:`extract_catalogue` into a single DataFrame."""
    return read_parquet(
        spark,
        [f"{extract_dir}/{level.entity}" for level in catalogue.ENTITY_LEVELS],
        catalogue.ENTITY_SCHEMA,
    )


def extract_catalogue(
    spark: SparkSession, metadata: str, output: str, run_date: date | None = None
) -> DataFrame:
    """Parse the catalogue dumps up to the run date into one table per entity type."""
    lines, output_dir = read_metadata_lines(spark, metadata), _dated_path(
        output, run_date
    )
    if run_date:
        lines = lines.filter(col("dump_date") <= run_date)
    write_tables(
        output_dir,
        **{
            level.entity: catalogue.get_latest_entities(lines, [level])
            for level in catalogue.ENTITY_LEVELS
        },
    )
    return catalogue.count_parent_links(
        read_entities(spark, output_dir)
    ).withColumnRenamed("entity", "dataset")


def extract_history(
    spark: SparkSession, store: str, output: str, run_date: date | None = None
) -> DataFrame:
    """Parse every file in the readable full-history archives into the ``listens`` table."""
    archives = read_store(spark, store).filter(
        key_has_prefix_and_suffix(FULL_DUMPS_PREFIX, LISTEN_ARCHIVE_SUFFIX)
    )
    listens_df = write_table(
        extract_archive_listens(archives), _dated_path(output, run_date), "listens"
    )
    return listens_df.agg(lit("listens").alias("dataset"), count("*").alias("n_rows"))


def join_catalogue(
    spark: SparkSession,
    extracts: str,
    output: str,
    run_date: date | None = None,
    listens: str | None = None,
) -> DataFrame:
    """Join the extracted listens (or the table at ``listens``) to the extracted catalogue and write ``joined``."""
    input_dir = _dated_path(extracts, run_date)
    joined_df = catalogue.enrich_listens(
        read_parquet(spark, listens or f"{input_dir}/listens"),
        read_entities(spark, input_dir),
    )
    return write_table(joined_df, _dated_path(output, run_date), "joined").agg(
        lit("joined").alias("dataset"),
        count("*").alias("n_rows"),
        count("artist_mbid").alias("n_linked"),
    )


def derive_features(
    spark: SparkSession, extracts: str, output: str, run_date: date | None = None
) -> DataFrame:
    """Write ``user_features``, ``track_features`` and ``pair_features`` from the joined listens."""
    input_dir = _dated_path(extracts, run_date)
    output_dir = _dated_path(output, run_date)
    features = Features(
        read_parquet(spark, f"{input_dir}/joined"), read_entities(spark, input_dir)
    )
    users, tracks = write_tables(
        output_dir, user_features=features.users(), track_features=features.tracks()
    )
    pairs = write_table(features.pairs(users, tracks), output_dir, "pair_features")
    return count_table_rows(n_users=users, n_tracks=tracks, n_pairs=pairs)


def refresh(
    spark: SparkSession,
    metadata: str,
    store: str,
    output: str,
    run_date: date,
    with_features: bool = False,
) -> DataFrame:
    """Run both extracts and the join for one date, and report total and linked row counts per dataset."""
    catalogue_report, history_report = run_concurrently(
        spark,
        lambda: extract_catalogue(spark, metadata, output, run_date),
        lambda: extract_history(spark, store, output, run_date),
    )
    join_report = join_catalogue(spark, output, output, run_date)
    if with_features:
        derive_features(spark, output, output, run_date)
    report = catalogue_report.unionByName(
        history_report, allowMissingColumns=True
    ).unionByName(join_report)
    return report.select(
        "dataset", lit(run_date).alias("run_date"), "n_rows", "n_linked"
    )
