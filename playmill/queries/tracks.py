"""Queries for track deduplication and the resulting catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmill.jobs import tracks as jobs
from playmill.operators.partitioning import repartition_small_scan
from playmill.plans import catalog
from playmill.plans.dedup import REDIRECTS_SCHEMA, TrackDedup, with_normalized_names
from playmill.plans.track_index import TrackIndex
from playmill.scratch import new_scratch_path
from playmill.sources.tables import read_parquet, read_table, table_path


def _build_track_dedup(spark: SparkSession, data_dir: str) -> TrackDedup:
    return TrackDedup(
        repartition_small_scan(read_table(spark, data_dir, "track_index"))
    )


def normalize_track_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize track keys by stripping featured artists, track numbers, variant tags, accents and punctuation."""
    return with_normalized_names(
        repartition_small_scan(read_table(spark, data_dir, "track_index"))
    )


def exact_dedup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each duplicate track key to the oldest key with the same normalized form."""
    return _build_track_dedup(spark, data_dir).exact_redirects()


def track_blocking_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocking key used to find each normalized track's near-duplicates."""
    return _build_track_dedup(spark, data_dir).blocks()


def candidate_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the similarity of all normalized track pairs within each block eligible for comparison."""
    return _build_track_dedup(spark, data_dir).scored_pairs()


def fuzzy_merge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized track pairs that fuzzy matching identifies as the same song."""
    return _build_track_dedup(spark, data_dir).fuzzy_pairs()


def track_dedup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of a track to its canonical key."""
    output_path = new_scratch_path(spark, "dedup")
    jobs.deduplicate(spark, table_path(data_dir, "track_index"), output_path)
    return read_parquet(spark, f"{output_path}/redirects", REDIRECTS_SCHEMA)


def extend_track_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new keys from the daily dumps in three batches and return the stored track index with its clusters."""
    index_path = new_scratch_path(spark, "track-index")
    dumps_path = table_path(data_dir, "dump_lines")
    jobs.extend_index(
        spark, table_path(data_dir, "track_index"), dumps_path, index_path, batches=3
    )
    return TrackIndex(spark, index_path).keys()


def dedup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters of merged track keys with their members, ranked by descending size."""
    return _build_track_dedup(spark, data_dir).clusters()


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the comparisons and merges made by track deduplication."""
    return _build_track_dedup(spark, data_dir).report()


def catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the browsable catalogue of canonical tracks, ordered by name."""
    return catalog.build_catalog(
        track_dedup_map(spark, data_dir), read_table(spark, data_dir, "track_index")
    )


def catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses to catalogue page requests."""
    return catalog.get_catalog_pages(
        read_table(spark, data_dir, "api_requests"), catalog_build(spark, data_dir)
    )


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case-insensitive substring matches for each catalogue search request."""
    return catalog.search_catalog(
        read_table(spark, data_dir, "api_requests"), catalog_build(spark, data_dir)
    )


def track_search_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching track keys for each track search request, deduplicated to one spelling per song."""
    return catalog.search_tracks(
        read_table(spark, data_dir, "api_requests"),
        read_table(spark, data_dir, "track_index"),
    )


def name_requested_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the artist and title of each item ID in requests and libraries, with a placeholder for unknown IDs."""
    requested_ids, library_ids = (
        read_table(spark, data_dir, name).select("item_id")
        for name in ("api_requests", "library_events")
    )
    return catalog.resolve_item_names(
        requested_ids.union(library_ids), read_table(spark, data_dir, "track_index")
    )
