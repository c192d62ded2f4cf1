"""The browsable track catalogue: construction, pagination, search and name lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    format_string,
    least,
    lit,
    lower,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from playmill.functions.text import has_text, strip
from playmill.functions.track_keys import extract_artist, extract_title, fuzzy_key
from playmill.operators.partitioning import join_skewed_aggregate
from playmill.operators.ranking import with_row_number
from playmill.operators.substring_search import find_first_matches
from playmill.operators.totals import cross_join_totals, count_table_rows
from playmill.plans.requests import answer_from_lists, valid_requests
from playmill.scratch import checkpoint

DEFAULT_TRACK_SEARCH_LIMIT = 10


def build_catalog(
    redirects: DataFrame, tracks: DataFrame, include_singletons: bool = False
) -> DataFrame:
    """Return the canonical tracks (redirect targets), numbered in name order.

    With ``include_singletons``, tracks that have only one spelling are also included.
    """
    if include_singletons:
        canonical_tracks = tracks.join(redirects, "track_key", "left_anti")
    else:
        canonical_keys = redirects.select(
            col("canonical_key").alias("track_key")
        ).distinct()
        canonical_tracks = tracks.join(canonical_keys, "track_key", "left_semi")
    return with_row_number(
        canonical_tracks, "catalog_pos", ["track_key", "item_id"]
    ).select(
        "item_id",
        "catalog_pos",
        col("track_key").alias("canonical_name"),
        strip(extract_artist("track_key")).alias("artist"),
        strip(extract_title("track_key")).alias("title"),
    )


def get_catalog_pages(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Answer ``catalog_page`` requests by joining on each distinct page's positions, regardless of its offset."""
    page_cols = ["page_no", "page_size"]
    page_requests = valid_requests(requests, "catalog_page").select(
        "request_id",
        zeroifnull("page_no").alias("page_no"),
        col("list_size").alias("page_size"),
    )
    offset = col("page_no").cast("long") * col("page_size")
    page_items = (
        page_requests.select(page_cols)
        .distinct()
        .withColumn(
            "catalog_pos", explode(sequence(offset, offset + col("page_size") - 1))
        )
        .join(catalog, "catalog_pos")
        .groupBy(page_cols)
        .agg(
            sort_array(collect_list(struct("catalog_pos", "item_id")))["item_id"].alias(
                "item_ids"
            )
        )
    )
    responses = cross_join_totals(
        join_skewed_aggregate(page_requests, page_items, page_cols, "left"),
        count_table_rows(n_total=catalog),
    )
    return responses.select(
        "request_id",
        *page_cols,
        "n_total",
        coalesce("item_ids", array()).alias("item_ids"),
    )


def search_catalog(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Answer ``catalog_search`` requests with the first entries that contain the search text, ignoring case."""
    search_requests = valid_requests(requests, "catalog_search").withColumn(
        "needle", lower("search_text")
    )
    texts = catalog.selectExpr(
        "catalog_pos position", "lower(canonical_name) text", "catalog_pos `group`"
    )
    matches = find_first_matches(
        texts, search_requests.withColumnRenamed("list_size", "limit")
    )
    matched_items = matches.join(
        catalog.withColumnRenamed("catalog_pos", "position"), "position"
    ).drop("position")
    return answer_from_lists(search_requests, matched_items, ["needle"]).drop("needle")


def search_tracks(
    requests: DataFrame,
    tracks: DataFrame,
    default_limit: int = DEFAULT_TRACK_SEARCH_LIMIT,
) -> DataFrame:
    """Answer ``track_search`` requests over all track keys, keeping only the oldest matching spelling of each song."""
    search_requests = (
        requests.filter((col("endpoint") == "track_search") & has_text("search_text"))
        .withColumns(
            {
                "needle": lower("search_text"),
                "limit": coalesce("max_rows", lit(default_limit)),
            }
        )
        .filter(col("limit") >= 1)
        .select("request_id", "needle", "limit")
    )
    texts = tracks.select("item_id", lower("track_key"), fuzzy_key("track_key")).toDF(
        "position", "text", "group"
    )
    matches = checkpoint(
        find_first_matches(texts, search_requests).withColumnRenamed(
            "position", "item_id"
        )
    )
    # This endpoint has no maximum result size, so keep matches as rows and join on each request's ranks.
    requested_ranks = join_skewed_aggregate(
        search_requests,
        matches.groupBy("needle").agg(F.max("rank").alias("n_found")),
        "needle",
    ).select(
        "request_id",
        "needle",
        explode(sequence(lit(1), least("limit", "n_found"))).alias("rank"),
    )
    responses = requested_ranks.join(
        matches.join(tracks, "item_id"), ["needle", "rank"]
    )
    return responses.select(
        "request_id",
        "rank",
        "item_id",
        "track_key",
        fuzzy_key("track_key").alias("loose_key"),
    )


def resolve_item_names(items: DataFrame, tracks: DataFrame) -> DataFrame:
    """Look up the display name of each distinct ``item_id``, using a placeholder for ids missing from ``tracks``."""
    display_name = coalesce("track_key", format_string("Unknown (ID: %d)", "item_id"))
    return (
        items.select("item_id")
        .dropna()
        .distinct()
        .join(tracks, "item_id", "left")
        .select(
            "item_id",
            col("track_key").isNotNull().alias("known"),
            display_name.alias("display_name"),
            extract_artist(display_name).alias("artist"),
            extract_title(display_name).alias("track"),
        )
    )
