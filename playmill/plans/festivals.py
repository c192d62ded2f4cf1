"""Parse festivals from listing pages and prepare them for the search index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    exists,
    lit,
    lower,
    posexplode,
    regexp_extract,
    size,
    try_element_at,
    when,
)

from playmill.functions.html import extract_page_sections
from playmill.functions.text import has_text, strip, unicode_pattern
from playmill.operators.partitioning import (
    join_skewed_aggregate,
    repartition_small_scan,
)
from playmill.operators.ranking import with_row_number, top_k_per_group
from playmill.plans.listens import is_play

FESTIVAL_SCHEMA = """
    page_id bigint, festival_no int, nom string, dates string, lieu string, billetterie string, artistes array<string>
"""
FESTIVAL_KEY = ["page_id", "festival_no"]
LINEUP_SEPARATOR = ", "

# Patterns that match a festival's heading, location sentence and links on the French listing pages.
HEADING_PATTERN = r"^(.+?)\s*:\s*(.+)$"
PLACE_SENTENCE_PATTERN = r"^(Du|Le) "
PLACE_PATTERN = r"(?:à|au|dans)\s+(.+?)(?:\s*La billetterie|$)"
TICKET_KEYWORD = "billetterie"
TICKET_SITES = ("passfetzo", "guichetzo")
ARTIST_PATH = "/artiste/"


def parse_festivals(
    pages: DataFrame, ticket_sites: Sequence[str] = TICKET_SITES
) -> DataFrame:
    """Return one row per ``name : dates`` heading, with the location, ticket link and line-up from its section."""
    heading_regex = unicode_pattern(HEADING_PATTERN)
    place_regex = unicode_pattern(PLACE_PATTERN)

    def is_ticket_link(link: Column) -> Column:
        sites = lit(list(ticket_sites)).cast("array<string>")
        is_known_site = exists(sites, lambda site: link["href"].contains(site))
        return lower(link["text"]).contains(TICKET_KEYWORD) | is_known_site

    def last_element(values: Column) -> Column:
        return try_element_at(values, lit(-1))

    place_sentence = last_element(
        F.filter(
            "section.blocks",
            lambda text: text.rlike(PLACE_SENTENCE_PATTERN) & text.rlike(place_regex),
        )
    )
    ticket_url = last_element(F.filter("section.links", is_ticket_link))["href"]
    artist_links = F.filter(
        "section.links",
        lambda link: link["href"].contains(ARTIST_PATH) & has_text(link["text"]),
    )

    festival_sections = F.filter(
        extract_page_sections("html"),
        lambda section: section["heading"].rlike(heading_regex),
    )
    fetched_pages = repartition_small_scan(pages.select("page_id", "html").dropna())
    return fetched_pages.select(
        "page_id", posexplode(festival_sections).alias("festival_no", "section")
    ).select(
        *FESTIVAL_KEY,
        strip(regexp_extract("section.heading", heading_regex, 1)).alias("nom"),
        strip(regexp_extract("section.heading", heading_regex, 2)).alias("dates"),
        coalesce(strip(regexp_extract(place_sentence, place_regex, 1)), lit("")).alias(
            "lieu"
        ),
        when(ticket_url.startswith("http"), ticket_url).alias("billetterie"),
        array_distinct(artist_links["text"]).alias("artistes"),
    )


def build_index_documents(festivals: DataFrame) -> DataFrame:
    """Build the id, metadata and text to embed for each festival with a line-up. Ids are assigned before filtering."""
    numbered = with_row_number(festivals, "number", FESTIVAL_KEY)
    return numbered.filter(size("artistes") > 0).select(
        concat(lit("festival_"), col("number").cast("string")).alias("vector_id"),
        *FESTIVAL_KEY,
        "nom",
        "dates",
        "lieu",
        coalesce("billetterie", lit("")).alias("billetterie"),
        array_join("artistes", LINEUP_SEPARATOR).alias("lineup_text"),
    )


def get_headliners(festivals: DataFrame, listens: DataFrame, n: int = 5) -> DataFrame:
    """Return each festival's top ``n`` artists by listener count, breaking ties by line-up order."""
    artist_stats = (
        listens.filter(is_play())
        .groupBy(lower("artist_name").alias("name"))
        .agg(
            count_distinct("user_name").alias("n_listeners"),
            count("*").alias("n_plays"),
        )
    )
    lineups = festivals.select(
        *FESTIVAL_KEY, "nom", posexplode("artistes").alias("billed", "artist")
    )
    enriched = join_skewed_aggregate(
        lineups.withColumn("name", lower("artist")), artist_stats, "name", "left"
    )
    top_artists = top_k_per_group(
        enriched.fillna(0, ["n_listeners", "n_plays"]),
        n,
        FESTIVAL_KEY,
        [desc("n_listeners"), "billed"],
    )
    return top_artists.select(
        *FESTIVAL_KEY, "rank", "nom", "artist", "n_listeners", "n_plays"
    )
