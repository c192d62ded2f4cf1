"""The music catalogue (artist, release group, release, recording) and its links to listens."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    lower,
    max_by,
    min_by,
    regexp_substr,
    struct,
    when,
    zeroifnull,
)

from playmill.functions.json_lines import with_json_object
from playmill.functions.text import has_text
from playmill.functions.track_keys import track_key
from playmill.operators.partitioning import (
    left_join_nullable_key,
    join_skewed_aggregate,
)
from playmill.plans.dedup import with_normalized_names
from playmill.plans.listens import filter_plays
from playmill.scratch import checkpoint

ENTITY_SCHEMA = """
    entity string, mbid string, name string, parent_mbid string, release_year int, length_ms bigint,
    genres array<string>, dump_date date
"""


@dataclass(frozen=True)
class EntityLevel:
    """An entity type, with the JSON fields to parse and the columns it adds to enriched listens."""

    entity: str
    parent: str | None
    fields: str
    id_column: str
    name_column: str


# Ordered from child to parent.
ENTITY_LEVELS = (
    EntityLevel(
        "recording",
        "release",
        "title: string, length: bigint",
        "recording_mbid",
        "recording_title",
    ),
    EntityLevel(
        "release",
        "release-group",
        "title: string, date: string",
        "release_mbid",
        "release_title",
    ),
    EntityLevel(
        "release-group",
        "artist",
        "title: string, date: string",
        "group_mbid",
        "group_title",
    ),
    EntityLevel(
        "artist",
        None,
        "name: string, genres: array<string>",
        "artist_mbid",
        "linked_artist_name",
    ),
)
_LEVEL_COLUMNS = [
    column for level in ENTITY_LEVELS for column in (level.id_column, level.name_column)
]


def get_latest_entities(
    lines: DataFrame, levels: Sequence[EntityLevel] = ENTITY_LEVELS
) -> DataFrame:
    """Return the latest valid record per entity type and id, by dump date and then line number.

    Fields are not merged across versions.
    """
    versions = reduce(
        DataFrame.union, (_parse_entity_versions(lines, level) for level in levels)
    )
    latest = max_by("version", struct("version.dump_date", "line_no")).alias("version")
    return (
        versions.groupBy("entity", "mbid")
        .agg(latest)
        .select("entity", "mbid", "version.*")
    )


def _parse_entity_versions(lines: DataFrame, level: EntityLevel) -> DataFrame:
    parent_field = f", `{level.parent}`: struct<id: string>" if level.parent else ""
    entity_lines = lines.filter(col("entity") == level.entity)
    parsed = with_json_object(
        entity_lines, "record", f"id: string, {level.fields}{parent_field}"
    )
    record = {
        name: col("record")[name] for name in parsed.schema["record"].dataType.names
    }
    null_value = lit(None)
    version = struct(
        record["title" if level.parent else "name"].alias("name"),
        lower(record[level.parent]["id"] if level.parent else null_value).alias(
            "parent_mbid"
        ),
        regexp_substr(record.get("date", null_value), lit("^[0-9]{4}"))
        .cast("int")
        .alias("release_year"),
        record.get("length", null_value).cast("bigint").alias("length_ms"),
        record.get("genres", null_value).cast("array<string>").alias("genres"),
        "dump_date",
    )
    valid_records = parsed.filter(has_text(record["id"]))
    return valid_records.select(
        "entity", lower(record["id"]).alias("mbid"), "line_no", version.alias("version")
    )


def build_recording_hierarchy(entities: DataFrame) -> DataFrame:
    """Return one row per recording, with its length, release year, and the id and name of each ancestor.

    If a parent reference is unresolved, that level and all levels above it are null. Denormalizing the
    hierarchy here means the much larger listen table needs only one join.
    """
    hierarchy = None
    for level in ENTITY_LEVELS:
        level_rows = entities.filter(col("entity") == level.entity).select(
            col("mbid").alias(level.id_column),
            col("name").alias(level.name_column),
            col("parent_mbid").alias("next_link"),
            *{"recording": ["length_ms"], "release": ["release_year"]}.get(
                level.entity, []
            ),
        )
        if hierarchy is not None:
            level_rows = hierarchy.join(
                level_rows, col("link") == col(level.id_column), "left"
            ).drop("link")
        hierarchy = level_rows.withColumnRenamed("next_link", "link")
    return hierarchy.drop("link")


def _with_recording_link(listens: DataFrame) -> DataFrame:
    join_key = when(has_text("recording_mbid"), lower("recording_mbid"))
    return filter_plays(listens).select(
        "user_name", "listened_at", "track_key", join_key.alias("link")
    )


def enrich_listens(listens: DataFrame, entities: DataFrame) -> DataFrame:
    """Left join plays to their recording, release, release group and artist; unmatched levels are null."""
    recordings = build_recording_hierarchy(entities).withColumn(
        "link", col("recording_mbid")
    )
    joined = left_join_nullable_key(_with_recording_link(listens), recordings, "link")
    return joined.select("user_name", "listened_at", "track_key", *_LEVEL_COLUMNS)


def count_artist_plays(
    listens: DataFrame, entities: DataFrame, group_column: str
) -> DataFrame:
    """Count ``plays`` per catalogue ``artist_mbid`` and ``group_column`` (``user_name`` or ``track_key``)."""
    counts = _with_recording_link(listens).groupBy(group_column, "link").count()
    recording_artists = build_recording_hierarchy(entities).filter(
        col("artist_mbid").isNotNull()
    )
    joined = counts.join(recording_artists, col("link") == col("recording_mbid"))
    return joined.groupBy(group_column, "artist_mbid").agg(
        F.sum("count").alias("plays")
    )


def resolve_track_artists(listens: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the ``artist_mbid`` with the most plays for each ``track_key``."""
    top_artist = min_by("artist_mbid", struct(-col("plays"), "artist_mbid"))
    return (
        count_artist_plays(listens, entities, "track_key")
        .groupBy("track_key")
        .agg(top_artist.alias("artist_mbid"))
    )


def count_parent_links(entities: DataFrame) -> DataFrame:
    """Count all rows (``n_rows``) and rows whose parent exists (``n_linked``) per entity type, even if empty."""
    entity_types = array(
        *(
            struct(lit(level.entity), lit(level.parent).cast("string"))
            for level in ENTITY_LEVELS
        )
    )
    levels = entities.sparkSession.range(1).select(
        inline(entity_types).alias("entity", "parent")
    )
    parents = entities.selectExpr("entity parent", "mbid parent_mbid", "true found")
    counts = (
        entities.join(levels, "entity")
        .join(parents, ["parent", "parent_mbid"], "left")
        .groupBy("entity")
        .agg(count("*").alias("n_rows"), count("found").alias("n_linked"))
    )
    return levels.join(counts, "entity", "left").select(
        "entity",
        zeroifnull("n_rows").alias("n_rows"),
        when(col("parent").isNotNull(), zeroifnull("n_linked")).alias("n_linked"),
    )


def aggregate_entity_listens(listens: DataFrame, entities: DataFrame) -> DataFrame:
    """Aggregate plays, listeners, played recordings and listening time per entity; unplayed entities get zeros."""
    counts = _with_recording_link(listens).groupBy("link", "user_name").count()
    matched_plays = checkpoint(
        counts.join(
            build_recording_hierarchy(entities), col("link") == col("recording_mbid")
        ).select(
            "user_name",
            "count",
            "length_ms",
            *(level.id_column for level in ENTITY_LEVELS),
        )
    )

    def explode_levels(df: DataFrame) -> DataFrame:
        levels = array(
            *(
                struct(lit(level.entity), col(level.id_column).alias("id"))
                for level in ENTITY_LEVELS
            )
        )
        return df.select("*", inline(levels).alias("entity", "mbid")).filter(
            col("mbid").isNotNull()
        )

    entity_key = ["entity", "mbid"]
    recordings = matched_plays.groupBy(
        "length_ms", *(level.id_column for level in ENTITY_LEVELS)
    ).agg(F.sum("count").alias("count"))
    play_stats = (
        explode_levels(recordings)
        .groupBy(entity_key)
        .agg(
            F.sum("count").alias("n_plays"),
            count("*").alias("n_recordings"),
            F.sum(col("count") * greatest("length_ms", lit(0))).alias("listened_ms"),
        )
    )
    listener_counts = (
        explode_levels(matched_plays)
        .groupBy(entity_key)
        .agg(count_distinct("user_name").alias("n_listeners"))
    )
    metrics = ("n_plays", "n_listeners", "n_recordings", "listened_ms")
    return (
        entities.join(play_stats, entity_key, "left")
        .join(listener_counts, entity_key, "left")
        .select(
            *entity_key,
            "name",
            *(zeroifnull(metric).alias(metric) for metric in metrics),
        )
    )


def get_named_recordings(entities: DataFrame) -> DataFrame:
    """Return the ids, ``release_year`` and ``track_key`` of recordings with a non-null title and artist name."""
    named_recordings = build_recording_hierarchy(entities).dropna(
        subset=["linked_artist_name", "recording_title"]
    )
    return named_recordings.select(
        "recording_mbid",
        "artist_mbid",
        "release_year",
        track_key("linked_artist_name", "recording_title"),
    )


def find_unplayed_recordings(listens: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the named recordings that match no play by either recording id or track key."""
    plays = _with_recording_link(listens)
    return (
        get_named_recordings(entities)
        .join(
            plays.select(col("link").alias("recording_mbid")).distinct(),
            "recording_mbid",
            "left_anti",
        )
        .join(plays.select("track_key").distinct(), "track_key", "left_anti")
    )


def match_unlinked_tracks(listens: DataFrame, entities: DataFrame) -> DataFrame:
    """Match tracks played without a recording id to a recording by normalized name, if the match is unique."""
    unlinked = (
        listens.filter(col("track_name").isNotNull() & ~has_text("recording_mbid"))
        .groupBy(track_key())
        .agg(count("*").alias("n_listens"))
    )
    normalized = checkpoint(
        with_normalized_names(
            unlinked.unionByName(
                get_named_recordings(entities), allowMissingColumns=True
            )
        )
    )
    candidates = (
        normalized.filter(col("recording_mbid").isNotNull() & has_text("norm"))
        .groupBy("norm")
        .agg(
            count("*").alias("n_candidates"), F.min("recording_mbid").alias("candidate")
        )
    )
    return join_skewed_aggregate(
        normalized.filter(col("recording_mbid").isNull()), candidates, "norm", "left"
    ).select(
        "track_key",
        "n_listens",
        zeroifnull("n_candidates").alias("n_candidates"),
        when(col("n_candidates") == 1, col("candidate")).alias("recording_mbid"),
    )
