"""Tests for catalogue refresh, feature generation and user clustering by genre. Catalogue records are synthetic."""

import json
import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from playmill.jobs import refresh
from playmill.models.taste_clusters import cluster_users_by_genre
from playmill.plans import metadata
from playmill.queries import metadata as queries
from playmill.queries import metadata_sql
from playmill.sources.metadata_lines import METADATA_LINES_SCHEMA
from playmill.sources.store import FULL_DUMPS_PREFIX
from tests.builders import make_tar_bytes, write_files, zstd_compress
from tests.comparison import assert_rows_equal, run_sql

EARLY, LATE = date(2026, 1, 1), date(2026, 2, 1)
SECONDS_PER_DAY = 86_400
RECORDS = [
    ("artist", LATE, {"id": "A", "name": None, "genres": "rock"}),
    ("artist", EARLY, {"id": "a", "name": "First"}),
    ("artist", EARLY, {"id": "a", "name": "Ana", "genres": ["Folk", None, "folk"]}),
    ("artist", EARLY, {"id": "", "name": "No id"}),
    ("Artist", EARLY, {"id": "b"}),
    (
        "release-group",
        EARLY,
        {"id": "g", "title": "G", "date": "19xx", "artist": {"id": "A"}},
    ),
    (
        "release",
        EARLY,
        {"id": "l", "title": "L", "date": "2001-05", "release-group": {"id": "g"}},
    ),
    (
        "recording",
        EARLY,
        {"id": "r", "title": "Tide", "length": 1000, "release": {"id": "l"}},
    ),
    (
        "recording",
        EARLY,
        {"id": "orphan", "title": "Ebb", "length": "long", "release": {"id": "g"}},
    ),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (entity, dump_date, line_no, json.dumps(record))
        for line_no, (entity, dump_date, record) in enumerate(RECORDS)
    ]
    return spark.createDataFrame(
        [*rows, ("artist", LATE, 99, '{"id": "a", "name": "Cut')], METADATA_LINES_SCHEMA
    )


def test_latest_valid_record_replaces_all_fields(lines):
    expected = [
        ("artist", "a", None, None, None, None, None, LATE),
        ("release-group", "g", "G", "a", None, None, None, EARLY),
        ("release", "l", "L", "g", 2001, None, None, EARLY),
        ("recording", "r", "Tide", "l", None, 1000, None, EARLY),
        ("recording", "orphan", "Ebb", "g", None, None, None, EARLY),
    ]
    assert_rows_equal(metadata.get_latest_entities(lines), expected)


def test_refresh_respects_as_of_date_and_is_idempotent(spark, lines, tmp_path):
    def make_listen_json(user, track, listened_at, recording_mbid):
        track_metadata = {
            "track_name": track,
            "artist_name": "Ana",
            "additional_info": {"recording_mbid": recording_mbid},
        }
        return json.dumps(
            {
                "user_name": user,
                "listened_at": listened_at,
                "track_metadata": track_metadata,
            }
        )

    plays = [
        ("u", "Tide", 0, "R"),
        ("u", "Tide", 2 * SECONDS_PER_DAY + 43_200, None),
        ("u", "Ebb", None, "orphan"),
        ("v", "Tide", 4 * SECONDS_PER_DAY, "r"),
    ]
    archive = zstd_compress(
        make_tar_bytes(
            [
                (
                    "top/listens/1970/1.listens",
                    "\n".join(make_listen_json(*play) for play in plays).encode(),
                )
            ]
        )
    )
    store_dir = write_files(
        tmp_path / "store",
        {
            f"{FULL_DUMPS_PREFIX}a.tar.zst": archive,
            f"{FULL_DUMPS_PREFIX}b.tar.zst": archive[:-1],
        },
    )
    source_path = str(tmp_path / "lines.parquet")
    output_dir = str(tmp_path / "out")
    lines.write.parquet(source_path)

    dataset_counts = {
        "artist": (1, None),
        "release-group": (1, 1),
        "release": (1, 1),
        "recording": (2, 1),
        "listens": (4, None),
    }
    expected = [
        (dataset, EARLY, *counts)
        for dataset, counts in {**dataset_counts, "joined": (4, 2)}.items()
    ]
    assert_rows_equal(
        refresh.refresh(spark, source_path, store_dir, output_dir, EARLY), expected
    )
    assert_rows_equal(
        refresh.refresh(
            spark, source_path, store_dir, output_dir, EARLY, with_features=True
        ),
        expected,
    )
    empty_catalogue_report = refresh.extract_catalogue(
        spark, source_path, output_dir, date(2020, 1, 1)
    )
    assert_rows_equal(empty_catalogue_report.select("n_rows"), [(0,)] * 4)

    pair_features = spark.read.parquet(f"{output_dir}/2026-01-01/pair_features")
    assert pair_features.count() == 3
    actual = (
        pair_features.filter("user_name = 'u' AND track_key = 'Ana - Tide'")
        .first()
        .asDict()
    )
    assert (actual["recording_mbid"], actual["artist_mbid"], actual["genres"]) == (
        "r",
        "a",
        ["folk"],
    )
    expected_features = {
        "play_count": 2,
        "confidence": 1 + 40 * math.log(3),
        "idle_days": 1.5,
        "track_affinity": 2 / 3,
        "artist_affinity": 1 / 3,
        "user_tracks": 2,
        "user_weekend_share": 0.5,
        "user_night_share": 0.5,
        "user_artist_entropy": 0,
        "track_listeners": 2,
        "track_age_days": 4,
        "artist_listeners": 2,
        "release_year": 2001,
    }
    assert {name: actual[name] for name in expected_features} == pytest.approx(
        expected_features
    )


def test_features_have_one_row_per_user_track_pair(spark, tiny_tables):
    features = queries.generate_features(spark, tiny_tables).select(
        "user_name", "track_key", "play_count"
    )
    query = f"SELECT user_name, track_key, count(*) FROM ({metadata_sql.ENRICHED_LISTENS}) GROUP BY ALL"
    assert_rows_equal(features, run_sql(tiny_tables, query)[1])


def test_genre_clusters_are_compact_and_converged(spark, small_tables):
    query = f"""
        SELECT user_name, unnest(list_distinct([lower(genre) FOR genre IN genres IF genre <> '']))
        FROM ({metadata_sql.ENRICHED_LISTENS})
        JOIN ({metadata_sql.ENTITIES}) ON entity = 'artist' AND mbid = artist_mbid
    """
    term_counts_by_user = defaultdict(Counter)
    for user, term in run_sql(small_tables, query)[1]:
        term_counts_by_user[user][term] += 1
    rows = queries.user_taste_clusters(spark, small_tables).collect()
    assert {row.user_name: row.n_terms for row in rows} == {
        user: len(term_counts) for user, term_counts in term_counts_by_user.items()
    }

    terms = sorted(set().union(*term_counts_by_user.values()))
    vectors = np.array(
        [[term_counts_by_user[row.user_name][term] for term in terms] for row in rows],
        dtype=float,
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == set(range(labels.max() + 1)) and labels.max() < 24
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    np.testing.assert_allclose(
        [row.distance for row in rows], assigned_distances, atol=1e-6
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert (
        np.square(assigned_distances).sum()
        < 0.9 * np.square(vectors - vectors.mean(axis=0)).sum()
    )


def test_users_with_same_genre_profile_form_one_cluster(spark):
    artist_plays = spark.createDataFrame(
        [("u", "a", 1), ("v", "a", 9)],
        "user_name string, artist_mbid string, plays bigint",
    )
    artist_terms = spark.createDataFrame(
        [("a", "folk")], "artist_mbid string, term string"
    )
    assert_rows_equal(
        cluster_users_by_genre(artist_plays, artist_terms),
        [("u", 1, 0, 0.0), ("v", 1, 0, 0.0)],
    )
    assert cluster_users_by_genre(artist_plays.limit(0), artist_terms).collect() == []
