"""Test artist profile vectors, using synthetic artists, genres and feature vectors."""

import numpy as np
from pyspark.sql.functions import collect_list

from playmill.models.feature_hybrid import (
    _build_artist_features,
    _build_artist_profiles,
)
from playmill.scratch import checkpoint
from tests.disk_use import measure_bytes_written


def test_profiles_average_vectors_without_per_element_shuffle(spark):
    track_artists_df = spark.range(600).selectExpr(
        "id track_id", "md5(string(id)) artist_mbid"
    )
    terms_df = spark.range(3, 1803).selectExpr(
        "md5(string(id div 3)) artist_mbid", "string(id % 500) term"
    )
    features_df = checkpoint(_build_artist_features(track_artists_df, terms_df))
    vectors = np.random.default_rng(2).normal(size=(1100, 64)).astype(np.float32)
    rows = list(enumerate(vectors.tolist(), -len(vectors)))
    vectors_df = checkpoint(spark.createDataFrame(rows, "id long, vector array<float>"))

    profiles_df, bytes_written = measure_bytes_written(
        spark, lambda: _build_artist_profiles(features_df, vectors_df)
    )

    grouped_df = features_df.groupBy("artist_mbid", "kind").agg(collect_list("id"))
    feature_ids_by_key = {
        (artist, kind): feature_ids
        for artist, kind, feature_ids in grouped_df.collect()
    }
    actual = {
        (row.artist_mbid, kind): row[kind]
        for row in profiles_df.collect()
        for kind in ("artist", "genre")
    }
    assert len(actual) == 2 * 601
    assert {key for key, vector in actual.items() if vector is not None} == set(
        feature_ids_by_key
    )
    for key, feature_ids in feature_ids_by_key.items():
        np.testing.assert_allclose(
            actual[key], vectors[feature_ids].mean(axis=0), atol=1e-6
        )
    assert bytes_written < 2.5 * features_df.count() * vectors[0].nbytes
