"""Hybrid ranking model over tracks, artists and genres that also handles cold-start tracks.

A play counts towards the track, its artist and the artist's genres, and all three are embedded in the same
space as the users (collective factorisation; Singh and Gordon, 2008). A regression then predicts a prior vector for
each track from its artist and genre vectors. The fewer listeners a track has, the more it is shrunk towards that
prior; a new track uses the prior alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    when,
    zeroifnull,
    zip_with,
)

from playmill.functions.vectors import add_vectors, dot, scale_vector
from playmill.models.als import AlsSettings, to_weighted_cells, solve_als
from playmill.operators.dense_search import DenseSearch
from playmill.operators.factorization import BlockedMatrix
from playmill.operators.ranking import with_row_number
from playmill.plans.matrix import PlayMatrix, confidence
from playmill.scratch import checkpoint
from playmill.session import run_concurrently

HYBRID_SETTINGS = AlsSettings(iterations=8)

# A play is a weaker preference signal for the artist than for the track, and weaker still for a genre.
_ARTIST_ALPHA, _GENRE_ALPHA = 10.0, 2.0
_FEATURE_TYPES = ["artist", "genre"]


@dataclass(frozen=True)
class FeatureHybridModel:
    """User and track vectors for a play matrix, plus a ``prior`` vector per ``artist_mbid`` for cold-start tracks."""

    matrix: PlayMatrix
    users: DataFrame
    tracks: DataFrame
    priors: DataFrame
    width: int

    @classmethod
    def fit(
        cls,
        matrix: PlayMatrix,
        track_artists: DataFrame,
        artist_genres: DataFrame,
        settings: AlsSettings = HYBRID_SETTINGS,
    ) -> FeatureHybridModel:
        """Fit the model on the play matrix, ``track_id, artist_mbid`` pairs and ``artist_mbid, term`` genres."""
        features = _build_artist_features(track_artists, artist_genres)
        feature_cells = (
            matrix.cells.join(track_artists, "track_id")
            .join(features, "artist_mbid")
            .groupBy("user_id", "id", "alpha")
            .agg(F.sum("play_count").alias("play_count"))
            .select("user_id", "id", confidence(alpha=col("alpha")))
        )
        cells = checkpoint(to_weighted_cells(matrix.cells).union(feature_cells))
        row_factors, column_factors = solve_als(
            BlockedMatrix.of(cells, settings.factors), settings
        )

        vectors = checkpoint(column_factors.vectors())
        track_vectors = vectors.filter(col("id") >= 0).withColumnRenamed(
            "id", "track_id"
        )
        profiles = _build_artist_profiles(features, vectors.filter(col("id") < 0))
        feature_weights = _fit_feature_weights(
            track_artists.join(track_vectors, "track_id").join(profiles, "artist_mbid")
        )
        prior = add_vectors(
            *(
                scale_vector(feature_type, weight)
                for feature_type, weight in feature_weights.items()
            )
        )
        priors = checkpoint(profiles.select("artist_mbid", prior.alias("prior")))
        shrinkage = 1 / (1 + zeroifnull("count"))
        tracks = (
            matrix.tracks.join(track_vectors, "track_id", "left")
            .join(matrix.cells.groupBy("track_id").count(), "track_id", "left")
            .join(track_artists.join(priors, "artist_mbid"), "track_id", "left")
            .select(
                "track_id",
                "track_key",
                add_vectors(
                    scale_vector("vector", 1 - shrinkage),
                    scale_vector("prior", shrinkage),
                ),
            )
            .toDF("item_id", "track_key", "vector")
        )
        users = checkpoint(row_factors.vectors().toDF("query_id", "vector"))
        return cls(matrix, users, checkpoint(tracks).dropna(), priors, settings.factors)

    def known_tracks(self, n: int = 10) -> DataFrame:
        """Return each user's top ``n`` unplayed tracks from the play matrix."""
        return self._best(self.tracks, n, self._heard()).withColumnRenamed(
            "item_id", "track_id"
        )

    def shelves(self, recordings: DataFrame, n: int = 10) -> DataFrame:
        """Return two rankings per user, by ``shelf``: ``new`` ranks only ``recordings``; ``all`` adds known tracks.

        Every recording is scored. Recordings with identical features tie and are ordered by latest release year.
        """
        latest_first = [desc("release_year"), "recording_mbid"]
        indexed_recordings = with_row_number(
            recordings, "item_id", latest_first, start=self.matrix.tracks.count()
        )
        vector = coalesce(
            "prior", array_repeat(lit(0).cast("float"), self.width)
        ).alias("vector")
        recordings_with_priors = indexed_recordings.join(
            self.priors, "artist_mbid", "left"
        )
        new_items = checkpoint(
            recordings_with_priors.select(
                "item_id", "recording_mbid", "track_key", vector
            )
        )
        all_items = self.tracks.withColumn("track_id", col("item_id")).unionByName(
            new_items, allowMissingColumns=True
        )
        all_item_recs, new_item_recs = run_concurrently(
            recordings.sparkSession,
            lambda: self._best(all_items, n, self._heard()).withColumn(
                "shelf", lit("all")
            ),
            lambda: self._best(new_items, n).withColumn("shelf", lit("new")),
        )
        combined = all_item_recs.unionByName(
            new_item_recs, allowMissingColumns=True
        ).join(self.matrix.users, "user_id")
        return combined.select(
            "user_id",
            "user_name",
            "shelf",
            "rank",
            "track_id",
            "recording_mbid",
            "track_key",
            "score",
        )

    def _heard(self) -> DataFrame:
        return self.matrix.cells.selectExpr("user_id query_id", "track_id item_id")

    def _best(
        self, items: DataFrame, n: int, exclusions: DataFrame | None = None
    ) -> DataFrame:
        top_items = DenseSearch(n).run(self.users, items, exclusions)
        return top_items.join(items.drop("vector"), "item_id").withColumnRenamed(
            "query_id", "user_id"
        )


def _build_artist_features(
    track_artists: DataFrame, artist_genres: DataFrame
) -> DataFrame:
    """Build each artist's identity and genre features. Each ``id`` is negative to avoid colliding with track ids."""
    identity_features = (
        track_artists.select("artist_mbid")
        .distinct()
        .select(
            "artist_mbid",
            lit("artist").alias("kind"),
            col("artist_mbid").alias("feature"),
            lit(_ARTIST_ALPHA).alias("alpha"),
            lit(1.0).alias("portion"),
        )
    )
    genre_features = artist_genres.join(
        artist_genres.groupBy("artist_mbid").agg(count("*").alias("n_terms")),
        "artist_mbid",
    ).select("artist_mbid", lit("genre"), "term", lit(_GENRE_ALPHA), 1 / col("n_terms"))
    features = checkpoint(identity_features.union(genre_features))
    feature_key = ["kind", "feature"]
    feature_index = with_row_number(
        features.select(feature_key).distinct(), "number", feature_key, start=1
    )
    return features.join(feature_index, feature_key).withColumn("id", -col("number"))


def _build_artist_profiles(features: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return each artist's vector as ``artist`` and its mean genre vector as ``genre``; either may be null."""
    # An artist has only a few features, so it is safe to shuffle whole vectors and collect them into one row.
    weighted_vector = scale_vector("vector", col("portion"))
    aggregations = (
        collect_list(when(col("kind") == feature_type, weighted_vector)).alias(
            feature_type
        )
        for feature_type in _FEATURE_TYPES
    )
    vectors_by_artist = (
        features.join(vectors, "id").groupBy("artist_mbid").agg(*aggregations)
    )
    return checkpoint(
        vectors_by_artist.withColumns(
            {
                feature_type: _sum_vector_array(feature_type)
                for feature_type in _FEATURE_TYPES
            }
        )
    )


def _sum_vector_array(array_column: str) -> Column:
    """Sum an array of vectors element-wise as doubles, returning null for an empty array."""

    def accumulate(acc: Column, vector: Column) -> Column:
        return coalesce(
            zip_with(acc, vector, lambda left, right: left + right),
            vector.cast("array<double>"),
        )

    return aggregate(
        sort_array(array_column), lit(None).cast("array<double>"), accumulate
    )


def _fit_feature_weights(tracks: DataFrame) -> dict[str, float]:
    """Fit least-squares weights that predict a track's vector from its ``artist`` and ``genre`` vectors."""
    dot_products = tracks.agg(
        *(
            zeroifnull(F.sum(dot(feature_type, other)))
            for feature_type in _FEATURE_TYPES
            for other in (*_FEATURE_TYPES, "vector")
        )
    )
    normal_equations = np.reshape(dot_products.first(), (len(_FEATURE_TYPES), -1))
    return dict(
        zip(
            _FEATURE_TYPES,
            np.linalg.lstsq(normal_equations[:, :-1], normal_equations[:, -1])[
                0
            ].tolist(),
        )
    )
