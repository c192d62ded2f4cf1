"""Latent factor model of users and tracks, with recommendation and similarity queries."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, lit

from playmill.functions.track_keys import extract_artist, extract_title
from playmill.operators.clustered_search import ClusteredSearch
from playmill.operators.dense_search import DenseSearch
from playmill.operators.mutual_search import find_all_neighbors
from playmill.operators.neighbor_descent import NeighborDescent
from playmill.scratch import checkpoint
from playmill.sources import files
from playmill.sources.tables import read_parquet, write_tables

DISPLAY_DECIMALS = 4


@dataclass(frozen=True)
class FactorModel:
    """Factor tables for ``users`` (``user_id, user_name, factors``) and ``tracks``, plus the training settings.

    The score of a track for a user is the dot product of their factors. Search is exact unless the model
    comes from :meth:`approximate`.
    """

    users: DataFrame
    tracks: DataFrame
    settings: dict[str, Any]
    search: type[DenseSearch] = DenseSearch

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load a saved model, raising ``FileNotFoundError`` if it is missing or only partially written."""
        if not files.is_complete(spark, path):
            raise FileNotFoundError(f"no complete model in {path}")
        return cls(
            read_parquet(
                spark,
                f"{path}/users",
                "user_id bigint, user_name string, factors array<float>",
            ),
            read_parquet(
                spark,
                f"{path}/tracks",
                "track_id bigint, track_key string, factors array<float>",
            ),
            files.read_json(spark, f"{path}/settings.json"),
        )

    def save(self, path: str) -> FactorModel:
        """Write the factors, id mappings and settings, and return the model reloaded from ``path``."""
        spark = self.users.sparkSession
        with files.completion_marker(spark, path):
            write_tables(path, users=self.users, tracks=self.tracks)
            files.write_json(spark, f"{path}/settings.json", self.settings)
        return self.load(spark, path)

    def approximate(self) -> FactorModel:
        """Return a copy that searches via clusters or a neighbour graph, for catalogues too large for exact search."""
        return replace(self, search=ClusteredSearch)

    def factor_table(self) -> DataFrame:
        """Return the union of user and track factors as ``side, id, name, factors``."""
        users = self.users.select(lit("user"), "*")
        tracks = self.tracks.select(lit("track"), "*")
        return users.union(tracks).toDF("side", "id", "name", "factors")

    def recommend(
        self, n: int, heard: DataFrame | None = None, users: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's top ``n`` tracks as ``user_id, rank, track_id, score``, excluding pairs in ``heard``.

        If ``users`` is given, only its ``user_id`` values are scored.
        """
        queries = _select_vectors(self.users, "query_id", only=users)
        exclusions = (
            None
            if heard is None
            else heard.selectExpr("user_id query_id", "track_id item_id")
        )
        if exclusions is not None and users is not None:
            exclusions = exclusions.join(queries, "query_id", "left_semi")
        recommendations = self.search(n).run(
            queries, _select_vectors(self.tracks, "item_id"), exclusions
        )
        return recommendations.toDF("user_id", "rank", "track_id", "score")

    def with_names(self, recommendations: DataFrame) -> DataFrame:
        """Add the user name, artist and title to recommendations and round the score for display."""
        return (
            recommendations.join(self.users, "user_id")
            .join(self.tracks, "track_id")
            .select(
                "user_id",
                "rank",
                "user_name",
                "track_id",
                "track_key",
                extract_artist("track_key").alias("artist"),
                extract_title("track_key").alias("track"),
                F.round("score", DISPLAY_DECIMALS).alias("score"),
            )
        )

    def similar_tracks(self, n: int = 10, of: DataFrame | None = None) -> DataFrame:
        """Return the top ``n`` tracks by cosine similarity, for every track or for each ``track_id`` in ``of``."""
        similar = _find_similar(
            self.tracks, self.search(n, cosine=True), of, "similar_key"
        )
        return similar.withColumn("score", F.round("score", DISPLAY_DECIMALS))

    def similar_users(self, n: int = 10, of: DataFrame | None = None) -> DataFrame:
        """Return the top ``n`` users by cosine similarity, for every user or for each ``user_id`` in ``of``."""
        return _find_similar(
            self.users, self.search(n, cosine=True), of, "similar_name"
        )


def _select_vectors(
    factors: DataFrame, id_column: str, only: DataFrame | None = None
) -> DataFrame:
    """Select ids and vectors from a factor table, optionally filtered to the ids in ``only``."""
    key_column = factors.columns[0]
    vectors = factors.select(key_column, "factors")
    if only is not None:
        vectors = checkpoint(
            vectors.join(only.select(key_column).distinct(), key_column, "left_semi")
        )
    return vectors.toDF(id_column, "vector")


def _find_similar(
    factors: DataFrame,
    search: DenseSearch,
    of: DataFrame | None,
    similar_name_column: str,
) -> DataFrame:
    key_column, name_column, _ = factors.columns
    items = _select_vectors(factors, "item_id")
    if of is not None:
        neighbors = search.neighbors(
            items, _select_vectors(factors, "item_id", only=of)
        )
    elif isinstance(search, ClusteredSearch):
        neighbors = NeighborDescent(search.k).neighbors(items)
    else:
        neighbors = find_all_neighbors(items, search)
    return (
        neighbors.toDF(key_column, "rank", "similar_id", "score")
        .join(factors, key_column)
        .join(
            factors.selectExpr(
                f"{key_column} similar_id", f"{name_column} {similar_name_column}"
            ),
            "similar_id",
        )
        .select(
            key_column, "rank", name_column, "similar_id", similar_name_column, "score"
        )
    )


def with_factors(mapping: DataFrame, vectors: DataFrame, n_factors: int) -> DataFrame:
    """Left join ``id, vector`` rows onto an id-to-name mapping, filling missing vectors with zeros."""
    key_column, name_column = mapping.columns
    factors = coalesce("vector", array_repeat(lit(0).cast("float"), n_factors))
    return mapping.join(
        vectors.withColumnRenamed("id", key_column), key_column, "left"
    ).select(key_column, name_column, factors.alias("factors"))
