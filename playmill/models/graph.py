"""Embeddings over the graph of users, tracks and artists.

Users and artists both have edges to tracks. Embeddings are first trained to predict those edges, and then
propagated over the graph as in LightGCN (He et al., 2020), with no additional learned weights. A user's score for a
track therefore reflects paths of up to three hops: through co-listeners and through a shared artist.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log1p

from playmill.functions.vectors import add_vectors
from playmill.models.als import AlsSettings, solve_als
from playmill.models.factors import FactorModel, with_factors
from playmill.operators.factorization import (
    BlockedMatrix,
    Factors,
    WeightedSumUpdate,
    with_normalized_strength,
)
from playmill.operators.ranking import with_row_number
from playmill.plans.matrix import PlayMatrix, confidence
from playmill.scratch import checkpoint

GRAPH_SETTINGS = AlsSettings(iterations=6)


def fit_graph(
    matrix: PlayMatrix, track_artists: DataFrame, settings: AlsSettings = GRAPH_SETTINGS
) -> FactorModel:
    """Fit graph embeddings on the play matrix and ``track_id, artist_mbid`` edges, each weighted as one play."""
    # Artists share the row dimension with users, so they get negative ids to avoid collisions.
    artists = with_row_number(
        track_artists.select("artist_mbid").distinct(),
        "number",
        ["artist_mbid"],
        start=1,
    )
    artist_edges = track_artists.join(artists, "artist_mbid").select(
        -col("number"), "track_id", lit(1)
    )
    edges = (
        matrix.cells.select("user_id", "track_id", "play_count")
        .union(artist_edges)
        .toDF("row", "column", "play_count")
    )

    weighted_edges = with_normalized_strength(edges, log1p("play_count")).withColumn(
        "weight", confidence()
    )
    graph = BlockedMatrix.of(checkpoint(weighted_edges), settings.factors)
    row_factors, track_factors = solve_als(graph, settings)
    row_neighbor_factors, track_neighbor_factors = graph.reweighted("flow").alternate(
        WeightedSumUpdate(), track_factors, iterations=1
    )
    return FactorModel(
        with_factors(
            matrix.users,
            _add_neighbor_vectors(row_factors, row_neighbor_factors),
            settings.factors,
        ),
        with_factors(
            matrix.tracks,
            _add_neighbor_vectors(track_factors, track_neighbor_factors),
            settings.factors,
        ),
        asdict(settings),
    )


def _add_neighbor_vectors(
    node_factors: Factors, neighbor_factors: Factors
) -> DataFrame:
    joined = node_factors.vectors().join(
        neighbor_factors.vectors().withColumnRenamed("vector", "near"), "id"
    )
    return joined.select("id", add_vectors("vector", "near").alias("vector"))
