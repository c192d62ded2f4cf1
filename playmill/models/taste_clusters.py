"""K-means clustering of users by genre preference."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    from_json,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructField, StructType

from playmill.functions.vectors import l2_norm
from playmill.operators.partitioning import join_skewed_aggregate
from playmill.operators.ranking import global_top_k, with_row_number
from playmill.scratch import checkpoint

N_CLUSTERS = 24


def cluster_users_by_genre(
    artist_plays: DataFrame,
    artist_genres: DataFrame,
    n_clusters: int = N_CLUSTERS,
    seed: int = 42,
) -> DataFrame:
    """Cluster users with k-means on their L2-normalized play counts per genre.

    ``artist_plays`` has ``user_name, artist_mbid, plays`` and ``artist_genres`` has ``artist_mbid, term``. Each user
    gets ``n_terms``, a contiguous zero-based ``cluster_id``, and the ``distance`` to that cluster's centroid.
    """
    genre_plays = checkpoint(
        artist_plays.join(artist_genres, "artist_mbid")
        .groupBy("user_name", "term")
        .agg(F.sum("plays").alias("plays"))
    )
    vocabulary = with_row_number(
        genre_plays.select("term").distinct(), "term_id", ["term"]
    )
    user_profiles = checkpoint(
        genre_plays.join(vocabulary, "term")
        .groupBy("user_name")
        .agg(sort_array(collect_list(struct("term_id", "plays"))).alias("entries"))
        .withColumn("length", l2_norm("entries.plays"))
    ).select(
        "user_name",
        "entries.term_id",
        transform("entries.plays", lambda n: n / col("length")).alias("value"),
    )
    n_terms = vocabulary.count()
    if n_terms == 0 or n_clusters == 1:
        return _with_centroid_distances(user_profiles.withColumn("prediction", lit(0)))
    features = user_profiles.withColumn(
        "features", _sparse_vector(n_terms, "term_id", "value")
    )
    model = KMeans(k=n_clusters, maxIter=30, tol=0.005, seed=seed).fit(features)
    return _with_centroid_distances(
        checkpoint(model.transform(features).drop("features")), n_clusters
    )


def _sparse_vector(size: int, indices: str, values: str) -> Column:
    """Build an MLlib sparse vector in the JVM by round-tripping its underlying struct through JSON."""
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        col(indices).alias("indices"),
        col(values).alias("values"),
    )
    return from_json(
        to_json(struct(vector_struct.alias("v"))),
        StructType([StructField("v", VectorUDT())]),
    )["v"]


def _with_centroid_distances(assignments: DataFrame, n_clusters: int = 1) -> DataFrame:
    """Compute distances to the final clusters' centroids, recomputed because the k-means centres lag by one step."""
    clusters = global_top_k(
        assignments.groupBy("prediction").count(), n_clusters, ["prediction"]
    )
    entries = assignments.select(
        "user_name", "prediction", inline(arrays_zip("term_id", "value"))
    )
    centroids = checkpoint(
        entries.groupBy("prediction", "term_id")
        .agg(F.sum("value").alias("total"))
        .join(clusters, "prediction")
        .select(
            "prediction", "term_id", "rank", (col("total") / col("count")).alias("mean")
        )
    )
    squared_norms = centroids.groupBy("rank").agg(
        F.sum(col("mean") * col("mean")).alias("square")
    )
    dot_products = (
        entries.join(centroids, ["prediction", "term_id"])
        .groupBy("user_name", "rank")
        .agg(
            count("*").alias("n_terms"), F.sum(col("value") * col("mean")).alias("dot")
        )
    )
    distance = sqrt(greatest(1 - 2 * col("dot") + col("square"), lit(0.0)))
    return join_skewed_aggregate(dot_products, squared_norms, "rank").select(
        "user_name",
        "n_terms",
        (col("rank") - 1).alias("cluster_id"),
        distance.alias("distance"),
    )
