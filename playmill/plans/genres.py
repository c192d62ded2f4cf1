"""Content-based recommendations from the artist genres in the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from playmill.functions.text import has_text
from playmill.operators.hashed_neighbors import LshNeighborSearch
from playmill.operators.partitioning import join_skewed_aggregate
from playmill.operators.ranking import score_sort_key, top_k_per_group
from playmill.operators.sparse_search import sparse_neighbors
from playmill.scratch import checkpoint

MODEL_WEIGHT = 0.7


def count_artist_terms(entities: DataFrame) -> DataFrame:
    """Count the occurrences of each lower-cased genre per artist, as ``artist_mbid, term, count``."""
    artist_genres = entities.filter(col("entity") == "artist").select(
        "mbid", explode("genres").alias("genre")
    )
    valid_genres = artist_genres.filter(has_text("genre"))
    return valid_genres.groupBy(
        col("mbid").alias("artist_mbid"), lower("genre").alias("term")
    ).count()


def build_artist_vectors(entities: DataFrame) -> DataFrame:
    """Compute the smoothed TF-IDF ``weight`` and L2-normalised ``unit_weight`` of each artist's terms."""
    terms = checkpoint(count_artist_terms(entities))
    n_artists = terms.agg(count_distinct("artist_mbid")).scalar()
    doc_frequencies = terms.groupBy("term").agg(count("*").alias("n_holders"))
    tf_idf = col("count") * (1 + log((1 + n_artists) / (1 + col("n_holders"))))
    weighted = join_skewed_aggregate(terms, doc_frequencies, "term").select(
        "artist_mbid", "term", tf_idf.alias("weight")
    )
    l2_norm = sqrt(
        F.sum(col("weight") * col("weight")).over(Window.partitionBy("artist_mbid"))
    )
    return checkpoint(weighted.withColumn("unit_weight", col("weight") / l2_norm))


def build_track_vectors(track_artists: DataFrame, entities: DataFrame) -> DataFrame:
    """Join each track to its artist's genre vector on ``artist_mbid``, returning ``track_id, term, unit_weight``."""
    return track_artists.join(build_artist_vectors(entities), "artist_mbid").select(
        "track_id", "term", "unit_weight"
    )


def find_similar_artists(entities: DataFrame, n: int = 10) -> DataFrame:
    """Return each artist's ``n`` nearest neighbours by cosine similarity of their genre vectors."""
    vectors = build_artist_vectors(entities).selectExpr(
        "artist_mbid id", "term feature", "weight"
    )
    return sparse_neighbors(vectors, n).selectExpr(
        "id artist_mbid", "rank", "neighbor_id similar_mbid", "score"
    )


def find_approximate_similar_artists(entities: DataFrame, n: int = 10) -> DataFrame:
    """Approximate :func:`find_similar_artists` with locality-sensitive hashing (LSH).

    Returns as many neighbours with slightly lower quality, at a cost linear in the number of artists.
    """
    vectors = build_artist_vectors(entities).selectExpr(
        "artist_mbid id", "term feature", "unit_weight weight"
    )
    return (
        LshNeighborSearch(n)
        .neighbors(vectors)
        .toDF("artist_mbid", "rank", "similar_mbid", "score")
    )


def recommend_artists(
    artist_plays: DataFrame, similar_artists: DataFrame, n: int = 10
) -> DataFrame:
    """Recommend unplayed artists similar to those in ``artist_plays`` (``user_name, artist_mbid, plays``).

    ``because_mbid`` explains the recommendation: it is the played artist that contributes most to the score.
    """
    contributions = artist_plays.join(similar_artists, "artist_mbid").withColumn(
        "score", log1p("plays") * col("score")
    )
    top_contributor = F.min(struct(-score_sort_key(), "artist_mbid"))["artist_mbid"]
    candidates = (
        contributions.groupBy("user_name", "similar_mbid")
        .agg(top_contributor.alias("because_mbid"), F.sum("score").alias("score"))
        .withColumnRenamed("similar_mbid", "artist_mbid")
        .join(artist_plays, ["user_name", "artist_mbid"], "left_anti")
    )
    top_artists = top_k_per_group(
        candidates, n, ["user_name"], [score_sort_key().desc(), "artist_mbid"]
    )
    return top_artists.select(
        "user_name", "rank", "artist_mbid", "because_mbid", "score"
    )


def rerank_by_genre(
    candidates: DataFrame,
    interactions: DataFrame,
    track_vectors: DataFrame,
    n: int = 10,
    weight: float = MODEL_WEIGHT,
) -> DataFrame:
    """Re-rank a model's ``candidates`` by blending their ``score`` with their similarity to the user's genre profile.

    ``track_vectors`` has ``track_id, term, unit_weight``. A profile is the sum of the vectors of the user's tracks
    in ``interactions``.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie between 0 and 1")
    user_terms = (
        interactions.join(track_vectors, "track_id")
        .groupBy("user_id", "term")
        .agg(F.sum("unit_weight").alias("taste"))
    )
    profiles = user_terms.groupBy("user_id").agg(
        map_from_entries(
            collect_list(when(isnotnull("term"), struct("term", "taste")))
        ).alias("tastes"),
        sqrt(F.sum(col("taste") * col("taste"))).alias("length"),
    )
    # Candidates far outnumber users and tracks, so keep one row each and score and rank it in its user's partition.
    track_terms = track_vectors.groupBy("track_id").agg(
        collect_list(struct("term", "unit_weight")).alias("terms")
    )
    products = transform(
        "terms",
        lambda entry: entry["unit_weight"] * try_element_at("tastes", entry["term"]),
    )
    dot_product = aggregate(
        products, lit(0.0), lambda acc, product: acc + zeroifnull(product)
    )
    scored = (
        join_skewed_aggregate(
            candidates.selectExpr("user_id", "track_id", "score model_score"),
            track_terms,
            "track_id",
            "left",
        )
        .join(profiles, "user_id", "left")
        .withColumns(
            {
                "content_score": zeroifnull(try_divide(dot_product, "length")),
                "weight": lit(weight),
            }
        )
        .withColumn(
            "score", weight * col("model_score") + (1 - weight) * col("content_score")
        )
    )
    top_tracks = top_k_per_group(scored, n, ["user_id"], [desc("score"), "track_id"])
    return top_tracks.select(
        "user_id", "rank", "track_id", "model_score", "content_score", "weight", "score"
    )
