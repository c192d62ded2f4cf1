"""Explanations for factor model recommendations (Hu, Koren and Volinsky, 2008, section 5).

With the track vectors ``Y`` fixed, a user's optimal vector is ``W`` times the sum of ``confidence * y`` over their
cells, where ``W`` is the inverse of the regularized ``Y'CY``. The score of a track ``t`` thus decomposes into one
contribution ``confidence * y' W t`` per played track.

Large listening histories are split into chunks whose partial ``Y'CY`` terms are summed first, so no task holds a full
history. Each chunk receives all its inputs in one shuffle, after which the vectors are not persisted or reshuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from playmill.functions.vectors import to_matrix
from playmill.models.factors import FactorModel
from playmill.operators.partitioning import (
    hash_to_block,
    repartition_for_fan_out,
    join_skewed_aggregate,
)
from playmill.operators.ranking import SCORE_DECIMALS, score_sort_key
from playmill.operators.vector_sums import gram_matrix, sum_vectors
from playmill.plans.matrix import confidence
from playmill.scratch import checkpoint

CELLS_PER_CHUNK = 4096

_CHUNK_KEY = ["user_id", "piece", "n_cells"]
_CONTRIBUTION_TYPE = pa.struct(
    {
        "rank": pa.int32(),
        "cell": pa.int32(),
        "contribution": pa.float64(),
        "total": pa.float64(),
    }
)


def _get_vectors_and_weights(cells: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    return (
        to_matrix(cells.values.field("factors")),
        cells.values.field("confidence").to_numpy()[:, None],
    )


def _compute_gram_correction(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``Y'(C - I)Y`` for the given cells: their contribution to ``Y'CY`` above the baseline weight of one."""
    return vectors.T @ ((weights - 1) * vectors)


def _chunk_user_cells(
    cells: DataFrame,
    recommendations: DataFrame,
    model: FactorModel,
    cells_per_chunk: int,
) -> DataFrame:
    """Split each user's ``cells`` into chunks and replicate their recommendations (``picks``) to every chunk.

    Both include track vectors. If a user has several chunks, each holds the user's full Gram correction in ``extra``.
    """

    @arrow_udf("array<double>")
    def gram_correction_udf(cell_chunks: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_gram_correction(*_get_vectors_and_weights(chunk)).ravel()
                for chunk in cell_chunks
            ],
            pa.list_(pa.float64()),
        )

    cell_counts = checkpoint(cells.groupBy("user_id").agg(count("*").alias("n_cells")))
    n_chunks = ceil(col("n_cells") / cells_per_chunk).cast("int")

    def replicate_to_chunks(df: DataFrame) -> DataFrame:
        return df.join(cell_counts, "user_id").withColumn(
            "piece", explode(sequence(lit(0), n_chunks - 1))
        )

    def aggregate_by_chunk(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        return (
            repartition_for_fan_out(df, *_CHUNK_KEY)
            .groupBy(*_CHUNK_KEY)
            .agg(sort_array(collect_list("cell")).alias("cells"), *extra_aggs)
        )

    cell = struct("track_id", "play_count", confidence().alias("confidence"), "factors")
    chunked_cells = cells.join(cell_counts, "user_id").withColumn(
        "piece", hash_to_block("track_id", n_chunks)
    )
    cell_vectors = chunked_cells.join(model.tracks, "track_id").select(
        *_CHUNK_KEY, cell.alias("cell")
    )
    replicated_recs = replicate_to_chunks(
        recommendations.select("user_id", "rank", "track_id")
    )
    rec_vectors = replicated_recs.join(model.tracks, "track_id").select(
        *_CHUNK_KEY, struct("rank", "factors").alias("pick")
    )
    partial_corrections = aggregate_by_chunk(
        cell_vectors.filter(col("n_cells") > cells_per_chunk)
    ).withColumn("extra", gram_correction_udf("cells"))
    corrections = replicate_to_chunks(
        sum_vectors(partial_corrections, ["user_id"], "extra")
    )
    combined = cell_vectors.unionByName(
        rec_vectors, allowMissingColumns=True
    ).unionByName(corrections, allowMissingColumns=True)
    chunks = aggregate_by_chunk(
        combined,
        collect_list("pick").alias("picks"),
        flatten(collect_list("extra")).alias("extra"),
    )
    return chunks.filter((size("cells") > 0) & (size("picks") > 0))


def explain(
    recommendations: DataFrame,
    model: FactorModel,
    cells: DataFrame,
    cells_per_chunk: int = CELLS_PER_CHUNK,
) -> DataFrame:
    """Explain each row of a materialized ``user_id, rank, track_id, score`` table using the user's ``cells``.

    ``because_id``, ``because_key`` and ``because_plays`` describe the played track with the largest ``contribution``,
    with ties broken by lowest id. ``total`` is the sum of all ``n_cells`` contributions. It equals the score under the
    user's optimal vector, so it differs from ``score`` to the extent that training has not converged.
    """
    n_factors = model.settings["factors"]
    regularized_gram = gram_matrix(model.tracks, "factors", n_factors) + model.settings[
        "regularization"
    ] * np.eye(n_factors)

    def compute_top_contributions(
        chunk: pa.ListScalar, recs: pa.ListScalar, user_correction: pa.ListScalar
    ) -> list[tuple]:
        vectors, weights = _get_vectors_and_weights(chunk)
        correction = (
            user_correction.values.to_numpy().reshape(n_factors, n_factors)
            if len(user_correction)
            else _compute_gram_correction(vectors, weights)
        )
        contributions = weights * (
            vectors
            @ np.linalg.solve(
                regularized_gram + correction, to_matrix(recs.values.field("factors")).T
            )
        )
        ranks = recs.values.field("rank").to_numpy()
        top_indices = contributions.round(SCORE_DECIMALS).argmax(axis=0)
        return list(
            zip(
                ranks,
                top_indices,
                contributions[top_indices, range(len(top_indices))],
                contributions.sum(axis=0),
            )
        )

    @arrow_udf(
        "array<struct<rank: int, cell: int, contribution: double, total: double>>"
    )
    def top_contributions_udf(
        cell_chunks: pa.Array, recs: pa.Array, corrections: pa.Array
    ) -> pa.Array:
        return pa.array(
            list(map(compute_top_contributions, cell_chunks, recs, corrections)),
            pa.list_(_CONTRIBUTION_TYPE),
        )

    user_cells = join_skewed_aggregate(
        cells, recommendations.select("user_id").distinct(), "user_id", "left_semi"
    )
    top_cell = col("cells")[col("cell")]
    sortable_contribution = struct(
        -score_sort_key("contribution"),
        top_cell["track_id"].alias("because_id"),
        top_cell["play_count"].alias("because_plays"),
        "contribution",
    )
    explanations = (
        _chunk_user_cells(user_cells, recommendations, model, cells_per_chunk)
        .select(
            "user_id",
            "n_cells",
            "cells",
            inline(top_contributions_udf("cells", "picks", "extra")),
        )
        .groupBy("user_id", "rank", "n_cells")
        .agg(F.min(sortable_contribution).alias("best"), F.sum("total").alias("total"))
        .select("*", "best.*")
        .join(
            model.tracks.selectExpr("track_id because_id", "track_key because_key"),
            "because_id",
        )
    )
    explanation_columns = [
        "n_cells",
        "because_id",
        "because_key",
        "because_plays",
        "contribution",
        "total",
    ]
    return recommendations.join(explanations, ["user_id", "rank"]).select(
        "user_id", "rank", "track_id", "score", *explanation_columns
    )
