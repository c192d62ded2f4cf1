"""An index that partitions item vectors into cells by direction and norm, so queries can rank the cells to probe."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, least, lit, log2, try_divide

from playmill.functions.vectors import from_matrix, to_matrix, unit_rows
from playmill.operators.partitioning import repartition_for_fan_out
from playmill.scratch import checkpoint

# Each cluster is split into at most this many cells, with a boundary at each halving of the norm.
_NORM_BANDS = 6
_SCORES_PER_BATCH = 4_000_000


@dataclass(frozen=True)
class _CellSummary:
    """The cluster centroids, and each cell's shard id and maximum norm."""

    centres: np.ndarray
    shard: np.ndarray
    longest: np.ndarray

    def visits(self, queries: np.ndarray, first: int, stop: int | None) -> pa.Array:
        cosines = (unit_rows(queries) @ self.centres.T)[:, self.shard // _NORM_BANDS]
        probe_order = np.argsort(
            -(cosines * self.longest).round(9), axis=1, kind="stable"
        )[:, first:stop]
        return from_matrix(self.shard[probe_order])


@dataclass(frozen=True)
class VectorIndex:
    """The indexed ``items``, each with its cell's ``shard`` id, and a cell summary that is serialised to tasks."""

    items: DataFrame
    cells: _CellSummary

    @classmethod
    def build(
        cls, items: DataFrame, n_clusters: int, cosine: bool, seed: int
    ) -> VectorIndex:
        """Cluster all rows of a non-empty ``item_id, vector`` table. If ``cosine`` is set, norms are ignored."""
        normalizer = Normalizer(inputCol="vector", outputCol="features")
        # MLlib's block solver fails when there are fewer distinct vectors than clusters.
        kmeans = KMeans(k=max(n_clusters, 2), maxIter=8, seed=seed, solver="row")
        model = kmeans.fit(
            normalizer.transform(
                items.select(array_to_vector("vector").alias("vector"))
            )
        )
        centroids = unit_rows(np.array(model.clusterCenters()))

        @arrow_udf("cluster int, length double")
        def assign_clusters(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            unit_vectors = unit_rows(matrix)
            norms = np.linalg.norm(matrix, axis=1)
            cluster_ids = np.concatenate(
                [
                    (unit_vectors[batch] @ centroids.T).argmax(axis=1)
                    for batch in _make_batch_slices(unit_vectors, centroids)
                ]
            )
            fields = [cluster_ids.astype(np.int32), np.sign(norms) if cosine else norms]
            return pa.StructArray.from_arrays(fields, ["cluster", "length"])

        clustered = checkpoint(
            items.withColumn("place", assign_clusters("vector")).select(
                "item_id", "vector", "place.*"
            )
        )
        log_norm_ratio = log2(
            try_divide(lit(clustered.agg(F.max("length")).first()[0]), "length")
        )
        band = least(floor(log_norm_ratio), lit(_NORM_BANDS - 1))
        sharded = clustered.withColumn(
            "shard", (col("cluster") * _NORM_BANDS + band).cast("int")
        )
        summary = sharded.groupBy("shard").agg(F.max("length"))
        cells = _CellSummary(
            centroids,
            *(column.to_numpy() for column in summary.toArrow().sort_by("shard")),
        )
        return cls(sharded.select("item_id", "vector", "shard"), cells)

    def routes(
        self, queries: DataFrame, first: int = 0, stop: int | None = None
    ) -> DataFrame:
        """Return ``query_id, vector, route``, where ``route`` lists the cells to probe for each query.

        Cells are sorted by descending estimated score and sliced to ``[first:stop]``.
        """
        cells = self.cells

        @arrow_udf("array<int>")
        def rank_cells(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            return pa.concat_arrays(
                [
                    cells.visits(matrix[batch], first, stop)
                    for batch in _make_batch_slices(matrix, cells.shard)
                ]
            )

        return repartition_for_fan_out(queries).select(
            "query_id", "vector", rank_cells("vector").alias("route")
        )


def _make_batch_slices(rows: np.ndarray, columns: np.ndarray) -> list[slice]:
    batch_size = max(_SCORES_PER_BATCH // len(columns), 1)
    return [
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    ]
