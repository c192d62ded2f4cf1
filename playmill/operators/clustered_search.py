"""Approximate vector search with an inverted file (IVF) index: each query probes only its most promising cells."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, percentile

from playmill.operators.dense_search import DenseSearch
from playmill.operators.ranking import sample_rows
from playmill.operators.vector_index import VectorIndex
from playmill.scratch import checkpoint
from playmill.session import run_concurrently


@dataclass(frozen=True)
class ClusteredSearch(DenseSearch):
    """Approximates :class:`DenseSearch` with high recall and exact scores, at a fraction of the compute cost.

    Items are grouped into at least ``min_clusters`` clusters with a target size of ``cluster_items``. A query is
    shuffled once to each block of cells that it probes. The probe count is calibrated by running an exact search for
    ``trial_queries`` sampled queries and taking the smallest count that would reach ``target_recall`` on them.
    A query with fewer than ``k`` results, for example because of excluded pairs, then probes the remaining cells.
    ``max_clusters`` caps the number of centroids sent to every task; beyond it, clusters grow larger.
    """

    target_recall: float = 0.93
    cluster_items: int = 1000
    min_clusters: int = 16
    max_clusters: int = 16_384
    trial_queries: int = 256
    seed: int = 42

    def run(
        self, queries: DataFrame, items: DataFrame, barred: DataFrame | None = None
    ) -> DataFrame:
        n_items = items.count()
        if not n_items:
            return self._scan(queries, items, barred)

        sample_queries = checkpoint(
            sample_rows(queries, self.trial_queries, "query_id", self.seed)
        )
        sample_excluded = (
            None
            if barred is None
            else barred.join(sample_queries, "query_id", "left_semi")
        )
        n_clusters = min(
            max(n_items // self.cluster_items, self.min_clusters), self.max_clusters
        )
        index, ground_truth = run_concurrently(
            items.sparkSession,
            lambda: VectorIndex.build(items, n_clusters, self.cosine, self.seed),
            lambda: checkpoint(self._scan(sample_queries, items, sample_excluded)),
        )
        required_probes = (
            ground_truth.join(index.items.select("item_id", "shard"), "item_id")
            .join(index.routes(sample_queries), "query_id")
            .agg(percentile(array_position("route", col("shard")), self.target_recall))
        )
        n_probes = math.ceil(required_probes.first()[0] or 1)

        def route_to_remaining_cells(with_thresholds: DataFrame) -> DataFrame:
            return index.routes(
                with_thresholds.filter(col("floor").isNull()), first=n_probes
            )

        return self._in_two_passes(
            index.routes(queries, stop=n_probes),
            index.items,
            barred,
            route_to_remaining_cells,
        )
