"""Pack small cells of items into ranges so that a query is shuffled once per range instead of once per cell."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline, lit, size

from playmill.operators.score_bounds import BoundedTile, ScoredPairs


@dataclass(frozen=True)
class CellRanges:
    """Ranges of consecutive cells, numbered from 0. ``cuts`` holds the starting cell of each range after the first."""

    cuts: list[int]

    @classmethod
    def of(cls, items: DataFrame, block_values: int) -> CellRanges:
        """Pack ``cell, vector`` rows into ranges of at most one block; an oversized cell gets its own range."""
        boundaries, range_size = [], 0
        for cell, cell_size in sorted(
            items.groupBy("cell").agg(F.sum(size("vector"))).collect()
        ):
            if range_size and range_size + cell_size > block_values:
                boundaries.append(cell)
                range_size = 0
            range_size += cell_size
        return cls(boundaries)

    @property
    def n_runs(self) -> int:
        return len(self.cuts) + 1

    def placed(self, df: DataFrame) -> DataFrame:
        """Add a ``shard`` column with the index of the range that contains each row's ``cell``."""
        preceding_boundaries = F.filter(
            lit(self.cuts).cast("array<int>"), lambda boundary: boundary <= col("cell")
        )
        return df.withColumn("shard", size(preceding_boundaries))

    def legs(self, queries: DataFrame) -> DataFrame:
        """Explode each query into one row per probed range (``shard``), limiting ``route`` to that range's cells."""
        boundaries, n_ranges = self.cuts, self.n_runs

        @arrow_udf("array<struct<shard: int, route: array<int>>>")
        def split_by_range(routes: pa.Array) -> pa.Array:
            rows, cells = _flatten_probes(routes)
            keys = rows * n_ranges + np.searchsorted(boundaries, cells, side="right")
            order = np.argsort(keys, kind="stable")
            unique_keys, starts = np.unique(keys[order], return_index=True)
            subroutes = pa.ListArray.from_arrays(
                np.append(starts, len(cells)), cells[order]
            )
            records = pa.StructArray.from_arrays(
                [(unique_keys % n_ranges).astype(np.int32), subroutes],
                ["shard", "route"],
            )
            return pa.ListArray.from_arrays(
                np.searchsorted(unique_keys, np.arange(len(routes) + 1) * n_ranges),
                records,
            )

        return queries.select(
            *queries.drop("route").columns, inline(split_by_range("route"))
        )


def search_probed_cells(
    routes: pa.ChunkedArray,
    item_cells: np.ndarray,
    excluded: np.ndarray,
    thresholds: np.ndarray,
    build_tile: Callable[[np.ndarray, np.ndarray, np.ndarray], BoundedTile],
    batch_size: int,
    k: int,
    decimals: int,
) -> ScoredPairs:
    """Return each query's top ``k`` items across all the cells that it probes within a task.

    ``excluded`` and ``thresholds`` are the excluded pairs and minimum scores for a :class:`BoundedTile` of all queries
    and items. ``build_tile`` creates a tile from query indices, item indices and their excluded pairs. A query's
    running top ``k`` raises its threshold for the remaining cells.
    """
    probe_rows, probe_cells = _flatten_probes(routes)
    excluded_rows, excluded_items = np.divmod(excluded, len(item_cells))
    cells = np.unique(item_cells)
    thresholds = thresholds.copy()
    candidates, n_candidates = [], 0
    grouped = (
        _group_indices_by_cell(ids, cells)
        for ids in (probe_cells, item_cells, item_cells[excluded_items])
    )
    for probes, item_rows, exclusions in zip(*grouped):
        if not len(rows := probe_rows[probes]):
            continue
        for batch in np.split(item_rows, range(batch_size, len(item_rows), batch_size)):
            in_tile = exclusions[
                np.isin(excluded_rows[exclusions], rows)
                & np.isin(excluded_items[exclusions], batch)
            ]
            tile_excluded = np.searchsorted(rows, excluded_rows[in_tile]) * len(
                batch
            ) + np.searchsorted(batch, excluded_items[in_tile])
            pairs = build_tile(rows, batch, tile_excluded).best_in_cell(
                thresholds[rows]
            )
            candidates.append(
                ScoredPairs(rows[pairs.query], batch[pairs.item], pairs.score)
            )
            n_candidates += len(pairs.score)
            if n_candidates > k * len(thresholds):
                top_k = ScoredPairs.joined(candidates).best(k, decimals)
                counts = np.bincount(top_k.query, minlength=len(thresholds))
                is_full = counts == k
                thresholds[is_full] = np.maximum(
                    thresholds[is_full], top_k.score[np.cumsum(counts)[is_full] - 1]
                )
                candidates, n_candidates = [top_k], 0
    return ScoredPairs.joined(candidates).best(k, decimals)


def _flatten_probes(
    routes: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query row index and the cell of each probe."""
    rows = np.repeat(np.arange(len(routes)), pc.list_value_length(routes).to_numpy())
    return rows, pc.list_flatten(routes).to_numpy()


def _group_indices_by_cell(values: np.ndarray, cells: np.ndarray) -> list[np.ndarray]:
    """Return the indices at which each cell occurs in ``values``, in ascending order."""
    order = np.argsort(values, kind="stable")
    starts, stops = (
        np.searchsorted(values[order], cells, side) for side in ("left", "right")
    )
    return [order[start:stop] for start, stop in zip(starts, stops)]
