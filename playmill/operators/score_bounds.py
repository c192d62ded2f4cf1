"""Per-task exact top-k inner product search between two blocks of vectors, with upper-bound pruning.

Items are rotated onto their singular vectors so that the leading dimensions account for most of each dot product. A
dot product is bounded by the dot product of the leading dimensions plus the product of the tail norms (Li et al.,
2017). This bound costs one narrower matrix multiplication in single precision. Only pairs whose bound reaches the
query's *threshold*, a score that ``k`` items are known to reach, are fully scored. The final ranking uses double
precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import Accumulator

from playmill.functions.vectors import paired_dot_products, top_k_indices

_SCORES_PER_BATCH = 8_000_000
# Fully score this many queries to estimate how many leading dimensions achieve the target candidate fraction.
_SAMPLE_QUERIES = 24
_TARGET_CANDIDATE_FRACTION = 1 / 64
# Pairwise scoring is slow, so queries above this candidate fraction use a dense product against all items.
_DENSE_CANDIDATE_FRACTION = 1 / 8
_WIDTH_STEPS = 8
# Up to this many items per dimension, a dense product is cheaper than rotating the queries and computing bounds.
_MIN_ITEMS_PER_DIMENSION = 8


class ScoredPairs(NamedTuple):
    """Parallel arrays of query row indices, item row indices and scores."""

    query: np.ndarray
    item: np.ndarray
    score: np.ndarray

    @classmethod
    def joined(cls, parts: list[ScoredPairs]) -> ScoredPairs:
        return cls(
            *map(
                np.concatenate,
                zip(
                    (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)), *parts
                ),
            )
        )

    def take(self, indexer: np.ndarray) -> ScoredPairs:
        return ScoredPairs(*(column[indexer] for column in self))

    def turned(self) -> ScoredPairs:
        return ScoredPairs(self.item, self.query, self.score)

    def best(self, k: int, decimals: int) -> ScoredPairs:
        """Return the top ``k`` pairs per query by score rounded to ``decimals``, breaking ties by lowest item index."""
        order = np.lexsort((self.item, -self.score.round(decimals), self.query))
        is_top_k = np.ones(len(order), bool)
        is_top_k[k:] = self.query[order[k:]] != self.query[order[:-k]]
        return self.take(order[is_top_k])


class BoundedTile:
    """Top-k search over two non-empty blocks of vectors.

    ``barred`` holds the excluded pairs as sorted indices into the flattened score matrix.
    """

    def __init__(
        self,
        queries: np.ndarray,
        items: np.ndarray,
        barred: np.ndarray,
        k: int,
        decimals: int,
        scored_pairs: Accumulator | None = None,
    ) -> None:
        self._queries = queries
        self._items = items
        self._barred = barred
        self._k, self._decimals = k, decimals
        self._step = max(_SCORES_PER_BATCH // len(items), 1)
        self._n_scored = scored_pairs or 0

    def best(self, thresholds: np.ndarray) -> ScoredPairs:
        """Return each query's top ``k`` items, dropping any below its threshold (``-inf`` if unknown)."""
        return ScoredPairs.joined(
            [
                self._best_of(pairs, thresholds)
                for pairs in self._candidates(thresholds, None)
            ]
        )

    def best_in_cell(self, thresholds: np.ndarray) -> ScoredPairs:
        """Like :meth:`best`, optimised for item blocks that may be small and mostly score below the thresholds."""
        n_queries, n_dims = self._queries.shape
        if len(self._items) > _MIN_ITEMS_PER_DIMENSION * n_dims:
            return self.best(thresholds)
        error = (
            _compute_tail_norms(self._queries, 0)
            * _compute_tail_norms(self._items, 0).max()
            * 2
            * n_dims
            * np.finfo(np.float64).eps
        )
        cutoffs = thresholds - 10.0**-self._decimals - error
        results = []
        for start in range(0, n_queries, self._step):
            rows = np.arange(start, min(start + self._step, n_queries))
            scores = self._masked(
                self._queries[start : start + self._step] @ self._items.T, rows
            )
            self._n_scored += scores.size
            if (has_candidates := scores.max(axis=1) >= cutoffs[rows]).any():
                scores = scores[has_candidates]
                rows = rows[has_candidates]
                scores[scores < cutoffs[rows, None]] = -np.inf
                results.append(
                    self._best_of(
                        self._leaders(scores, rows, is_mutual=False), thresholds
                    )
                )
        return ScoredPairs.joined(results)

    def mutual_best(
        self, thresholds: np.ndarray, item_thresholds: np.ndarray
    ) -> tuple[ScoredPairs, ScoredPairs]:
        """Like :meth:`best`, but return the top ``k`` per query and per item in a single pass over the pairs."""
        forward, backward = [], []
        for pairs in self._candidates(thresholds, item_thresholds):
            forward.append(self._best_of(pairs, thresholds))
            backward.append(self._best_of(pairs.turned(), item_thresholds))
            if sum(len(part.score) for part in backward) > 2 * self._k * len(
                self._items
            ):
                backward = [
                    self._best_of(ScoredPairs.joined(backward), item_thresholds)
                ]
        return ScoredPairs.joined(forward), self._best_of(
            ScoredPairs.joined(backward), item_thresholds
        )

    def _best_of(self, pairs: ScoredPairs, thresholds: np.ndarray) -> ScoredPairs:
        return pairs.take(
            pairs.score >= thresholds[pairs.query] - 10.0**-self._decimals
        ).best(self._k, self._decimals)

    def _candidates(
        self, thresholds: np.ndarray, item_thresholds: np.ndarray | None
    ) -> Iterator[ScoredPairs]:
        (n_queries, n_dims), is_mutual = (
            self._queries.shape,
            item_thresholds is not None,
        )
        # The rotation costs as much as scoring ``2 * n_dims`` queries, so skip it when there are fewer.
        n_dense = (
            n_queries
            if n_queries < 2 * n_dims or len(self._items) <= self._k
            else min(_SAMPLE_QUERIES, self._step)
        )
        for start in range(0, n_dense, self._step):
            yield (
                sample_pairs := self._in_full(
                    np.arange(start, min(start + self._step, n_dense, n_queries)),
                    is_mutual,
                )
            )
        if n_dense >= n_queries:
            return

        bounds = _ScoreBounds(self._queries, self._items, 10.0**-self._decimals)
        sample_pairs = sample_pairs.best(self._k, self._decimals)
        kth_best = np.full(n_dense, np.inf)
        np.minimum.at(kth_best, sample_pairs.query, sample_pairs.score)
        bounds.narrow(np.maximum(kth_best, thresholds[:n_dense]))
        for start in range(n_dense, n_queries, self._step):
            rows = np.arange(start, min(start + self._step, n_queries))
            yield self._within_bounds(bounds, rows, thresholds[rows], item_thresholds)

    def _within_bounds(
        self,
        bounds: _ScoreBounds,
        rows: np.ndarray,
        thresholds: np.ndarray,
        item_thresholds: np.ndarray | None,
    ) -> ScoredPairs:
        # Pick seeds before adding the tail norm products, since unrelated items with large norms have high bounds.
        estimates = self._masked(
            bounds.leading_products(rows, with_rests=item_thresholds is not None), rows
        )
        cutoffs = bounds.in_own_units(thresholds)
        if item_thresholds is None:
            seeds = _approximate_top_columns(
                estimates, min(2 * self._k, len(self._items))
            )
            bounds.add_rests(estimates, rows)
            seed_scores = bounds.completed(
                estimates,
                rows,
                np.arange(len(rows)).repeat(seeds.shape[1]),
                seeds.ravel(),
            )
            cutoffs = np.maximum(
                cutoffs,
                np.sort(seed_scores.reshape(seeds.shape))[:, -self._k]
                - 2 * bounds.error,
            )
            item_cutoffs = np.full(len(self._items), np.inf)
            is_candidate = estimates >= cutoffs[:, None]
            self._n_scored += seeds.size
        else:
            item_cutoffs = bounds.in_own_units(item_thresholds)
            is_candidate = (estimates >= cutoffs[:, None]) | (estimates >= item_cutoffs)

        row_idx, item_idx = np.divmod(np.flatnonzero(is_candidate), len(self._items))
        is_dense = np.bincount(
            row_idx, minlength=len(rows)
        ) > _DENSE_CANDIDATE_FRACTION * len(self._items)
        row_idx, item_idx = row_idx[~is_dense[row_idx]], item_idx[~is_dense[row_idx]]
        self._n_scored += len(row_idx)
        meets_cutoff = bounds.completed(
            estimates, rows, row_idx, item_idx
        ) >= np.minimum(cutoffs[row_idx], item_cutoffs[item_idx])
        dense_results = (
            [self._in_full(rows[is_dense], item_thresholds is not None)]
            if is_dense.any()
            else []
        )
        return ScoredPairs.joined(
            [
                self._scored(rows[row_idx[meets_cutoff]], item_idx[meets_cutoff]),
                *dense_results,
            ]
        )

    def _in_full(self, rows: np.ndarray, is_mutual: bool) -> ScoredPairs:
        scores = self._masked(self._queries[rows] @ self._items.T, rows)
        self._n_scored += scores.size
        return self._leaders(scores, rows, is_mutual)

    def _leaders(
        self, scores: np.ndarray, rows: np.ndarray, is_mutual: bool
    ) -> ScoredPairs:
        is_top_k = np.zeros(scores.shape, bool)
        for matrix, mask in [(scores, is_top_k), (scores.T, is_top_k.T)][
            : 1 + is_mutual
        ]:
            np.put_along_axis(
                mask,
                top_k_indices(matrix, min(self._k, matrix.shape[1]), self._decimals),
                True,
                axis=1,
            )
        flat_idx = np.flatnonzero(is_top_k)
        row_idx, item_idx = np.divmod(
            flat_idx[scores.ravel()[flat_idx] > -np.inf], len(self._items)
        )
        return self._scored(rows[row_idx], item_idx)

    def _scored(self, query_idx: np.ndarray, item_idx: np.ndarray) -> ScoredPairs:
        """Score each pair separately so that the result does not depend on its position in the tile."""
        return ScoredPairs(
            query_idx,
            item_idx,
            paired_dot_products(self._queries, query_idx, self._items, item_idx),
        )

    def _masked(self, scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
        start, stop = np.searchsorted(
            self._barred, np.array([rows[0], rows[-1] + 1]) * len(self._items)
        )
        query_idx, item_idx = np.divmod(self._barred[start:stop], len(self._items))
        row_idx = np.searchsorted(rows, query_idx)
        scores[
            row_idx[rows[row_idx] == query_idx], item_idx[rows[row_idx] == query_idx]
        ] = -np.inf
        return scores


class _ScoreBounds:
    """Rotated queries and items in single precision, scaled so that no dot product exceeds one."""

    def __init__(
        self, queries: np.ndarray, items: np.ndarray, tie_tolerance: float
    ) -> None:
        rotation = np.linalg.eigh(items.T @ items)[1][:, ::-1].copy()
        scales = [
            np.linalg.norm(matrix, axis=1).max() or 1.0 for matrix in (queries, items)
        ]
        self._sides = [
            (matrix @ (rotation / scale)).astype(np.float32)
            for matrix, scale in zip((queries, items), scales)
        ]
        self._unit = scales[0] * scales[1]
        self.error = float(
            (len(rotation) + 16) * np.finfo(np.float32).eps
            + min(tie_tolerance / self._unit, 2)
        )

    def in_own_units(self, thresholds: np.ndarray) -> np.ndarray:
        """Rescale thresholds and subtract the rounding error. Results are finite, so excluded pairs never pass."""
        return np.clip(thresholds / self._unit - self.error, -2, 2).astype(np.float32)

    def narrow(self, sample_thresholds: np.ndarray) -> None:
        """Select the fewest leading dimensions whose bounds prune most pairs for the sample queries."""
        queries = self._sides[0][: len(sample_thresholds)]
        items = self._sides[1]
        cutoffs = self.in_own_units(sample_thresholds)[:, None]
        n_dims = items.shape[1]
        partial_scores, head_dims = 0, 0
        while head_dims < n_dims:
            next_dims = slice(
                head_dims, head_dims := head_dims + max(n_dims // _WIDTH_STEPS, 1)
            )
            partial_scores = (
                partial_scores + queries[:, next_dims] @ items[:, next_dims].T
            )
            if (
                np.mean(
                    partial_scores
                    + np.outer(
                        _compute_tail_norms(queries, head_dims),
                        _compute_tail_norms(items, head_dims),
                    )
                    >= cutoffs
                )
                <= _TARGET_CANDIDATE_FRACTION
            ):
                break
        # Appending the tail norm turns the head dot product into the upper bound; the tail product cancels that term.
        tail_norms = [_compute_tail_norms(matrix, head_dims) for matrix in self._sides]
        self._heads = [
            np.c_[matrix[:, :head_dims], norms]
            for matrix, norms in zip(self._sides, tail_norms)
        ]
        self._tails = [
            np.c_[matrix[:, head_dims:], sign * norms]
            for matrix, norms, sign in zip(self._sides, tail_norms, (1, -1))
        ]
        self._table = np.empty((0, len(items)), np.float32)

    def leading_products(self, rows: np.ndarray, with_rests: bool) -> np.ndarray:
        """Return dot products of the selected queries with all items over the leading dimensions.

        If ``with_rests`` is set, add the tail norm products to get upper bounds on the scores.
        The next call overwrites the returned buffer.
        """
        if len(self._table) < len(rows):
            self._table = np.empty((len(rows), self._table.shape[1]), np.float32)
        queries = self._heads[0][rows]
        queries[:, -1] *= with_rests
        return np.matmul(queries, self._heads[1].T, out=self._table[: len(rows)])

    def add_rests(self, partial_scores: np.ndarray, rows: np.ndarray) -> None:
        """Convert partial scores to upper bounds in place, row by row to avoid allocating a second matrix."""
        item_tail_norms = self._heads[1][:, -1].copy()
        for row_scores, query_tail_norm in zip(
            partial_scores, self._heads[0][rows, -1]
        ):
            row_scores += query_tail_norm * item_tail_norms

    def completed(
        self,
        upper_bounds: np.ndarray,
        rows: np.ndarray,
        row_idx: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        """Return the full dot products for the selected entries of ``upper_bounds``."""
        return upper_bounds[row_idx, item_idx] + paired_dot_products(
            self._tails[0], rows[row_idx], self._tails[1], item_idx
        )


def _approximate_top_columns(scores: np.ndarray, n: int) -> np.ndarray:
    """Approximate each row's top ``n`` columns without sorting, using the argmax of each top interleaved group."""
    n_groups = math.isqrt(n * scores.shape[1])
    grouped_scores = scores[:, : scores.shape[1] // n_groups * n_groups].reshape(
        len(scores), -1, n_groups
    )
    top_groups = np.argpartition(grouped_scores.max(axis=1), -n)[:, -n:]
    return (
        grouped_scores[np.arange(len(scores))[:, None], :, top_groups].argmax(axis=2)
        * n_groups
        + top_groups
    )


def _compute_tail_norms(vectors: np.ndarray, head_dims: int) -> np.ndarray:
    return np.sqrt(
        np.einsum("id,id->i", vectors[:, head_dims:], vectors[:, head_dims:])
    )
