"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

For weights ``x`` and ``y`` the similarity is the sum, over the shared shingles ``i``, of
``1 / sum_j max(x[j] / x[i], y[j] / y[i])``. With equal weights it reduces to the ordinary Jaccard similarity.
See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard Similarity" (2020).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from playmill.llm.arrays import (
    GOLDEN_GAMMA,
    SORT_BITS,
    unique_per_segment,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mix64,
)
from playmill.llm.words import TokenizedTexts, hash_ngrams


class WeightedShingles:
    """The distinct shingle hashes of each text, sorted ascending, with weights normalized to sum to 1 per text.

    A shingle that occurs ``n`` times has weight ``1 + ln(n)``, so heavily repeated lines do not dominate.
    A text with fewer than ``length`` words has one shingle, and a text without words has none.
    """

    def __init__(self, texts: pa.Array, length: int):
        words = TokenizedTexts(texts)
        n_words = np.diff(words.offsets)
        padded_hashes = np.insert(
            words.hashes(), np.repeat(words.offsets[1:], length - 1), 0
        )
        n_shingles = np.maximum(n_words - length + 1, n_words > 0)
        starts = concat_ranges(
            words.offsets[:-1] + (length - 1) * np.arange(len(texts)), n_shingles
        )
        hashes = mix64(hash_ngrams(padded_hashes, length)[starts]) >> 64 - SORT_BITS

        self.offsets, self.shingles, counts = unique_per_segment(
            lengths_to_offsets(n_shingles), hashes
        )
        self.text_of = offsets_to_segment_ids(self.offsets)
        weights = 1 + np.log(counts)
        self.weights = weights / np.bincount(self.text_of, weights)[self.text_of]

    def signatures(self, size: int) -> np.ndarray:
        """Return a signature of ``size`` shingles per text. Two texts match in a slot with probability equal to their similarity.

        Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned to a random slot.
        A slot stores the shingle with the earliest arrival. Sampling stops for a shingle once its arrival time passes
        the largest per-slot minimum for its text.
        """
        n_texts = len(self.offsets) - 1
        min_times = np.full(n_texts * size, np.inf)
        slot_shingles = np.zeros(n_texts * size, np.uint64)
        text_ids = self.text_of
        shingles = self.shingles
        rates = self.weights
        last_times = np.zeros(len(self.shingles))
        n_draws = 0
        while len(shingles):
            # Short texts have few shingles, each needing hundreds of arrivals, so later iterations batch several draws.
            draw_ids = np.arange(
                n_draws + 1, n_draws + 2 + n_draws // 3, dtype=np.uint64
            )[:, None]
            random_bits = mix64(shingles + draw_ids * GOLDEN_GAMMA)
            slots = (
                text_ids * size + ((random_bits & 0xFFFFFF).view(np.int64) * size >> 24)
            ).ravel()
            arrival_times = (
                last_times
                - np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40).cumsum(
                    axis=0
                )
                / rates
            )

            np.minimum.at(min_times, slots, arrival_times.ravel())
            min_indices = np.flatnonzero(min_times[slots] == arrival_times.ravel())
            slot_shingles[slots[min_indices]] = shingles[min_indices % len(shingles)]

            active = np.flatnonzero(
                arrival_times[-1]
                < min_times.reshape(n_texts, size).max(axis=1)[text_ids]
            )
            text_ids = text_ids[active]
            shingles = shingles[active]
            rates = rates[active]
            last_times = arrival_times[-1][active]
            n_draws += len(draw_ids)
        return slot_shingles.reshape(n_texts, size)

    def upper_bounds(self, text_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return an upper bound on a text's similarity to each other text by treating their shared shingles as one."""
        shingles, weights = self._of(text_id)
        sizes = self.offsets[other_ids + 1] - self.offsets[other_ids]
        other_indices = concat_ranges(self.offsets[other_ids], sizes)
        starts = lengths_to_offsets(sizes)[:-1]
        match_indices = np.searchsorted(shingles[:-1], self.shingles[other_indices])
        is_shared = shingles[match_indices] == self.shingles[other_indices]
        shared_x, shared_y = (
            np.add.reduceat(side_weights * is_shared, starts)
            for side_weights in (weights[match_indices], self.weights[other_indices])
        )
        return (
            shared_x
            * shared_y
            / np.maximum(
                shared_x + shared_y - shared_x * shared_y, np.finfo(float).tiny
            )
        )

    def similarity(self, text_id: int, other_id: int) -> float:
        """Return the exact similarity of two texts. Sorting by weight ratio turns the inner sums into prefix sums."""
        (x_shingles, x), (y_shingles, y) = self._of(text_id), self._of(other_id)
        _, x_indices, y_indices = np.intersect1d(
            x_shingles, y_shingles, assume_unique=True, return_indices=True
        )
        order = np.argsort(x[x_indices] / y[y_indices])
        x, y = x[x_indices[order]], y[y_indices[order]]
        return float(
            np.sum(1 / ((1 - x.cumsum()) / x + (1 - y.sum() + y.cumsum()) / y))
        )

    def _of(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        segment = slice(self.offsets[text_id], self.offsets[text_id + 1])
        return self.shingles[segment], self.weights[segment]


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a 64-bit LSH key for each band of each signature. Hashes are salted by slot, so keys differ across bands."""
    slot_hashes = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (
        slot_hashes.reshape(len(signatures), n_bands, signatures.shape[1] // n_bands)
        .sum(axis=2)
        .view(np.int64)
    )
