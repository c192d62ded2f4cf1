"""Re-Pair grammar construction over word ids, and grammar-based detection of periodic runs.

Re-Pair (Larsson and Moffat, 2000) repeatedly replaces the most frequent pair of adjacent symbols with a new rule. In
this vectorized variant, each iteration replaces every repeated pair that is more frequent than the two overlapping
pairs, so an iteration takes only a few array operations across many texts. Once no pair repeats, the remaining symbols
are combined into a balanced tree of rules.

Every run crosses the boundary between the two halves of the lowest rule that fully contains it. Each rule is therefore
searched only once, however often it occurs, and the results are shifted to all of its occurrences. Lower rules yield
fragments of the same run, which are merged into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from playmill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
    iter_segment_batches,
)

_BATCH_SIZE = 1 << 20


class Grammar(NamedTuple):
    """The ``start``, ``boundary`` and ``end`` of each rule's first use, plus the rule id and start of every use."""

    start: np.ndarray
    boundary: np.ndarray
    end: np.ndarray
    use_rule: np.ndarray
    use_start: np.ndarray


def build_re_pair_grammar(words: np.ndarray, offsets: np.ndarray) -> Grammar:
    """Build one grammar for all sequences ``words[offsets[i]:offsets[i + 1]]``. Ids must be small and non-negative."""
    symbols, sequence_ids, starts = (
        words.astype(np.int64),
        offsets_to_segment_ids(offsets),
        np.arange(len(words) + 1),
    )
    first_rule_symbol = int(words.max(initial=0)) + 1
    n_rules = 0
    has_repeats = True
    rule_batches = [[np.empty(0, np.int64)] * len(Grammar._fields)]
    while len(positions := np.flatnonzero(sequence_ids[1:] == sequence_ids[:-1])):
        pairs = (
            symbols[positions] * (first_rule_symbol + n_rules) + symbols[positions + 1]
        )
        selected = (
            _mark_locally_most_frequent(positions, pairs)
            if has_repeats
            else _mark_alternating(positions, sequence_ids[positions])
        )
        if not selected.any():
            has_repeats = False
            continue
        positions = positions[selected]
        _, first_use, rule_ids = np.unique(
            pairs[selected], return_index=True, return_inverse=True
        )
        rule_batches.append(
            [
                *(starts[positions[first_use] + shift] for shift in range(3)),
                n_rules + rule_ids,
                starts[positions],
            ]
        )
        symbols[positions] = first_rule_symbol + n_rules + rule_ids
        n_rules += len(first_use)
        symbols, sequence_ids, starts = (
            np.delete(column, positions + 1)
            for column in (symbols, sequence_ids, starts)
        )
    return Grammar(*map(np.concatenate, zip(*rule_batches)))


def _mark_alternating(positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Mark every other element, starting with the first, in each group of consecutive positions with the same key."""
    indices = np.arange(len(positions))
    group_offsets = run_offsets(keys, positions - indices)
    return (indices - np.repeat(group_offsets[:-1], np.diff(group_offsets))) % 2 == 0


def _mark_locally_most_frequent(positions: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Mark the repeated pairs that are more frequent than both neighbours, breaking ties by hash."""
    non_overlapping = _mark_alternating(positions, pairs)
    unique_pairs, pair_ids, counts = np.unique(
        pairs[non_overlapping], return_inverse=True, return_counts=True
    )
    tiebreakers = (mix64(unique_pairs.view(np.uint64)) >> 33).view(np.int64)
    priority = np.zeros(positions[-1] + 3, np.int64)
    priority[positions[non_overlapping] + 1] = np.where(
        counts > 1, counts << 31 | tiebreakers, 0
    )[pair_ids]
    return (priority[positions + 1] > priority[positions]) & (
        priority[positions + 1] >= priority[positions + 2]
    )


class _DirectionalSequence:
    """A forward or reversed word sequence, with a rolling hash to prefilter candidate squares (tandem repeats)."""

    def __init__(self, words: np.ndarray) -> None:
        self._words = words
        self._powers = np.cumprod(np.full(len(words), GOLDEN_GAMMA, np.uint64))
        self._sums = np.cumulative_sum(
            mix64(words.astype(np.uint64) + 1) * self._powers, include_initial=True
        )

    def may_repeat(self, starts: np.ndarray, periods: np.ndarray) -> np.ndarray:
        """Check by hash whether the ``period`` words at each start equal the next ``period``. May give false positives."""
        start_sum, middle_sum, end_sum = (
            self._sums[starts + n * periods] for n in range(3)
        )
        return (middle_sum - start_sum) * self._powers[
            periods - 1
        ] == end_sum - middle_sum

    def agreement(
        self, starts: np.ndarray, periods: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length of the words at each ``start`` and ``start + period``, capped at its limit."""
        match_lengths = np.zeros_like(starts)
        active = np.flatnonzero(limits > 0)
        window_size = 4
        while len(active):
            chunk_sizes = np.minimum(
                limits[active] - match_lengths[active], window_size
            )
            positions = concat_ranges(
                starts[active] + match_lengths[active], chunk_sizes
            )
            offsets = lengths_to_offsets(chunk_sizes)
            mismatches = np.flatnonzero(
                self._words[positions]
                != self._words[positions + np.repeat(periods[active], chunk_sizes)]
            )
            next_mismatch = np.append(mismatches, offsets[-1])[
                np.searchsorted(mismatches, offsets[:-1])
            ]
            match_lengths[active] += (
                np.minimum(next_mismatch, offsets[1:]) - offsets[:-1]
            )
            active = active[
                (next_mismatch >= offsets[1:])
                & (match_lengths[active] < limits[active])
            ]
            window_size = min(4 * window_size, _BATCH_SIZE // (len(active) + 1) + 1)
        return match_lengths


def _iter_crossing_runs(
    sequence: _DirectionalSequence,
    reversed_sequence: _DirectionalSequence,
    n_words: int,
    rule_spans: tuple[np.ndarray, ...],
    min_repeats: int,
) -> Iterator[np.ndarray]:
    """Yield rows of rule id, start, end and period for runs that extend at least two periods past a rule's boundary."""
    start, boundary, end = rule_spans
    n_periods = np.minimum((end - start) // min_repeats, (end - boundary) // 2)
    for batch_start, batch_end in iter_segment_batches(
        lengths_to_offsets(n_periods), _BATCH_SIZE
    ):
        rule_ids = np.repeat(
            np.arange(batch_start, batch_end), n_periods[batch_start:batch_end]
        )
        periods = concat_ranges(
            np.ones(batch_end - batch_start, np.int64), n_periods[batch_start:batch_end]
        )
        is_candidate = sequence.may_repeat(boundary[rule_ids], periods)
        rule_ids = rule_ids[is_candidate]
        periods = periods[is_candidate]
        while len(rule_ids):
            group_offsets = run_offsets(rule_ids)
            active_rules = rule_ids[group_offsets[:-1]]
            min_periods = periods[group_offsets[:-1]]
            anchors = boundary[active_rules]
            right_extension = sequence.agreement(
                anchors, min_periods, end[active_rules] - anchors - min_periods
            )
            left_extension = reversed_sequence.agreement(
                n_words - anchors - min_periods,
                min_periods,
                anchors - start[active_rules],
            )
            is_square = right_extension >= min_periods
            yield np.stack(
                [
                    active_rules,
                    anchors - left_extension,
                    anchors + min_periods + right_extension,
                    min_periods,
                ]
            )[:, is_square]

            # By the Fine-Wilf periodicity lemma, longer periods within this extension only repeat the shortest one.
            remaining = periods > np.repeat(
                np.maximum(right_extension, min_periods), np.diff(group_offsets)
            )
            rule_ids = rule_ids[remaining]
            periods = periods[remaining]


def _merge_overlapping_runs(
    start: np.ndarray, end: np.ndarray, period: np.ndarray
) -> np.ndarray:
    """Merge intervals that have the same period and overlap by at least that period."""
    order = np.lexsort((start, period))
    start = start[order]
    end = end[order]
    period = period[order]
    max_end = np.maximum.accumulate(period << 32 | end) & 0xFFFFFFFF
    is_group_start = np.ones(len(start) + 1, bool)
    is_group_start[1:-1] = (period[1:] != period[:-1]) | (
        start[1:] + period[1:] > max_end[:-1]
    )
    group_offsets = np.flatnonzero(is_group_start)
    runs = np.stack(
        [
            start[group_offsets[:-1]],
            max_end[group_offsets[1:] - 1],
            period[group_offsets[:-1]],
        ]
    )
    return runs[:, np.lexsort((runs[2], runs[0]))]


def find_maximal_runs(
    words: np.ndarray, offsets: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return rows of start, end and smallest period for all runs in the sequences, sorted by start and then period.

    A run has at least ``min_length`` words and ``min_repeats`` periods. The search relies on ``min_repeats >= 4``,
    which guarantees two full periods on one side of any boundary the run crosses.
    """
    grammar = build_re_pair_grammar(words, offsets)
    n_words = len(words)
    forward = _DirectionalSequence(words)
    backward = _DirectionalSequence(words[::-1].copy())
    reversed_spans = tuple(n_words - positions for positions in grammar[2::-1])
    candidates = [
        np.empty((4, 0), np.int64),
        *_iter_crossing_runs(forward, backward, n_words, grammar[:3], min_repeats),
    ]
    for rule_ids, start, end, period in _iter_crossing_runs(
        backward, forward, n_words, reversed_spans, min_repeats
    ):
        candidates.append(np.stack([rule_ids, n_words - end, n_words - start, period]))
    rule_ids, start, end, period = candidates = np.concatenate(candidates, axis=1)
    crosses_boundary = (start < grammar.boundary[rule_ids]) & (
        grammar.boundary[rule_ids] < end
    )
    rule_ids, start, end, period = candidates[
        :,
        crosses_boundary
        & (end - start >= np.maximum(min_repeats * period, min_length)),
    ]

    n_uses = np.bincount(grammar.use_rule)
    use_starts = grammar.use_start[np.argsort(grammar.use_rule)]
    run_ids = np.repeat(np.arange(len(rule_ids)), n_uses[rule_ids])
    shift = (
        use_starts[
            concat_ranges(lengths_to_offsets(n_uses)[rule_ids], n_uses[rule_ids])
        ]
        - grammar.start[rule_ids[run_ids]]
    )
    return _merge_overlapping_runs(
        start[run_ids] + shift, end[run_ids] + shift, period[run_ids]
    )
