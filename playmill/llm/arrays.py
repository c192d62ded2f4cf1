"""NumPy and Arrow helpers for the ragged arrays that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

SORT_BITS = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit values one to one, so that every bit of a result depends on every bit of its value."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The number of the piece that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that agree in all keys."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def iter_segment_batches(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut pieces into stretches ``(first, stop)`` of about ``size`` elements, without cutting a piece."""
    return pairwise(run_offsets(offsets[:-1] // size).tolist())


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow column that holds one piece in each row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unique_per_segment(
    offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values of each piece in ascending order: new offsets, the values, and how often each occurred.

    Values must fit in ``SORT_BITS`` bits, so that one sort of packed numbers orders thousands of pieces.
    """
    keys = offsets_to_segment_ids(offsets).view(np.uint64) << SORT_BITS | values
    for start, end in pairwise([*offsets[:: 1 << 64 - SORT_BITS], offsets[-1]]):
        keys[start:end].sort()
    is_new = np.ones(len(keys) + 1, bool)
    is_new[1:-1] = keys[1:] != keys[:-1]
    is_new[offsets] = True
    runs = np.flatnonzero(is_new)
    return (
        np.searchsorted(runs, offsets),
        keys[runs[:-1]] & (1 << SORT_BITS) - 1,
        np.diff(runs),
    )


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Move the cuts between batches that are sorted by ``key``, so that no key's rows are split."""
    waiting: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*waiting, batch])
        last_group = run_offsets(batch[key].to_numpy())[-2]
        if last_group:
            yield batch[:last_group]
        waiting = [batch[last_group:]]
    yield from waiting


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Some flat columns of a batch."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
