"""Pack tokenized documents into fixed-length training sequences using bounded-space online best-fit bin packing.

A packer keeps a fixed number of sequences (bins) open. Each incoming piece goes into the open bin with the tightest
fit. When a new bin is needed and the limit has been reached, the fullest bin is closed (Csirik and Johnson, 2001).
Memory use is therefore bounded regardless of input size.

Pieces are hash-partitioned into groups (the ``wave`` column), each sized to fill about as many bins as can be open.
Each wave is sorted longest first so that short pieces fill the gaps, and each packer handles a few waves. Packing is
deterministic, so a retried task builds the same sequences.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    inline,
    octet_length,
    struct,
    substring,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playmill.llm.arrays import concat_ranges
from playmill.llm.frames import share, iter_text_slices
from playmill.llm.text_encoder import TextEncoder
from playmill.operators.partitioning import hash_to_block, task_per_block

SEQUENCE_LENGTH = 2048
OPEN_BINS = 1024

_BYTES_PER_TOKEN = 3
_WAVES_PER_PACKER = 2
_TOKENS_PER_BATCH = 1 << 20

_PLACEMENT_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "offset": pa.int64(),
    }
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "pieces": pa.list_(_PLACEMENT_TYPE),
        "packed_ids": pa.binary(),
    }
)

Item = TypeVar("Item")


class _OpenBins:
    """Open bins indexed by free space. Bit ``n`` of a bitmask is set if some bin has exactly ``n`` units free."""

    def __init__(self) -> None:
        self.count = 0
        self._bits = 0
        self._by_space = defaultdict(list)

    def put(self, free_space: int, items: list) -> None:
        self._by_space[free_space].append(items)
        self._bits |= 1 << free_space
        self.count += 1

    def take(self, min_space: int) -> tuple[int, list] | None:
        """Pop the fullest bin with at least ``min_space`` free. Return its free space and items, or None."""
        candidate_mask = self._bits >> min_space
        if not candidate_mask:
            return None
        free_space = min_space + (candidate_mask & -candidate_mask).bit_length() - 1
        if len(self._by_space[free_space]) == 1:
            self._bits ^= 1 << free_space
        self.count -= 1
        return free_space, self._by_space[free_space].pop()


def pack_best_fit(
    sized_items: Iterable[tuple[int, Item]], capacity: int, open_bins: int
) -> Iterator[list[Item]]:
    """Pack ``(size, item)`` pairs in input order, and yield each bin's items when the bin is closed."""
    bins = _OpenBins()
    for size, item in sized_items:
        free_space, items = bins.take(size) or (capacity, [])
        items.append(item)
        if free_space == size:
            yield items
            continue
        if bins.count == open_bins:
            yield bins.take(0)[1]
        bins.put(free_space - size, items)
    while bins.count:
        yield bins.take(0)[1]


def _tokenize_into_pieces(
    docs: DataFrame, encoder: TextEncoder, end_id: int, max_length: int, dtype: np.dtype
) -> DataFrame:
    """Split each document's token ids into pieces. ``copy`` numbers a task's duplicate rows to salt the partitioning."""
    broadcast_encoder = share(docs.sparkSession, encoder)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_counts: Counter[int] = Counter()
        for batch in iter_text_slices(batches):
            copy_numbers = np.empty(len(batch), np.int64)
            for i, key in enumerate(batch["key"].to_pylist()):
                copy_numbers[i] = key_counts[key] = key_counts[key] + 1

            offsets, ids = broadcast_encoder.value.encode(batch["text"])
            ids, doc_lengths = (
                np.insert(ids, offsets[1:], end_id).astype(dtype),
                np.diff(offsets) + 1,
            )
            n_pieces = -(-doc_lengths // max_length)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(doc_lengths), n_pieces)
            piece_lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * max_length, max_length
            )
            piece_bytes = [
                piece_ids.tobytes()
                for piece_ids in np.split(ids, piece_lengths.cumsum()[:-1])
            ]
            columns = [
                batch["doc_id"].take(doc_idx),
                copy_numbers[doc_idx],
                piece_idx,
                piece_lengths,
                piece_bytes,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "copy", "piece", "length", "ids"]
            )

    keyed_df = docs.select(
        col("doc_id").cast("long"), xxhash64("doc_id", "text").alias("key"), "text"
    )
    return keyed_df.mapInArrow(
        tokenize_partition,
        "doc_id long, copy long, piece long, length long, ids binary",
    )


def _build_sequence_row(
    sequence_id: int, pieces: list[dict], capacity: int, dtype: np.dtype
) -> dict:
    offset = 0
    for piece in pieces:
        piece.update(start=piece["piece"] * capacity, offset=offset)
        offset += piece["length"]
    ids = np.frombuffer(b"".join(piece["ids"] for piece in pieces), dtype)
    return {
        "sequence_id": sequence_id,
        "pieces": pieces,
        "packed_ids": ids.astype("<u4").tobytes(),
    }


def pack_sequences(
    docs: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and bin-pack the ids into sequences of at most ``length`` tokens.

    Return one row per sequence with ``sequence_id``, ``packed_ids`` (little-endian uint32, unpadded) and its ordered
    ``pieces``. Each piece has ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, its ``length``
    and its ``offset`` in the sequence. Only documents longer than ``length`` are split, into full-length pieces plus
    a remainder; nothing is truncated.

    A null or empty text produces only ``end_id``. Every row is packed, including duplicates and rows with a null or
    non-unique ``doc_id``. Pieces of equal length are processed in ``doc_id`` order. Other columns are ignored, and
    empty input produces no sequences. ``docs`` is scanned twice, the first time to estimate its token count.
    """
    if length < 1 or open_bins < 1:
        raise ValueError("length and open_bins must be at least 1")
    dtype = np.dtype("<u2" if max(encoder.n_ids - 1, end_id) < 1 << 16 else "<u4")
    estimated_tokens = (
        docs.agg(
            F.sum(zeroifnull(octet_length("text")) / _BYTES_PER_TOKEN + 1)
        ).first()[0]
        or 1
    )
    n_waves = math.ceil(estimated_tokens / (open_bins * length))

    def iter_sequences(pieces: Iterator[dict]) -> Iterator[dict]:
        for packer_id, packer_pieces in groupby(pieces, itemgetter("packer")):
            bins = pack_best_fit(
                ((piece["length"], piece) for piece in packer_pieces), length, open_bins
            )
            yield from (
                _build_sequence_row(packer_id << 32 | bin_idx, items, length, dtype)
                for bin_idx, items in enumerate(bins)
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = iter_sequences(
            chain.from_iterable(batch.to_pylist() for batch in batches)
        )
        while rows := list(islice(sequences, math.ceil(_TOKENS_PER_BATCH / length))):
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    pieces_df = (
        _tokenize_into_pieces(docs, encoder, end_id, length, dtype)
        .withColumn(
            "wave", hash_to_block(struct("doc_id", "copy", "piece", "ids"), n_waves)
        )
        .withColumn("packer", floor(col("wave") / _WAVES_PER_PACKER).cast("int"))
    )
    sorted_df = task_per_block(
        pieces_df, "packer", math.ceil(n_waves / _WAVES_PER_PACKER)
    ).sortWithinPartitions("packer", "wave", desc("length"), "doc_id", "piece", "ids")
    return sorted_df.drop("wave", "copy").mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its position and its slice of ``packed_ids``."""

    def with_ids(piece: Column) -> Column:
        return piece.withField(
            "packed_ids",
            substring("packed_ids", 4 * piece["offset"] + 1, 4 * piece["length"]),
        )

    return sequences.select("sequence_id", inline(transform("pieces", with_ids)))
