"""Passage-level deduplication using content-defined chunking.

Chunk boundaries are placed at the local minima of a gear rolling hash. Each boundary depends only on the few bytes
around it, so a passage yields the same chunks at any position, and an insertion affects only the adjacent chunks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    struct,
)

from playmill.llm.arrays import lists, run_offsets, mix64
from playmill.llm.frames import (
    bind_once,
    document_key,
    join_lookup,
    map_texts,
    materialize,
    materialize_with_cleanup,
)
from playmill.llm.spans import merge_adjacent_extents, pack_extents, remove_spans
from playmill.llm.words import joined
from playmill.operators.partitioning import join_skewed_aggregate

MIN_SPAN_BYTES = 128

# The gear hash is 16 bits wide, so it depends on the last 16 bytes. A boundary is the minimum within that many bytes
# on either side, which makes the average chunk about twice the window size.
_HASH_WINDOW_BYTES = 16
_DOUBLING_SHIFTS = (1, 2, 4, 8)
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

# Padding between the texts of a batch, so that one text cannot affect the chunk boundaries of another.
_TEXT_SEPARATOR = b"\n" * (2 * _HASH_WINDOW_BYTES)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``hash = (hash << 1) + gear[byte]`` after each byte."""
    hashes = _GEAR_TABLE.take(data)
    for shift in _DOUBLING_SHIFTS:
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def _find_chunk_boundaries(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Return the chunk boundary offsets, preferring nearby word starts and never splitting a UTF-8 character."""
    padded = np.frombuffer(_TEXT_SEPARATOR + data + _TEXT_SEPARATOR, np.uint8)
    prev_bytes, curr_bytes = padded[:-1], padded[1:]
    scores = gear_hashes(prev_bytes) >> 2
    scores |= ((prev_bytes > 0x20) | (curr_bytes <= 0x20)) * np.uint16(1 << 14)
    scores |= ((curr_bytes & 0xC0) == 0x80) * np.uint16(1 << 15)

    window_min = scores
    for shift in _DOUBLING_SHIFTS:
        window_min = np.minimum(window_min[:-shift], window_min[shift:])
    start, size = len(_TEXT_SEPARATOR) - 1, len(data)
    center = scores[start:][:size]
    left_min = window_min[start - _HASH_WINDOW_BYTES :][:size]
    right_min = window_min[start + 1 :][:size]
    minima = np.flatnonzero(center <= np.minimum(left_min, right_min))
    is_tied = center[minima] == left_min[minima]
    boundaries = np.union1d(minima[~is_tied], text_bounds)
    ties = minima[is_tied]

    # Text that repeats a short byte pattern has a tied minimum in every period. Split it at the average chunk size.
    prev_boundary = boundaries[np.searchsorted(boundaries, ties, "right") - 1]
    intervals = (ties - prev_boundary) // (2 * _HASH_WINDOW_BYTES)
    run_starts = run_offsets(prev_boundary, intervals)[:-1]
    return np.sort(np.append(boundaries, ties[run_starts[intervals[run_starts] > 0]]))


def chunk_texts(texts: pa.Array) -> pa.Array:
    """Split each text into chunks, each with its ``extent`` and a 128-bit hash stored as ``digest`` and ``check``."""
    data, offsets = joined(texts, _TEXT_SEPARATOR)
    text_ends = offsets[1:] - len(_TEXT_SEPARATOR)
    boundaries = _find_chunk_boundaries(data, np.concatenate([offsets[:-1], text_ends]))
    text_idx = np.searchsorted(offsets, boundaries, "right") - 1
    start_idx = np.flatnonzero(boundaries < text_ends[text_idx])
    starts = boundaries[start_idx]
    ends = boundaries[start_idx + 1]
    text_starts = offsets[text_idx[start_idx]]

    digests = [
        xxhash.xxh3_128_digest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    halves = np.frombuffer(b"".join(digests), "<i8")
    chunks = pa.StructArray.from_arrays(
        [
            pack_extents(starts - text_starts, ends - text_starts),
            halves[::2],
            halves[1::2],
        ],
        ["extent", "digest", "check"],
    )
    return lists(np.searchsorted(starts, offsets), chunks)


def _find_duplicate_chunks(docs: DataFrame) -> DataFrame:
    """Return the ``doc`` and ``extent`` of every chunk that duplicates an earlier one."""
    chunks = map_texts(
        docs.select(document_key().alias("doc"), "text"),
        "chunks array<struct<extent: long, digest: long, check: long>>",
        lambda texts: [chunk_texts(texts)],
        drop=["text"],
    ).select("doc", inline("chunks"))

    # Most chunks are unique. Filter them out on half of the hash before aggregating or materializing wider rows.
    repeated_digests = (
        chunks.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    candidates = materialize(
        join_skewed_aggregate(chunks, repeated_digests, "digest", "left_semi")
    )

    position = struct("doc", "extent")
    first_seen = candidates.groupBy("digest", "check").agg(
        F.min(position).alias("first")
    )
    return (
        join_skewed_aggregate(candidates, first_seen, ["digest", "check"])
        .filter(position != col("first"))
        .select("doc", "extent")
    )


def _find_duplicate_spans(docs: DataFrame, min_span_bytes: int) -> DataFrame:
    """Merge adjacent duplicate chunks into ``spans`` per ``doc``, keeping those of at least ``min_span_bytes``."""
    doc_spans = (
        _find_duplicate_chunks(docs)
        .groupBy("doc")
        .agg(merge_adjacent_extents(collect_set("extent")).alias("spans"))
    )
    long_spans = F.filter(
        "spans", lambda span: span["end"] - span["start"] >= min_span_bytes
    )
    return doc_spans.withColumn("spans", long_spans).filter(F.size("spans") > 0)


def remove_repeated_passages(
    docs: DataFrame, min_span_bytes: int = MIN_SPAN_BYTES
) -> DataFrame:
    """Remove from ``text`` every run of duplicate chunks that is at least ``min_span_bytes`` long.

    A chunk is a duplicate if it occurs in a document with a smaller id or earlier in the same document, so the first
    occurrence of a passage is kept. About one chunk at each end of a repeated passage depends on the surrounding text
    and is also kept. The default threshold removes fifty-word passages but preserves common phrases.

    Adds ``removed_spans`` (byte offsets into the original text) and ``n_removed_bytes``. Null and empty texts are
    unchanged. Null ids sort first, texts that share an id are ordered by hash, and duplicate rows are treated as one
    document and get the same result.

    Texts are never truncated, and empty input produces empty output. Existing columns with the same name as an added
    column are overwritten; all other columns pass through.
    """
    duplicate_spans = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_duplicate_spans(docs, min_span_bytes)
    )

    def apply_removals(spans: Column) -> Column:
        n_bytes = aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        text = remove_spans(col("text"), spans)
        return struct(
            text.alias("text"),
            n_bytes.alias("n_removed_bytes"),
            spans.alias("removed_spans"),
        )

    return join_lookup(
        docs,
        document_key(),
        duplicate_spans,
        lambda spans: bind_once(coalesce(spans, array()), apply_removals),
    )
