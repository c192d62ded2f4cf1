"""Detect and collapse periodic repetition in text, as found in spam and degenerate model output.

Words are delimited by ASCII whitespace and compared exactly. A *run* is a maximal word sequence that repeats with a
fixed *period*, taken to be the smallest such period. Runs are detected using a grammar built over the words
(:mod:`playmill.llm.pair_grammar`). Each text is processed within its input partition, without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from playmill.llm.arrays import (
    lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mix64,
)
from playmill.llm.frames import map_texts
from playmill.llm.pair_grammar import find_maximal_runs
from playmill.llm.spans import remove_spans
from playmill.llm.words import joined

MIN_LENGTH = 6
MIN_REPEATS = 4

_WORD_BYTE_MASK = bytes(byte not in b" \t\n\x0b\x0c\r" for byte in range(256))
_RUN_FIELDS = """
    n_words long,
    runs array<struct<start: long, length: long, period: long>>,
    repeated_spans array<struct<start: int, end: int>>
"""


class _EncodedWords:
    """Dictionary-encoded words. Text ``i`` spans ``offsets[i]:offsets[i + 1]``; ``ends`` are byte offsets within it."""

    def __init__(self, texts: pa.Array) -> None:
        data, text_starts = joined(texts, b" ")
        is_word_byte = np.frombuffer(data.translate(_WORD_BYTE_MASK), bool)
        starts, ends = _find_true_ranges(is_word_byte)
        self.offsets = np.searchsorted(starts, text_starts)
        self.text = offsets_to_segment_ids(self.offsets)
        self.ends = ends - text_starts[self.text]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(np.frombuffer(data, np.uint8)[is_word_byte]),
        ]
        word_bytes = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        self.ids = pc.dictionary_encode(word_bytes).indices.to_numpy()


def _find_true_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _find_candidate_ranges(
    words: _EncodedWords, min_length: int, min_repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of word ranges that may contain a run, using hashed bigram counts as a prefilter.

    Every bigram in a run occurs at least ``min_repeats - 1`` times in its text. Hash collisions can only overcount,
    so no run is missed.
    """
    keys = mix64(words.text.view(np.uint64) << 32 | words.ids.astype(np.uint64))
    buckets = (mix64(keys[:-1] + (keys[1:] << 1)) >> 62 - len(keys).bit_length()).view(
        np.int64
    )
    starts, ends = _find_true_ranges(
        (np.bincount(buckets)[buckets] >= min_repeats - 1) & (np.diff(words.text) == 0)
    )
    lengths = ends - starts + 1
    return starts[lengths >= min_length], lengths[lengths >= min_length]


def _compute_run_columns(texts: pa.Array, min_length: int, min_repeats: int) -> list:
    words = _EncodedWords(texts)
    starts, lengths = _find_candidate_ranges(words, min_length, min_repeats)
    positions = concat_ranges(starts, lengths)
    local_start, local_end, period = find_maximal_runs(
        words.ids[positions], lengths_to_offsets(lengths), min_length, min_repeats
    )
    start = positions[local_start]
    length = local_end - local_start

    def group_by_text(word_indices: np.ndarray, **fields: np.ndarray) -> pa.Array:
        return lists(
            np.searchsorted(word_indices, words.offsets),
            pa.StructArray.from_arrays(fields.values(), list(fields)),
        )

    start_counts, end_counts = (
        np.bincount(start + shift, minlength=len(words.ids) + 1)
        for shift in (period, length)
    )
    repeat_starts, repeat_ends = _find_true_ranges(
        np.cumsum(start_counts - end_counts) > 0
    )
    byte_starts, byte_ends = (
        words.ends[word_indices - 1].astype(np.int32)
        for word_indices in (repeat_starts, repeat_ends)
    )
    return [
        np.diff(words.offsets),
        group_by_text(
            start,
            start=start - words.offsets[words.text[start]],
            length=length,
            period=period,
        ),
        group_by_text(repeat_starts, start=byte_starts, end=byte_ends),
    ]


def find_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add ``n_words``, the ``runs`` of at least ``min_length`` words and ``min_repeats`` periods, and their spans.

    Each run has a zero-based ``start``, a ``length`` and a ``period``, all in words. Runs may overlap or nest, and are
    sorted by start and then period. ``repeated_spans`` holds the UTF-8 byte ranges of all words after the first period
    of any run, including the whitespace before each word.

    Texts are never truncated, and null or empty texts have no words. Rows are processed independently of their ids,
    so duplicate rows get identical results. Existing columns with one of the three output names are overwritten and
    all others pass through. Empty input yields an empty result.
    """
    if min_repeats < 4:
        raise ValueError("min_repeats must be at least 4")
    return map_texts(
        docs,
        _RUN_FIELDS,
        lambda texts: _compute_run_columns(texts, min_length, min_repeats),
    )


def collapse_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Apply :func:`find_runs` and collapse each run in ``text`` to its first period. Null texts stay null."""
    runs_df = find_runs(docs, min_length, min_repeats)
    return runs_df.withColumn("text", remove_spans(col("text"), col("repeated_spans")))


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repetitions of its period (the first on ties), or null if there are no runs."""

    def max_by_repetitions(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repetitions)


def build_run_report(collapsed_df: DataFrame) -> DataFrame:
    """Summarize each row of :func:`collapse_runs` output: run count, most repeated run, and digests for comparison.

    ``exponent_milli`` is that run's length in thousandths of its period. ``runs_sha256`` hashes one
    ``start,length,period`` line per run, and ``collapsed_sha256`` hashes the remaining words joined by single spaces.
    """
    run_lines = transform(
        "runs",
        lambda run: concat(
            concat_ws(",", run.start, run.length, run.period), lit("\n")
        ),
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\t-\r][\t-\r ]*| [\t-\r ]+", " ")
    )
    return collapsed_df.withColumn("strongest", most_repeated_run(col("runs"))).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2(normalized_text, 256).alias("collapsed_sha256"),
    )
