"""Detect benchmark contamination in training documents, and remove the matching spans or documents.

The benchmark's word n-grams (windows) are broadcast as a hash set, so the corpus is scanned without a shuffle. Every
hash match is verified word by word to rule out collisions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    floor,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from playmill.llm.arrays import (
    lists,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from playmill.llm.frames import (
    join_lookup,
    map_texts,
    materialize,
    share,
    unique_column_name,
)
from playmill.llm.spans import merge_adjacent_extents, pack_extents, remove_spans
from playmill.llm.words import TokenizedTexts, hash_ngrams
from playmill.operators.ranking import with_preceding_aggregates

WINDOW_WORDS = 10

# Maximum bytes of benchmark text per broadcast. The broadcast index is about ten times this size.
PASS_BYTES = 16 << 20


class _WindowIndex:
    """Inverted index from the distinct benchmark windows of one length, sorted by hash, to the items containing them."""

    def __init__(
        self,
        length: int,
        starts: np.ndarray,
        hashes: np.ndarray,
        word_ids: np.ndarray,
        item_idx: np.ndarray,
    ):
        keys = hash_ngrams(hashes, length)[starts]
        order = np.argsort(keys)
        starts, keys = starts[order], keys[order]
        window_ids = offsets_to_segment_ids(
            run_offsets(*(word_ids[starts + i] for i in range(length)))
        )
        first_idx = run_offsets(window_ids)[:-1]
        self.length = length
        self.keys = keys[first_idx]
        self.starts = starts[first_idx].astype(np.int32)

        postings = np.unique(window_ids << 32 | item_idx[starts])
        self.holder_offsets = run_offsets(postings >> 32).astype(np.int32)
        self.holders = postings.astype(np.int32)

        # A single-hash Bloom filter rejects most windows before the binary search.
        self._shift = 64 - (8 * len(self.keys)).bit_length()
        self._sieve = np.zeros(1 << 64 - self._shift, bool)
        self._sieve[self.keys >> self._shift] = True

    def candidates(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of the n-grams whose hash matches an indexed window, and those windows' ids."""
        keys = hash_ngrams(word_hashes, self.length)
        starts = np.flatnonzero(self._sieve[(keys >> self._shift).view(np.int64)])
        lo, hi = (
            np.searchsorted(self.keys, keys[starts], side) for side in ("left", "right")
        )
        return np.repeat(starts, hi - lo), concat_ranges(lo, hi - lo)


class BenchmarkIndex:
    """Index of the word windows in a set of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int):
        words = TokenizedTexts(items["text"].combine_chunks())
        self._item_ids = items["item_id"].combine_chunks().cast(pa.string())
        self._spellings = words.spellings()

        hashes = words.hashes()
        word_ids = self._spellings.dictionary_encode().indices.to_numpy()
        item_idx = offsets_to_segment_ids(words.offsets)
        lengths = np.minimum(np.diff(words.offsets), window_words)[item_idx]
        in_bounds = np.arange(len(item_idx)) + lengths <= words.offsets[item_idx + 1]
        self._windows = [
            _WindowIndex(
                length,
                np.flatnonzero(in_bounds & (lengths == length)),
                hashes,
                word_ids,
                item_idx,
            )
            for length in np.unique(lengths).tolist()
        ]

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each text's word count, the extents of its matched words, and the ids of the items it matches."""
        words = TokenizedTexts(texts)
        hashes = words.hashes()
        word_to_text = offsets_to_segment_ids(words.offsets)
        is_hit = np.zeros(len(hashes), bool)
        text_item_pairs = [np.empty(0, np.int64)]
        tokens = words.spellings()
        for index in self._windows:
            starts, window_ids = index.candidates(hashes)
            is_match = word_to_text[starts] == word_to_text[starts + index.length - 1]
            for i in range(index.length):
                is_equal = pc.equal(
                    tokens.take(starts + i),
                    self._spellings.take(index.starts[window_ids] + i),
                )
                is_match &= is_equal.to_numpy(zero_copy_only=False)
            starts = starts[is_match]
            window_ids = window_ids[is_match]
            is_hit[starts[:, None] + np.arange(index.length)] = True

            text_idx, window_ids = np.divmod(
                np.unique(word_to_text[starts] << 32 | window_ids), 1 << 32
            )
            lo = index.holder_offsets[window_ids]
            hi = index.holder_offsets[window_ids + 1]
            text_item_pairs.append(
                np.repeat(text_idx, hi - lo) << 32
                | index.holders[concat_ranges(lo, hi - lo)]
            )

        matched_texts, matched_items = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), 1 << 32
        )
        item_ids = lists(
            np.searchsorted(matched_texts, np.arange(len(texts) + 1)),
            self._item_ids.take(matched_items),
        )
        return (
            np.diff(words.offsets),
            _word_spans(words, np.flatnonzero(is_hit), word_to_text),
            item_ids,
        )


def _word_spans(
    words: TokenizedTexts, word_idx: np.ndarray, word_to_text: np.ndarray
) -> pa.Array:
    """Return the extents of the given words per text. Each extends to the next word so that adjacent ones can merge."""
    text_idx = word_to_text[word_idx]
    text_start = words.text_starts[text_idx]
    text_end = words.text_starts[text_idx + 1] - 1
    ends = np.minimum(np.append(words.starts, len(words.data))[word_idx + 1], text_end)
    return lists(
        np.searchsorted(word_idx, words.offsets),
        pack_extents(words.starts[word_idx] - text_start, ends - text_start),
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Adds ``n_words``;
    ``n_hit``, the number of words inside any matching window; ``hit_spans``, the byte ranges they cover; and
    ``item_ids``, the distinct ids of the matched items as sorted strings.

    Null texts have no words, in either table. Items with a null id still match but are omitted from ``item_ids``. A
    benchmark larger than ``pass_bytes`` is broadcast in parts, with one corpus scan per part. Only the matches are
    materialized between scans. Duplicate rows get identical results.

    Texts are never truncated, and empty input produces empty output. Existing columns with the same name as an added
    column are overwritten; all other columns pass through.
    """
    items = benchmark.select(
        col("item_id").cast("string"), coalesce("text", lit("")).alias("text")
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    items = with_preceding_aggregates(
        items, [], [xxhash64("item_id", "text")], {"before": (F.sum, item_bytes)}
    )
    items = materialize(
        items.withColumn("part", floor(coalesce("before", lit(0)) / pass_bytes))
    )

    def scan_part(
        df: DataFrame, part: int, hits_col: str, ids_col: str, drop: Sequence[str] = ()
    ) -> DataFrame:
        broadcast_index = share(
            docs.sparkSession,
            BenchmarkIndex(items.filter(col("part") == part).toArrow(), window_words),
        )
        schema = f"n_words long, {hits_col} array<long>, {ids_col} array<string>"
        return map_texts(
            df, schema, lambda batch: broadcast_index.value.scan(batch), drop
        )

    hits_col = unique_column_name(docs, "hits")
    ids_col = unique_column_name(docs, "ids")
    overlaps = scan_part(docs, 0, hits_col, ids_col)
    if last_part := items.agg(F.max("part")).first()[0]:
        digest = unhex(sha2(coalesce("text", lit("")), 256))
        texts = docs.select(digest.alias("digest"), "text")
        scans = (
            scan_part(texts, part, "hits", "ids", ["text"])
            for part in range(1, last_part + 1)
        )
        part_matches = [
            materialize(scan.filter(size("hits") > 0).distinct()) for scan in scans
        ]
        collected = struct(
            *(flatten(collect_list(name)).alias(name) for name in ("hits", "ids"))
        )
        extra_matches = (
            reduce(DataFrame.union, part_matches).groupBy("digest").agg(collected)
        )

        def merge_matches(matches: Column) -> Column:
            pairs = (hits_col, matches["hits"]), (ids_col, matches["ids"])
            return struct(
                *(
                    coalesce(array_union(name, values), name).alias(name)
                    for name, values in pairs
                )
            )

        overlaps = join_lookup(
            overlaps, digest, extra_matches.hint("rebalance"), merge_matches
        )

    output_cols = {
        "n_hit": size(hits_col).cast("long"),
        "hit_spans": merge_adjacent_extents(col(hits_col)),
        "item_ids": sort_array(array_distinct(array_compact(ids_col))),
    }
    return overlaps.withColumns(output_cols).drop(hits_col, ids_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Remove the ``documents`` that overlap the benchmark, or only the matching ``spans``. No columns are added.

    Documents without a match, including those with null text, are unchanged. See :func:`find_overlaps`.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    packed = docs.select(struct("*").withField("text", lit("")).alias("row"), "text")
    overlaps = find_overlaps(packed, benchmark, window_words)
    if remove == "documents":
        overlaps = overlaps.filter(col("n_hit") == 0)
        text = col("text")
    else:
        text = remove_spans(col("text"), col("hit_spans"))
    return overlaps.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
