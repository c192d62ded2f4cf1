"""An exact set-similarity self-join that finds every set with high Jaccard similarity to an earlier set.

With tokens ordered by rarity, two similar sets share one of their first few tokens (prefix filter), have similar sizes
(length filter), and have enough tokens left after the shared one (positional filter); see Xiao, Wang, Lin and Yu,
"Efficient Similarity Joins for Near Duplicate Detection" (2008). A parity bitmap then gives a lower bound on how many
tokens they differ in; see Sandes, Teodoro and Melo, "Bitmap Filter" (2020). No filter produces false negatives.

One match per set is enough, so candidates are not fully enumerated. Each set gets a few, then more in each later pass
until one is verified or none remain. The row count for a large cluster of similar sets is therefore linear in its size.
Tokens skewed by many dissimilar sets, such as log lines and table rows, are subpartitioned by the next shared token.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from playmill.llm.arrays import (
    SORT_BITS,
    columns_to_numpy,
    unique_per_segment,
    lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    align_batches_by_key,
)
from playmill.llm.frames import semi_join_keys, materialize
from playmill.operators.partitioning import hash_to_block

SUMMARY_FIELDS = "size: int, bitmap: binary, prefix: array<long>"

# Maximum number of sets per token that a task holds at once on each side of a comparison.
SETS_PER_BLOCK = 1 << 14

# Tokens are hashed into a fixed number of counters, regardless of vocabulary size. Collisions only overestimate a
# token's frequency; any fixed token order gives the same matches.
_NUM_COUNTERS = 1 << 22
_NUM_COUNTER_PAGES = 256

# A token is encoded as its frequency level followed by this many bits of its hash.
_HASH_BITS = SORT_BITS - 7

# A tile key packs a tile number into a token's unused bits. Numbers that overflow wrap around, so those tiles share a task.
_MAX_TILES = (1 << 64 - SORT_BITS) - 1

# Number of tokens a summary keeps beyond its prefix, used to subpartition skewed tokens.
_MAX_SPLIT_DEPTH = 3

_MAX_BITMAP_WORDS = 64
_PAIRS_PER_BATCH = 1 << 17
_LIMIT_GROWTH_FACTOR = 64

# A posting is at most a few hundred bytes, so Spark can skip checking the Arrow batch size after every row.
_SMALL_ROW_ARROW_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


def _get_counter_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the counter index for each token hash."""
    return (hashes & _NUM_COUNTERS - 1).view(np.int64)


def _quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts on a log scale with three levels per doubling; only counts of at most 1 map to level 0."""
    return np.minimum(np.ceil(3 * np.log2(np.maximum(counts, 1))), 127).astype(np.uint8)


def compute_token_frequency_levels(
    df: DataFrame,
    hash_tokens: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
) -> np.ndarray:
    """Count the tokens that ``hash_tokens`` yields for ``df`` and return each counter's level (4 MB for any corpus)."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_COUNTERS, np.int64)
        for hashes in hash_tokens(batches):
            np.add.at(counts, _get_counter_indices(hashes), 1)
        for page, page_counts in enumerate(counts.reshape(_NUM_COUNTER_PAGES, -1)):
            yield pa.record_batch(
                {"page": [page], "data": [page_counts.astype(np.float32).tobytes()]}
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for page, data in zip(batch["page"].to_pylist(), batch["data"]):
                totals[page] += np.frombuffer(data.as_buffer(), np.float32).astype(
                    np.float64
                )
        for page, counts in totals.items():
            yield pa.record_batch(
                {"page": [page], "data": [_quantize_counts(counts).tobytes()]}
            )

    pages = df.mapInArrow(count_tokens, "page long, data binary")
    levels = np.zeros(
        (_NUM_COUNTER_PAGES, _NUM_COUNTERS // _NUM_COUNTER_PAGES), np.uint8
    )
    for page, data in (
        pages.repartition("page").mapInArrow(merge_counts, pages.schema).collect()
    ):
        levels[page] = np.frombuffer(data, np.uint8)
    return levels.ravel()


def summarize_sets(
    offsets: np.ndarray, hashes: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> list:
    """Compute the ``SUMMARY_FIELDS`` of non-empty sets, given as segments of token hashes that may contain duplicates."""
    tokens = (
        levels.take(_get_counter_indices(hashes)).astype(np.uint64) << _HASH_BITS
        | hashes >> 64 - _HASH_BITS
    )
    offsets, tokens, _ = unique_per_segment(offsets, tokens)
    sizes = np.diff(offsets)
    tokens = tokens.view(np.int64)

    n_bits = np.clip(
        1 << np.ceil(np.log2(sizes)).astype(np.int64), 64, 64 * _MAX_BITMAP_WORDS
    )
    bit_offsets = lengths_to_offsets(n_bits)
    bits = np.repeat(bit_offsets[:-1], sizes) + (tokens & np.repeat(n_bits - 1, sizes))
    parities = np.packbits(
        np.bincount(bits, minlength=bit_offsets[-1]).astype(np.uint8) & 1
    )
    buffers = [
        None,
        pa.py_buffer((bit_offsets // 8).astype(np.int32)),
        pa.py_buffer(parities),
    ]

    prefix_sizes = np.minimum(
        sizes - _min_overlap(sizes, threshold) + 1 + _MAX_SPLIT_DEPTH, sizes
    )
    prefixes = lists(
        lengths_to_offsets(prefix_sizes),
        tokens[concat_ranges(offsets[:-1], prefix_sizes)],
    )
    return [
        sizes.astype(np.int32),
        pa.Array.from_buffers(pa.binary(), len(sizes), buffers),
        prefixes,
    ]


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)


class _ParityBitmaps:
    """The parity bitmaps of a batch. When widths differ, the wider bitmap is XOR-folded to match the narrower one."""

    def __init__(self, bitmaps: pa.Array):
        bitmaps = bitmaps.cast(pa.large_binary())
        offsets = (
            np.frombuffer(bitmaps.buffers()[1], np.int64)[bitmaps.offset :][
                : len(bitmaps) + 1
            ]
            // 8
        )
        words = np.frombuffer(bitmaps.buffers()[2], np.uint64, offsets[-1])
        self._widths = np.diff(offsets)
        self._narrowest = np.bitwise_xor.reduceat(words, offsets[:-1])
        self._wider = {}
        for width in np.unique(self._widths[self._widths > 1]).tolist():
            is_foldable = self._widths >= width
            chunks = words[
                concat_ranges(offsets[:-1][is_foldable], self._widths[is_foldable])
            ].reshape(-1, width)
            folded = np.bitwise_xor.reduceat(
                chunks, lengths_to_offsets(self._widths[is_foldable] // width)[:-1]
            )
            self._wider[width] = np.cumsum(is_foldable) - 1, folded

    def within(
        self, left: np.ndarray, right: np.ndarray, max_distance: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the row pairs that could differ in at most ``max_distance`` tokens."""
        candidates = np.flatnonzero(
            np.bitwise_count(self._narrowest[left] ^ self._narrowest[right])
            <= max_distance
        )
        left = left[candidates]
        right = right[candidates]
        max_distance = max_distance[candidates]
        widths = np.minimum(self._widths[left], self._widths[right])
        passes = np.ones(len(candidates), bool)
        for width, (row_index, folded) in self._wider.items():
            pairs = np.flatnonzero(widths == width)
            differences = folded.take(row_index[left[pairs]], axis=0) ^ folded.take(
                row_index[right[pairs]], axis=0
            )
            passes[pairs] = (
                np.bitwise_count(differences).sum(axis=1, dtype=np.int64)
                <= max_distance[pairs]
            )
        return candidates[passes]


def _find_first_candidates(
    batch: pa.RecordBatch, limit: int, threshold: Fraction
) -> pa.RecordBatch:
    """For each probe row, return the first ``limit`` sets in its tile that could be earlier and pass all filters.

    The ``seeks`` column separates probe rows from build rows. Without it, every row is on both sides, and rows of a
    hot token are marked unfinished because their tile holds only some of their candidates.
    """
    tiles, ids, ranks, sizes, positions = columns_to_numpy(
        batch, "tile", "id", "rank", "size", "position"
    )
    if "seeks" in batch.schema.names:
        [is_probe] = columns_to_numpy(batch, "seeks")
        build_rows = np.flatnonzero(~is_probe)
        unfinished = np.zeros(len(ids), bool)
    else:
        is_probe = True
        build_rows = np.arange(len(ids))
        unfinished = tiles >> SORT_BITS != 0
    numerator = threshold.numerator
    denominator = threshold.denominator
    group = offsets_to_segment_ids(run_offsets(tiles)) << 32
    sizes = sizes.astype(np.int64)
    bitmaps = _ParityBitmaps(batch["bitmap"])
    # Positional filter: the largest partner size for which the tokens from this position on can still overlap enough.
    max_sizes = np.minimum(
        (sizes - positions) * (denominator + numerator) // numerator - sizes, 1 << 31
    )

    build_rows = build_rows[
        np.lexsort((ranks[build_rows], (group | sizes)[build_rows]))
    ]
    build_keys = (group | sizes)[build_rows]
    build_ranks = ranks[build_rows]
    build_max_sizes = max_sizes[build_rows]
    cursor = np.searchsorted(build_keys, group | _min_overlap(sizes, threshold))
    stop = np.searchsorted(build_keys, group | max_sizes, "right")

    n_found = np.zeros(len(ids), np.int64)
    found = [np.empty((2, 0), np.int64)]
    while len(
        active := np.flatnonzero(is_probe & (cursor < stop) & (n_found <= limit))
    ):
        steps = np.minimum(
            stop[active] - cursor[active], max(_PAIRS_PER_BATCH // len(active), 1)
        )
        rows = np.repeat(active, steps)
        build_indices = concat_ranges(cursor[active], steps)
        cursor[active] += steps
        eligible = np.flatnonzero(
            (build_ranks[build_indices] <= ranks[rows])
            & (build_max_sizes[build_indices] >= sizes[rows])
        )
        rows = rows[eligible]
        partners = build_rows[build_indices[eligible]]
        passing = bitmaps.within(
            rows,
            partners,
            (sizes[rows] + sizes[partners])
            * (denominator - numerator)
            // (denominator + numerator),
        )
        passing = passing[ids[rows[passing]] != ids[partners[passing]]]
        rows, partners = rows[passing], partners[passing]
        within_limit = (
            n_found[rows] + np.arange(len(rows)) - np.searchsorted(rows, rows) < limit
        )
        found.append(np.stack([rows[within_limit], ids[partners[within_limit]]]))
        np.add.at(n_found, rows, 1)

    rows, partners = np.concatenate(found, axis=1)
    unfinished |= n_found > limit
    partners = lists(
        lengths_to_offsets(np.minimum(n_found, limit)),
        partners[np.argsort(rows, kind="stable")],
    )
    result = {
        "id": ids,
        "token": tiles & (1 << SORT_BITS) - 1,
        "partners": partners,
        "unfinished": unfinished,
    }
    return pa.record_batch(result).filter(unfinished | (n_found > 0))


def _search(seats: DataFrame, limit: int, threshold: Fraction) -> DataFrame:
    """Partition postings by ``token`` and tile ``number``, and return the first candidates for each."""
    tile = shiftleft(col("number").cast("long"), SORT_BITS).bitwiseOR(col("token"))
    tiles = (
        seats.withColumn("tile", tile)
        .drop("token", "number")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    candidates = tiles.mapInArrow(
        lambda batches: (
            _find_first_candidates(batch, limit, threshold)
            for batch in align_batches_by_key(batches, "tile")
        ),
        "id long, token long, partners array<long>, unfinished boolean",
    )
    return materialize(candidates, _SMALL_ROW_ARROW_CONF)


def _max_missing_tokens(threshold: Fraction) -> Column:
    """Return the maximum number of a set's tokens that a similar set can lack."""
    return expr(
        f"int(size * {threshold.denominator - threshold.numerator}L div {threshold.denominator})"
    )


def _postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each prefix into one row per token, skipping tokens that occur only once in the corpus."""
    tokens = posexplode(F.slice("prefix", 1, _max_missing_tokens(threshold) + 1)).alias(
        "position", "token"
    )
    return sets.select("id", "rank", "size", "bitmap", tokens).filter(
        shiftright("token", _HASH_BITS) > 0
    )


def _block(n_blocks: Column) -> Column:
    return hash_to_block(struct("token", "id"), n_blocks)


def _search_within_blocks(
    sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Run the first pass, in which every set is a probe. Hot tokens are salted into blocks that are searched separately."""
    frequent_postings = _postings(sets, threshold).filter(
        col("token") >= int(_quantize_counts(block_sets)) << _HASH_BITS
    )
    block_counts = frequent_postings.groupBy("token").agg(
        ceil(count("*") / block_sets).alias("n_blocks")
    )
    postings = _postings(sets, threshold).join(
        materialize(block_counts.filter(col("n_blocks") > 1)), "token", "left"
    )
    tile_number = zeroifnull(_block(col("n_blocks")) % _MAX_TILES + 1)
    return _search(
        postings.withColumn("number", tile_number).drop("n_blocks"), 1, threshold
    )


def _assign_buckets(
    postings: DataFrame, probes: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Assign each posting to a bucket (``shelf``) of its token, and each probe to the buckets that could hold a match.

    Sets from one template skew a token with the same size and position, and often fail the filters against each other.
    Each such group gets its own bucket, which receives only probes that pass the filters. The rest share a default bucket.
    """
    group_keys = ["token", "size", "position"]
    hot_groups = postings.groupBy(group_keys).count().filter(col("count") > block_sets)
    hot_groups = materialize(
        hot_groups.select(*group_keys, F.hash(*group_keys).alias("shelf"))
    )

    total_size = col("size").cast("long") + col("their_size")
    max_overlap = least(
        col("size") - col("position"), col("their_size") - col("their_position")
    ).cast("long")
    hot_probes = probes.join(
        hot_groups.toDF("token", "their_size", "their_position", "shelf"), "token"
    ).filter(
        max_overlap * threshold.denominator
        >= (total_size - max_overlap) * threshold.numerator
    )
    probe_side = hot_probes.drop("their_size", "their_position").unionByName(
        probes, allowMissingColumns=True
    )
    build_side = postings.join(hot_groups, group_keys, "left").withColumn(
        "seeks", lit(False)
    )
    return build_side.unionByName(probe_side.withColumn("seeks", lit(True))).fillna(
        0, ["shelf"]
    )


def _plan_bucket_grids(
    bucketed: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """For each bucket that is not exactly one tile, return its probe and build block counts and whether to ``split`` it."""
    n_probe = count_if("seeks")
    n_build = count_if(~col("seeks"))
    n_rows = ceil(n_probe / block_sets)
    n_columns = ceil(n_build / block_sets)
    n_split_rows = F.sum(_max_missing_tokens(threshold) - col("position") + 1)
    should_split = (n_probe * n_columns + n_build * n_rows > 2 * n_split_rows).alias(
        "split"
    )
    grids = bucketed.groupBy("token", "shelf").agg(
        n_rows.alias("n_rows"), n_columns.alias("n_columns"), should_split
    )
    return materialize(grids.filter(col("n_rows") * col("n_columns") != 1))


def _split_by_next_token(
    bucketed: DataFrame, sets: DataFrame, n_shared: int, threshold: Fraction
) -> DataFrame:
    """Split buckets whose sets have ``n_shared`` tokens in common by the next token that a pair could share.

    ``position`` continues to count skipped tokens. A set that can skip all its remaining tokens is also assigned to a
    bucket with no next token.
    """
    next_positions = explode(sequence("position", _max_missing_tokens(threshold)))
    exploded = bucketed.join(sets.select("id", "prefix"), "id").withColumn(
        "position", next_positions
    )
    return exploded.withColumn(
        "shelf", F.hash("shelf", get("prefix", col("position") + n_shared))
    ).drop("prefix")


def _search_across_blocks(
    postings: DataFrame,
    sets: DataFrame,
    probes: DataFrame,
    limit: int,
    threshold: Fraction,
    block_sets: int,
) -> DataFrame:
    """Run a later pass, comparing every probe block with every build block in the same bucket."""
    posting_key = xxhash64("id", "token")
    bucketed = _assign_buckets(
        postings,
        semi_join_keys(postings, posting_key, probes.select(posting_key)),
        threshold,
        block_sets,
    )
    for n_shared in range(1, _MAX_SPLIT_DEPTH + 2):
        grids = _plan_bucket_grids(bucketed, threshold, block_sets)
        with_grids = bucketed.join(grids, ["token", "shelf"], "left").fillna(
            {"n_rows": 1, "n_columns": 1, "split": False}
        )
        if n_shared > _MAX_SPLIT_DEPTH or grids.filter("split").isEmpty():
            break
        split_rows = _split_by_next_token(
            with_grids.filter("split"), sets, n_shared, threshold
        )
        bucketed = materialize(
            with_grids.filter(~col("split"))
            .unionByName(split_rows)
            .select(bucketed.columns)
        )

    is_probe = col("seeks")
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    row_cells = sequence(
        _block(n_rows) * n_columns, (_block(n_rows) + 1) * n_columns - 1
    )
    column_cells = sequence(_block(n_columns), n_rows * n_columns - 1, n_columns)
    cells = when(
        n_rows * n_columns > 0, when(is_probe, row_cells).otherwise(column_cells)
    )
    replicated = with_grids.withColumn("cell", explode(cells)).withColumn(
        "number", col("cell") + col("shelf")
    )
    return _search(
        replicated.select(*postings.columns, "seeks", "number"), limit, threshold
    )


def find_matches_to_earlier_sets(
    sets: DataFrame,
    threshold: Fraction,
    verify: Callable[[DataFrame], DataFrame],
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return a row from ``verify`` for every set that matches an earlier one.

    ``sets`` holds a unique ``id``, the ``SUMMARY_FIELDS`` and a ``rank``, which is never greater for an earlier set.
    ``verify`` receives candidate pairs as ``id`` and ``partner``. It compares the full sets and returns the ``id``,
    plus any other columns describing that set, for pairs whose partner is both similar and earlier.
    """
    postings = _postings(sets, threshold)
    limit = 1
    matched = []
    candidates = _search_within_blocks(sets, threshold, block_sets)
    while True:
        pairs = materialize(
            candidates.select("id", explode("partners").alias("partner")).distinct()
        )
        matched.append(materialize(verify(pairs).distinct()))
        probes = materialize(
            candidates.filter("unfinished")
            .select("id", "token")
            .join(matched[-1], "id", "left_anti")
        )
        if probes.isEmpty():
            return reduce(DataFrame.union, matched)
        limit *= _LIMIT_GROWTH_FACTOR
        postings = materialize(
            semi_join_keys(postings, col("token"), probes.select("token"))
        )
        candidates = _search_across_blocks(
            postings, sets, probes, limit, threshold, block_sets
        )
