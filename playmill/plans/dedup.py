"""Track deduplication: find all spelling variants of a track and redirect them to the oldest key.

Keys with the same *norm* (normalised artist and title) are exact duplicates. Distinct norms are blocked on
their most distinctive words and fuzzy-matched within each block. Blocks above the size limit are skipped:
they are assumed to hold a series or a generic title, where similar names belong to different songs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    flatten,
    inline,
    lit,
    nullif,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from playmill.functions import track_keys
from playmill.functions.similarity import may_score, sorted_words, subsequence_score
from playmill.operators.partitioning import (
    repartition_for_fan_out,
    join_skewed_aggregate,
)
from playmill.operators.ranking import with_row_number
from playmill.operators.totals import cross_join_totals, count_table_rows
from playmill.scratch import checkpoint

SIMILARITY_THRESHOLD = 88.0
MAX_BLOCK_SIZE = 500

TRACK_INDEX_SCHEMA = "item_id bigint, track_key string"
REDIRECTS_SCHEMA = (
    "item_id bigint, track_key string, canonical_id bigint, canonical_key string"
)


def with_normalized_names(keys: DataFrame) -> DataFrame:
    """Add ``artist_norm``, ``title_norm`` and their concatenation ``norm``, derived from ``track_key``."""
    parts = {
        "artist_norm": track_keys.normalize_artist("track_key"),
        "title_norm": track_keys.normalize_title("track_key"),
    }
    norm = concat_ws(track_keys.SEPARATOR, *(nullif(part, lit("")) for part in parts))
    return keys.withColumns(parts).withColumn("norm", norm)


def blocking_hash() -> Column:
    """Hash ``block_key``, falling back to ``norm``, so that all potential duplicates share one value."""
    return xxhash64(coalesce("block_key", "norm")).alias("family")


@dataclass(frozen=True)
class TrackDedup:
    """Deduplication pipeline for a table of ``item_id, track_key``. Shared stages are computed once."""

    tracks: DataFrame
    threshold: float = SIMILARITY_THRESHOLD
    max_block_size: int = MAX_BLOCK_SIZE

    @cached_property
    def _keys(self) -> DataFrame:
        return checkpoint(with_normalized_names(self.tracks).drop("artist_norm"))

    @cached_property
    def _norms(self) -> DataFrame:
        """One row per norm, with its blocking key and the id, key and title of its oldest track."""
        oldest = struct(
            col("item_id").alias("norm_id"),
            col("track_key").alias("norm_key"),
            "title_norm",
        )
        norms = self._keys.groupBy("norm").agg(F.min(oldest).alias("oldest"))
        return checkpoint(
            norms.select(
                "norm", "oldest.*", track_keys.blocking_key("norm").alias("block_key")
            )
        )

    def _block_sizes(self) -> DataFrame:
        sizes = (
            self._norms.dropna(subset="block_key")
            .groupBy("block_key")
            .agg(count("*").alias("block_size"))
        )
        return sizes.withColumn(
            "compared", col("block_size").between(2, self.max_block_size)
        )

    def blocks(self) -> DataFrame:
        """Return each norm's ``block_key``, ``block_size`` and whether its block is ``compared``."""
        with_sizes = join_skewed_aggregate(
            self._norms, self._block_sizes(), "block_key", "left"
        )
        return with_sizes.select("norm", "block_key", "block_size", "compared").fillna(
            {"block_size": 0, "compared": False}
        )

    def _pairs(self, *match_fields: str) -> DataFrame:
        """Self-join compared blocks into candidate pairs ``a, b``, fewer than ``max_block_size`` per norm."""
        features = struct(
            "norm",
            "norm_id",
            sorted_words("norm").alias("words"),
            sorted_words("title_norm").alias("title_words"),
            track_keys.extract_title_numbers("title_norm").alias("numbers"),
            (F.size(track_keys.extract_long_words("title_norm")) <= 1).alias(
                "short_title"
            ),
        )
        eligible_norms = join_skewed_aggregate(
            self._norms,
            self._block_sizes().filter("compared"),
            "block_key",
            "left_semi",
        )
        members = checkpoint(eligible_norms.select("block_key", features.alias("a")))
        match_conditions = [
            col(f"a.{field}") == col(f"b.{field}") for field in match_fields
        ]
        return repartition_for_fan_out(members, "block_key").join(
            members.toDF("other_block", "b"),
            [
                col("block_key") == col("other_block"),
                col("a.norm") < col("b.norm"),
                *match_conditions,
            ],
        )

    def scored_pairs(self) -> DataFrame:
        """Return every candidate pair with both similarity scores and whether the title numbers match."""
        same_numbers = col("a.numbers") == col("b.numbers")
        scores = _pair_score_columns(in_full=lit(True))
        return self._pairs().select(
            *_pair_name_columns(),
            "block_key",
            *scores,
            same_numbers.alias("same_numbers"),
        )

    @cached_property
    def _links(self) -> DataFrame:
        candidates = self._pairs("numbers").filter(
            may_score("a.title_words", "b.title_words", self.threshold)
        )
        short_title = col("a.short_title") | col("b.short_title")
        scored = candidates.select(
            *_pair_name_columns(),
            *_pair_score_columns(in_full=short_title),
            short_title.alias("short_title"),
            "block_key",
            array("a.norm_id", "b.norm_id").alias("ends"),
        )
        passes_full_score = ~col("short_title") | (col("full_score") >= self.threshold)
        return checkpoint(scored).filter(
            (col("title_score") >= self.threshold) & passes_full_score
        )

    def fuzzy_pairs(self) -> DataFrame:
        """Return the pairs of norms that are fuzzy duplicates.

        The titles must contain the same numbers and meet the similarity threshold. A short title such as
        "Intro" is weak evidence, so the combined artist and title score must then meet the threshold too.
        """
        full_score = subsequence_score(sorted_words("norm_a"), sorted_words("norm_b"))
        return self._links.withColumn("full_score", full_score).drop(
            "block_key", "ends"
        )

    def exact_redirects(self) -> DataFrame:
        """Map each exact duplicate to the oldest key with the same norm."""
        duplicates = self._keys.join(self._norms.drop("title_norm"), "norm").filter(
            "item_id != norm_id"
        )
        return duplicates.selectExpr(
            "item_id",
            "track_key",
            "norm",
            "norm_id canonical_id",
            "norm_key canonical_key",
        )

    def _clustered_keys(self) -> DataFrame:
        """Return every key with the id and key of its cluster's oldest member.

        Each norm belongs to one block and matches never cross blocks, so connected components can be computed
        per block, in a single shuffle and on groups of bounded size.
        """
        roots = (
            self._links.groupBy("block_key")
            .agg(flatten(collect_list("ends")).alias("norm_id"))
            .withColumn(
                "root_id",
                arrow_udf(_find_component_min_ids, "array<bigint>")("norm_id"),
            )
            .select(inline(arrays_zip("norm_id", "root_id")))
            .distinct()
            .join(
                self._norms.selectExpr("norm_id root_id", "norm_key root_key"),
                "root_id",
            )
        )
        canonical = self._norms.join(roots, "norm_id", "left").select(
            "norm",
            "norm_id",
            "block_key",
            coalesce("root_id", "norm_id").alias("canonical_id"),
            coalesce("root_key", "norm_key").alias("canonical_key"),
        )
        return self._keys.join(canonical, "norm")

    def memberships(self) -> DataFrame:
        """Return every track with its ``canonical_id``, ``canonical_key`` and :func:`blocking_hash`."""
        return self._clustered_keys().select(
            *self.tracks.columns, "canonical_id", "canonical_key", blocking_hash()
        )

    def redirects(self) -> DataFrame:
        """Map each duplicate to the oldest key transitively linked to it by exact or fuzzy matches."""
        duplicates = self._clustered_keys().filter("item_id != canonical_id")
        return duplicates.select(
            "item_id", "track_key", "canonical_id", "canonical_key"
        )

    def clusters(self) -> DataFrame:
        """Return the clusters of two or more keys with their members, ranked by size."""
        grouped = (
            self._clustered_keys()
            .groupBy("canonical_id", "canonical_key")
            .agg(
                count("*").alias("n_keys"),
                count_if(col("item_id") == col("norm_id")).alias("n_norms"),
                sort_array(collect_list("item_id")).alias("member_ids"),
            )
            .filter(col("n_keys") > 1)
        )
        ranked = with_row_number(
            grouped, "size_rank", [desc("n_keys"), "canonical_id"], start=1
        )
        return ranked.select(
            "canonical_id",
            "canonical_key",
            "n_keys",
            "n_norms",
            "size_rank",
            "member_ids",
        )

    def report(self) -> DataFrame:
        """Return a one-row summary of block, comparison and merge counts and the resulting reduction."""
        size = col("block_size")
        block_stats = self._block_sizes().agg(
            count_if("compared").alias("n_blocks"),
            count_if(size > self.max_block_size).alias("n_skipped_blocks"),
            zeroifnull(
                F.sum(when(col("compared"), shiftright(size * (size - 1), 1)))
            ).alias("n_comparisons"),
        )
        counts = count_table_rows(
            n_keys=self._keys,
            n_norms=self._norms,
            n_fuzzy_pairs=self._links,
            n_merged=self.redirects(),
        )
        return with_reduction_stats(cross_join_totals(counts, block_stats)).select(
            "n_keys",
            (col("n_keys") - col("n_norms")).alias("n_exact_merges"),
            *block_stats.columns,
            "n_fuzzy_pairs",
            "n_merged",
            "n_after",
            "reduction_pct",
        )


def with_reduction_stats(counts: DataFrame) -> DataFrame:
    """Add ``n_after`` and ``reduction_pct``, derived from ``n_keys`` and ``n_merged``."""
    n_merged = col("n_merged")
    return counts.withColumns(
        {
            "n_after": col("n_keys") - n_merged,
            "reduction_pct": try_divide(100 * n_merged, "n_keys"),
        }
    )


def _pair_name_columns() -> list[Column]:
    return [col("a.norm").alias("norm_a"), col("b.norm").alias("norm_b")]


def _pair_score_columns(in_full: Column) -> list[Column]:
    """Return the title score and, where ``in_full`` is true, the combined artist and title score."""
    return [
        subsequence_score("a.title_words", "b.title_words").alias("title_score"),
        subsequence_score(when(in_full, col("a.words")), "b.words").alias("full_score"),
    ]


def _find_component_min_ids(ends: pa.Array) -> pa.Array:
    """Map each id in flattened edge lists (two ids per edge) to the minimum id of its connected component."""
    ids, nodes = np.unique(ends.flatten().to_numpy(), return_inverse=True)
    root = np.arange(len(ids))
    while (np.diff(edge_roots := root[nodes].reshape(-1, 2)) != 0).any():
        np.minimum.at(root, edge_roots.max(axis=1), edge_roots.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
    offsets = ends.offsets.to_numpy()
    return pa.ListArray.from_arrays(offsets - offsets[0], ids[root[nodes]])
