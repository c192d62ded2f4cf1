"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Exact duplicates are first collapsed into a single node. Two nodes share an edge if their signatures match in a band
and their exact similarity meets the threshold. Each connected component is a cluster.

Candidate pairs are never materialized as rows. Texts are shuffled into tiles of bounded size, where a task verifies
only the pairs that are not yet connected. The first pass connects each family of likely duplicates at a cost linear in
its size. The second pass checks every candidate pair that is still disconnected, so the result is the same as
verifying all candidate pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from playmill.llm.arrays import (
    columns_to_numpy,
    lists,
    lengths_to_offsets,
    run_offsets,
    align_batches_by_key,
)
from playmill.llm.components import connected_components
from playmill.llm.crowded_buckets import ANY_BAND, assign_member_blocks
from playmill.llm.frames import (
    document_key,
    semi_join_keys,
    join_lookup,
    map_texts,
    materialize,
    materialize_with_cleanup,
    iter_text_slices,
    unique_column_name,
)
from playmill.llm.prob_minhash import WeightedShingles, band_keys
from playmill.operators.partitioning import (
    hash_to_block,
    repartition_for_fan_out,
    join_skewed_aggregate,
)
from playmill.operators.ranking import top_k_per_group

_MAX_TEXTS_PER_BLOCK = 512
_EPSILON = 1e-9


@dataclass(frozen=True)
class MinHashSettings:
    """Near-duplicate detection settings. The default bands have a false negative rate of 3e-6 at similarity 0.8.

    ``block_bytes`` is the approximate maximum size of the text on each side of a tile; it affects the execution plan
    but never the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    block_bytes: int = 1 << 20


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _distinct_texts(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return one ``node`` per distinct text, with its first ``doc``, ``n_rows``, ``bands`` and ``share`` of a block."""

    def compute_band_keys(texts: pa.Array) -> list[pa.Array]:
        shingles = WeightedShingles(texts, settings.shingle_words)
        has_words = np.diff(shingles.offsets) > 0
        keys = band_keys(
            shingles.signatures(settings.bands * settings.band_rows)[has_words],
            settings.bands,
        )
        return [lists(lengths_to_offsets(has_words * settings.bands), keys.ravel())]

    block_fraction = least(
        greatest(
            octet_length("text") / settings.block_bytes, lit(1 / _MAX_TEXTS_PER_BLOCK)
        ),
        lit(1.0),
    )
    keyed_docs = docs.select(
        document_key().alias("doc"),
        _text_digest().alias("digest"),
        block_fraction.alias("share"),
        "text",
    )
    texts = (
        map_texts(keyed_docs, "bands array<long>", compute_band_keys, drop=["text"])
        .groupBy("digest")
        .agg(
            *(F.min(name).alias(name) for name in ("doc", "share", "bands")),
            count("*").alias("n_rows"),
        )
    )
    return materialize(texts.withColumn("node", monotonically_increasing_id()))


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return the members of every LSH ``bucket`` with multiple nodes, along with the bucket's ``lowest`` node id."""
    entries = texts.select("node", "share", posexplode("bands").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    return materialize(
        join_skewed_aggregate(
            entries, buckets.filter(col("size") > 1).drop("size"), "bucket"
        )
    )


def _assign_family_tiles(members: DataFrame) -> DataFrame:
    """Assign nodes to tiles by ``family``, the lowest node id across all of a node's buckets.

    A family too large for one tile is hash-partitioned into blocks twice with different salts, so that the overlap
    between the two partitionings connects the blocks.
    """
    nodes = members.groupBy("node", "share").agg(F.min("lowest").alias("family"))
    block_counts = nodes.groupBy("family").agg(ceil(F.sum("share")).alias("n_blocks"))
    salted_nodes = join_skewed_aggregate(nodes, block_counts, "family").withColumn(
        "deal", explode(sequence(lit(1), least("n_blocks", lit(2))))
    )
    tile = xxhash64(
        "family", "deal", hash_to_block(struct("deal", "node"), col("n_blocks"))
    )
    comparison_columns = {
        "band": lit(ANY_BAND),
        "seeks": lit(True),
        "is_sought": lit(True),
    }
    return salted_nodes.select(
        "node", col("node").alias("label"), tile.alias("tile")
    ).withColumns(comparison_columns)


def _assign_bucket_tiles(
    members: DataFrame,
    roots: DataFrame,
    node_texts: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Assign tiles for buckets that still span multiple components, so that every potential match shares a tile.

    A bucket's largest component (``core``) needs no internal comparisons, so its blocks are paired only with the blocks
    of the remaining nodes.
    """
    label = coalesce("root", "node").alias("label")
    labeled_members = members.join(roots, "node", "left").select(
        "node", label, "share", "band", "bucket"
    )
    member_blocks = assign_member_blocks(
        labeled_members,
        node_texts,
        settings.shingle_words,
        settings.threshold - _EPSILON,
    )

    in_core = col("label") == col("core")
    n_core = col("n_core")
    n_rest = col("n_rest")
    block_id = when(in_core, n_rest + hash_to_block("node", n_core)).otherwise(
        hash_to_block("node", n_rest)
    )
    paired_block_ids = sequence(
        lit(0), when(in_core, n_rest).otherwise(n_rest + n_core) - 1
    )
    tile_assignments = member_blocks.withColumn("other", explode(paired_block_ids))
    return tile_assignments.select(
        "node",
        "label",
        xxhash64("bucket", least(block_id, "other"), greatest(block_id, "other")).alias(
            "tile"
        ),
        "band",
        (block_id <= col("other")).alias("seeks"),
        (block_id >= col("other")).alias("is_sought"),
    )


def _merge_tile_components(
    batch: pa.RecordBatch, settings: MinHashSettings
) -> pa.RecordBatch:
    """Merge matching components within each tile and return edges from each merged label to its component's smallest."""
    tiles, labels, bands, is_probe, is_target = columns_to_numpy(
        batch, "tile", "label", "band", "seeks", "is_sought"
    )
    keys = batch["bands"].flatten().to_numpy().reshape(len(batch), -1)
    shingles = WeightedShingles(batch["text"], settings.shingle_words)
    min_similarity = settings.threshold - _EPSILON
    roots = labels.copy()
    is_pending = is_target.copy()

    for start, stop in pairwise(run_offsets(tiles).tolist()):
        tile_roots = roots[start:stop]
        for row in start + np.flatnonzero(is_probe[start:stop]):
            is_pending[row] = False
            candidates = start + np.flatnonzero(
                is_pending[start:stop] & (tile_roots != roots[row])
            )
            band_matches = keys[candidates] == keys[row]
            # A pair can collide in many buckets, so verify it only in the first matching band.
            candidates = candidates[
                (
                    band_matches.any(axis=1)
                    if bands[row] == ANY_BAND
                    else band_matches.argmax(axis=1) == bands[row]
                )
            ]
            if len(candidates):
                for candidate in candidates[
                    shingles.upper_bounds(row, candidates) >= min_similarity
                ]:
                    min_root, max_root = sorted((roots[row], roots[candidate]))
                    if (
                        min_root != max_root
                        and shingles.similarity(row, candidate) >= min_similarity
                    ):
                        tile_roots[tile_roots == max_root] = min_root
    return pa.record_batch({"node": labels, "root": roots}).filter(roots != labels)


def _links(
    seats: DataFrame, node_texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    tiles = repartition_for_fan_out(
        seats.join(node_texts, "node"), "tile"
    ).sortWithinPartitions("tile")
    return tiles.mapInArrow(
        lambda batches: (
            _merge_tile_components(batch, settings)
            for batch in align_batches_by_key(iter_text_slices(batches), "tile")
        ),
        "node long, root long",
    )


def _cluster_texts(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the distinct texts, each with its cluster ``label``."""
    texts = _distinct_texts(docs, settings)
    members = _bucket_members(texts)
    colliding_nodes = materialize(
        texts.join(members.select("node").distinct(), "node").select(
            "doc", "node", "bands"
        )
    )
    keyed_docs = docs.select(document_key().alias("doc"), "text")
    candidate_docs = semi_join_keys(
        keyed_docs, xxhash64("doc"), colliding_nodes.select(xxhash64("doc"))
    ).dropDuplicates(["doc"])
    node_texts = materialize(candidate_docs.join(colliding_nodes, "doc").drop("doc"))

    roots = connected_components(
        _links(_assign_family_tiles(members), node_texts, settings)
    )
    second_pass_edges = materialize(
        _links(
            _assign_bucket_tiles(members, roots, node_texts, settings),
            node_texts,
            settings,
        )
    )
    if not second_pass_edges.isEmpty():
        roots = connected_components(roots.union(second_pass_edges))
    label = coalesce("root", "node").alias("label")
    return texts.join(roots, "node", "left").select("digest", "doc", "n_rows", label)


def _summarize_clusters(texts: DataFrame) -> DataFrame:
    """Return a ``class`` struct per ``label`` with the cluster's ``first`` document and ``size`` in rows."""
    summary = struct(F.min("doc").alias("first"), F.sum("n_rows").alias("size"))
    return texts.groupBy("label").agg(summary.alias("class"))


def _map_digests_to_clusters(texts: DataFrame) -> DataFrame:
    return join_skewed_aggregate(texts, _summarize_clusters(texts), "label").select(
        "digest", "class"
    )


def assign_near_duplicate_clusters(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Add ``class_id`` (the cluster's smallest ``doc_id``), ``class_size`` (its row count) and ``kept`` to each row.

    ``kept`` is true for the first document of each cluster, including any duplicates of that row. Null ids sort first,
    and texts that share an id are ordered by hash. Null text is treated as empty. A text without words clusters only
    with its exact duplicates, and a text shorter than one shingle only with texts that have the same words.

    Texts are never truncated, and empty input produces empty output. Existing columns with the same name as an output
    column are overwritten; all other columns are preserved.
    """
    clusters = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _map_digests_to_clusters(_cluster_texts(docs, settings)),
    )
    doc_key_col = unique_column_name(docs, "doc")

    def build_cluster_columns(cluster: Column) -> Column:
        first_doc = cluster["first"]
        is_kept = cluster["first"] == col(doc_key_col)
        return struct(
            first_doc["doc_id"].alias("class_id"),
            cluster["size"].alias("class_size"),
            is_kept.alias("kept"),
        )

    # Compute the key before the join so that ``text`` is shuffled only if the caller uses it downstream.
    return join_lookup(
        docs.withColumn(doc_key_col, document_key()),
        _text_digest(),
        clusters,
        build_cluster_columns,
    ).drop(doc_key_col)


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep exactly one row per cluster of :func:`assign_near_duplicate_clusters`: its first document, unchanged."""
    clusters = materialize_with_cleanup(
        docs.sparkSession, lambda: _summarize_clusters(_cluster_texts(docs, settings))
    )
    keyed_docs = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    deduplicated_docs = top_k_per_group(
        keyed_docs, 1, ["doc"], [to_json(col("row").dropFields("text"))]
    )
    return deduplicated_docs.join(
        clusters.select(col("class.first").alias("doc")), "doc"
    ).select("row.*")
