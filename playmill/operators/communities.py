"""Partition a sparse matrix into blocks that co-locate rows with shared columns, and columns with shared rows.

Label propagation (Raghavan et al., 2007) alternately assigns rows and columns the most common label among their
neighbors. That yields communities far smaller than a block, so each is then merged hierarchically with its nearest
community (Bateni et al., 2017). Hubs, the columns that belong to no community, are grouped together so that a row's
hubs span few blocks.

Each axis is sorted by its community hierarchy and split into blocks with equal numbers of entries, so the blocks are
balanced regardless of the labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    zeroifnull,
)

from playmill.operators.partitioning import join_skewed_aggregate
from playmill.operators.ranking import with_preceding_aggregates
from playmill.scratch import checkpoint, checkpoint_and_release, delete_checkpoint

_PROPAGATION_ROUNDS = 3
_HIERARCHY_LEVELS = 6
# A column is a hub if less than this fraction of its neighbors voted for its label.
_HUB_FRACTION = 1 / 8
# Votes are scaled to integers so that labels do not depend on summation order.
_VOTE_SCALE = 1 << 20


def assign_community_blocks(cells: DataFrame, n_blocks: int, longest: int) -> DataFrame:
    """Add zero-based block ids ``row_home`` and ``column_home`` to a materialized table of ``row, column`` entries.

    A row or column with more than ``longest`` entries gets a null block id.
    """
    rows, columns = _propagate_labels(cells)
    is_hub = col("votes") < _HUB_FRACTION * col("length")
    paths = _build_community_hierarchy(cells, rows, columns.filter(~is_hub), n_blocks)
    for side, nodes, hub_flag in (
        ("row", rows, lit(False)),
        ("column", columns, is_hub),
    ):
        nodes = join_skewed_aggregate(
            nodes.filter(col("length") <= longest), paths, "label", "left"
        )
        cells = join_skewed_aggregate(
            cells,
            _pack_into_blocks(nodes.withColumn("is_apart", hub_flag), side, n_blocks),
            side,
            "left",
        )
    with_blocks = checkpoint(cells)
    for intermediate in (rows, columns, paths):
        delete_checkpoint(intermediate)
    return with_blocks


def _column_vote_weight() -> Column:
    """Weight a column's vote by its inverse degree, since a very popular item says little about any one user."""
    return ceil(_VOTE_SCALE / col("length"))


def _propagate_labels(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows and the columns, each with its ``label``, that label's ``votes`` and its degree (``length``)."""
    columns = cells.groupBy("column").agg(
        F.min(F.hash("row")).alias("label"), count("*").alias("length")
    )
    steps = [_update_labels(cells, "row", columns, _column_vote_weight())]
    for _ in range(_PROPAGATION_ROUNDS - 1):
        steps.append(_update_labels(cells, "column", steps[-1], lit(1)))
        steps.append(_update_labels(cells, "row", steps[-1], _column_vote_weight()))
    for intermediate in steps[:-2]:
        delete_checkpoint(intermediate)
    return steps[-1], steps[-2]


def _update_labels(
    cells: DataFrame, side: str, neighbors: DataFrame, weight: Column
) -> DataFrame:
    """Assign each node of ``side`` the label with the most votes from its neighbors; ties go to the smaller label."""
    other_side = neighbors.columns[0]
    votes = join_skewed_aggregate(
        cells.select(side, other_side),
        neighbors.select(other_side, "label", weight.alias("vote")),
        other_side,
    )
    vote_totals = votes.groupBy(side, "label").agg(
        F.sum("vote").alias("votes"), count("*").alias("length")
    )
    top_label = F.min(struct(-col("votes"), "label"))["label"].alias("label")
    nodes = vote_totals.groupBy(side).agg(
        top_label, F.max("votes").alias("votes"), F.sum("length").alias("length")
    )
    return checkpoint_and_release(nodes)


def _build_community_hierarchy(
    cells: DataFrame, rows: DataFrame, columns: DataFrame, n_blocks: int
) -> DataFrame:
    """Return each ``label`` with its ``path`` through the hierarchy, from the top-level community down to its own."""
    labels = rows.select("label").union(columns.select("label")).distinct()
    paths = labels.withColumn("path", array("label"))
    checkpoints = []
    column_labels = columns.select(
        "column", col("label").alias("other"), _column_vote_weight().alias("votes")
    )
    links = join_skewed_aggregate(
        cells.select("row", "column"), column_labels, "column"
    )
    links = join_skewed_aggregate(links, rows.select("row", "label"), "row")
    for _ in range(_HIERARCHY_LEVELS):
        if labels.count() <= n_blocks:
            break
        links = _sum_inter_community_votes(links)
        closest = _closest(links)
        parents = _find_parent_labels(closest)
        checkpoints += [links, closest]
        for endpoint in ("label", "other"):
            links = (
                join_skewed_aggregate(links, parents.toDF(endpoint, "parent"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("parent", endpoint)
            )
        with_parents = join_skewed_aggregate(
            paths.withColumn("top", col("path")[0]),
            parents.toDF("top", "parent"),
            "top",
            "left",
        )
        paths = with_parents.select(
            "label", array_prepend("path", coalesce("parent", "top")).alias("path")
        )
        labels = parents.select("parent").distinct()
    paths = checkpoint_and_release(paths)
    for intermediate in checkpoints:
        delete_checkpoint(intermediate)
    return paths


def _sum_inter_community_votes(links: DataFrame) -> DataFrame:
    """Sum the ``votes`` of the links between each unordered pair of distinct communities ``label`` and ``other``."""
    pair = least("label", "other").alias("low"), greatest("label", "other").alias(
        "high"
    )
    totals = (
        links.filter(col("label") != col("other")).groupBy(*pair).agg(F.sum("votes"))
    )
    return checkpoint_and_release(totals.toDF("label", "other", "votes"))


def _closest(links: DataFrame) -> DataFrame:
    """Return each linked ``label`` with its nearest community, ``next``.

    Votes are normalized by the square root of the neighbor's total; otherwise all would pick the most connected one.
    """
    symmetric = links.union(links.select("other", "label", "votes"))
    with_totals = join_skewed_aggregate(
        symmetric,
        symmetric.groupBy("other").agg(F.sum("votes").alias("total")),
        "other",
    )
    closest = F.max(struct(col("votes") / sqrt("total"), "other"))["other"]
    return checkpoint_and_release(
        with_totals.groupBy("label").agg(closest.alias("next"))
    )


def _find_parent_labels(closest: DataFrame) -> DataFrame:
    """Return each ``label`` with its ``parent``, found by following its nearest-neighbor chain.

    Chains end in a pair of mutual nearest neighbors; a long chain is merged in segments.
    """
    chains = closest.withColumn("parent", least("label", "next"))
    for _ in range(2):
        next_hop = join_skewed_aggregate(
            chains.drop("parent"), chains.toDF("next", "beyond", "parent"), "next"
        )
        chains = next_hop.selectExpr("label", "beyond next", "parent")
    # Checkpoint to get real size statistics. Spark's estimates multiply at every join and would overwhelm the planner.
    return checkpoint(chains.drop("next"))


def _pack_into_blocks(nodes: DataFrame, side: str, n_blocks: int) -> DataFrame:
    n_entries = nodes.agg(F.sum("length")).first()[0] or 1
    with_offsets = with_preceding_aggregates(
        nodes, [], ["is_apart", "path", side], {"before": (F.sum, col("length"))}
    )
    return with_offsets.select(
        side,
        floor(zeroifnull("before") * n_blocks / n_entries)
        .cast("int")
        .alias(f"{side}_home"),
    )
