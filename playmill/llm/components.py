"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from playmill.llm.frames import materialize
from playmill.operators.partitioning import join_skewed_aggregate


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    The smallest node itself has no output row. No step collects all of a node's edges in one task, so high-degree
    nodes are safe.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("n_links")
    )
    return not degrees.filter((col("points") == 1) & (col("n_links") > 1)).count()


def _min_root_per_node(edges: DataFrame, key_name: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key_name)).agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest root of its current root, if there is one."""
    joined = join_skewed_aggregate(
        edges, _min_root_per_node(edges, "root"), "root", "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's edge to its smallest root, and connect its other roots to that root."""
    joined = join_skewed_aggregate(edges, _min_root_per_node(edges, "node"), "node")
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(source.alias("node"), col("lowest").alias("root"))
