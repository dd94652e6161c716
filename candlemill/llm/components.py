"""Connected components: distributed on Spark for any graph size, or in memory within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.corpus import settle
from candlemill.operators.skew import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    Edges point to their smaller endpoint. Each iteration applies pointer jumping: a node's edge to
    its minimum parent moves to that parent's minimum parent, and its other edges are reattached
    between the parents. The edge count never grows and path lengths halve until only stars remain.
    Each iteration is checkpointed to the shared directory, and joins are salted to handle skew
    from high-degree nodes.

    Args:
        edges: Two non-null node id columns. Direction, duplicates and self-loops are ignored.
    """
    node, parent = F.col("node"), F.col("parent")
    edges = _orient_edges(edges, *map(F.col, edges.columns))
    while not _is_star_forest(edges):
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
        grandparents = min_parents.select(
            node.alias("parent"), F.col("least").alias("grandparent")
        )
        joined = salted_join(edges, min_parents, ["node"], row_id="parent")
        joined = salted_join(joined, grandparents, ["parent"], "left", "node")
        src = F.when(parent == F.col("least"), node).otherwise(F.col("least"))
        dst = F.coalesce("grandparent", "parent")
        edges = _orient_edges(joined, src, dst)
    return edges.select("node", parent.alias("root"))


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    return settle(df.filter(src != dst).select(*endpoints).distinct(), "links")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    as_child = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down"))
    as_parent = edges.select("parent", F.lit(0), F.lit(1))
    role_count = (F.sum("up") + F.max("down")).alias("ties")
    return (
        as_child.union(as_parent)
        .groupBy("node")
        .agg(role_count)
        .filter("ties > 1")
        .count()
        == 0
    )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges by union-find and return the new roots, the minimum node of each component."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return roots
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
