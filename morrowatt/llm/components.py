"""Local and distributed union-find for computing connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.llm.frames import join_group_summary, store
from morrowatt.workspace import release


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest id in each node's component, given 0-based ids and undirected edges ``src[i]``-``dst[i]``.

    One edge from each node to its root preserves the connectivity of the original graph.
    """
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list, where the root is the smallest node in the component.

    Roots are omitted, so a node without a row is its own root. Each iteration merges a node's parents under the
    smallest, then applies path halving. These are the small-star and large-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): the edge count never grows, and a chain takes O(log n) iterations.
    Only partial min aggregations and joins are used, so no task collects a component. Each iteration is materialised.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    forest = store(oriented_edges.where(F.col("node") != F.col("root")).distinct())
    while not _is_flat(forest):
        previous_forest = forest
        forest = store(_halve_paths(_union_parents(forest)).distinct())
        release(previous_forest)
    return forest


def _is_flat(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    node_occurrences = forest.select("node").unionAll(forest.select("root").distinct())
    return (
        node_occurrences.groupBy("node").count().where(F.col("count") > 1).count() == 0
    )


def _min_parents(forest: DataFrame) -> DataFrame:
    return forest.groupBy("node").agg(F.min("root").alias("smallest"))


def _union_parents(forest: DataFrame) -> DataFrame:
    child_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_group_summary(forest, _min_parents(forest), ["node"])
        .select(child_node, "smallest")
        .toDF("node", "root")
    )


def _halve_paths(forest: DataFrame) -> DataFrame:
    grandparents = _min_parents(forest).withColumnRenamed("node", "root")
    joined = join_group_summary(forest, grandparents, ["root"], "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))
