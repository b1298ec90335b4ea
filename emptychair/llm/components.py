"""Connected components for a distributed edge DataFrame and for small edge lists within a single task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from emptychair.operators.frames import null_safe_join
from emptychair.workspace import store


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component, given edges as two id columns.

    Each iteration reattaches a node's smaller neighbours to the smallest one (its parent) and points the node at its
    grandparent. Path lengths halve, the edge count never grows, and the edges of high-degree nodes are only aggregated
    or looked up.
    """
    id_cols = edges_df.columns
    edges = store(
        edges_df.select(
            greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
        ).filter("node > root")
    )
    changed_edges = edges
    while not changed_edges.isEmpty():
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        with_ancestors = null_safe_join(
            null_safe_join(edges.distinct(), parents, ["node"]),
            parents.toDF("parent", "above"),
            ["parent"],
        )
        updated_edges = store(
            with_ancestors.selectExpr(
                "IF(root = parent, node, root) AS node",
                "coalesce(above, parent) AS root",
                "root != parent OR above IS NOT NULL AS moved",
            )
        )
        edges = updated_edges.drop("moved")
        changed_edges = updated_edges.filter("moved")
    return edges


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given undirected edges between ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
