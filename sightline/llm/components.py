"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from sightline.operators.joins import join_lookup
from sightline.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Each iteration makes a node's smallest neighbour its parent, shortcuts to the grandparent, and moves its other
    edges to their endpoints' parents (Liu and Tarjan, "Simple Concurrent Connected Components Algorithms", 2022).
    The edge count never grows and path lengths halve. Each iteration is materialized, so losing an executor
    recomputes only part of one iteration. Edges of high-degree nodes are salted like any other hot key.
    """
    edges = stage(
        _orient_links(edges, *edges.columns).distinct().withColumn("moved", lit(True)),
        "links",
    )
    while edges.filter("moved").count():
        parents = stage(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        with_parent = join_lookup(edges.drop("moved"), parents, "node")
        joined = join_lookup(
            with_parent,
            parents.selectExpr("node AS root", "parent AS above"),
            "root",
            keys_like=edges,
        )
        rewired = joined.selectExpr(
            "if(root = parent, node, parent) AS one",
            "coalesce(above, root) AS other",
            "root != parent OR above IS NOT NULL AS moved",
        )
        deduped = (
            _orient_links(rewired, "one", "other", "moved")
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        edges = stage(deduped, "links")
    return edges.drop("moved")


def spanning_links(edges: np.ndarray) -> np.ndarray:
    """Reduce a task-local edge list to a spanning forest with one (node, root) edge per non-root node."""
    nodes, inverse = np.unique(edges, return_inverse=True)
    endpoints = inverse.reshape(-1, 2)
    parents = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return np.column_stack([nodes, nodes[parents]])[nodes != nodes[parents]]


def _orient_links(edges: DataFrame, src: str, dst: str, *extra_cols: str) -> DataFrame:
    oriented = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root"), *extra_cols
    )
    return oriented.filter("node != root")
