"""Connected components: union-find within a task to reduce its edge count, then a distributed pass."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from courtcast.operators.skew import skew_join
from courtcast.sources.scratch import materialize


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the components connected by the edges from `src` to `dst`, updating `roots` in place.

    Nodes are indices into `roots`, which starts as `arange` and maps each node to the smallest node in its
    component. Edges can be discarded once they are added.
    """
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def with_connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Add `leader`, the smallest `member` in each node's component.

    `nodes` has one row per `node`, and each row of `input_edges` connects `node` to `other`. The graph is
    reduced to stars by alternating large-star and small-star steps (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014), which halve long paths and never increase the edge count.
    """
    edges = input_edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    node_roots = materialize(
        nodes.join(edges, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    leaders = node_roots.groupBy("root").agg(F.min("member").alias("leader"))
    return skew_join(node_roots, leaders, ["root"]).drop("root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, has_root, is_root)"
    )
    role_counts = endpoints.groupBy("node").agg(
        expr("sum(has_root) + max(is_root) AS roles")
    )
    return role_counts.filter("roles > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's smallest neighbour, if smaller."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    return skew_join(edges, min_roots, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node, and all its other roots, to its smallest root. A node may have any number of roots."""
    joined = skew_join(edges, _get_min_roots(edges), ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))
