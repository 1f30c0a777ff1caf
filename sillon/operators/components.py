"""Connected components by alternating large-star and small-star steps.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014. The edge count never grows, and a chain of n nodes takes about log n iterations.
Neighbours are never collected into a list: each step is an aggregation and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.operators.keys import join_per_key_aggregate
from sillon.sources.folders import materialize


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its parent to that parent's minimum parent, if it has one."""
    min_parents = _min_parents(edges).withColumnRenamed("node", "parent")
    return join_per_key_aggregate(edges, min_parents, ["parent"]).select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = join_per_key_aggregate(edges, _min_parents(edges), ["node"], "inner")
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, is_parent)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("parents") + F.max("is_parent")).alias("roles")
    )
    return role_counts.where(F.col("roles") > 1).isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list of any orderable type.

    Returns ``node, component``, where the component id is its smallest node. That node is omitted
    from the result, as are isolated nodes: a node with no row is its own component id.
    """
    src, dst = input_edges.columns
    edges = materialize(
        input_edges.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")
