"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of the longest path, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tallyhouse.operators.joins import join_on
from tallyhouse.sources.scratch import materialize


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("child").alias(join_key)).agg(
        F.min("parent").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach the children of each node to that node's minimum parent."""
    joined = join_on(edges, _get_min_parents(edges, "parent"), ["parent"], "left")
    return joined.select("child", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that parent."""
    joined = join_on(edges, _get_min_parents(edges, "child"), ["child"])
    child = when(col("parent") == col("least"), col("child")).otherwise(col("parent"))
    return joined.select(child.alias("child"), col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child appears in exactly one edge, meaning its parent is the root of its component."""
    endpoints = edges.unpivot([], ["child", "parent"], "role", "node")
    nodes = endpoints.groupBy("node").agg(
        bool_or(col("role") == "child").alias("is_child"), count("*").alias("edges")
    )
    return nodes.filter("is_child AND edges > 1").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to the ``root`` (minimum node) of its component."""
    directed_edges = edge_list.select(
        greatest(*edge_list.columns).alias("child"),
        least(*edge_list.columns).alias("parent"),
    )
    edges = materialize(directed_edges.filter("child != parent").distinct())
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
