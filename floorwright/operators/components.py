"""Connected components using alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the length of the longest path, and the edge count never exceeds that of the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwright.operators.skew import salted_join
from floorwright.workspace import materialize


def link_to_min_node(df: DataFrame, keys: list[str], node_col: str) -> DataFrame:
    """Build an edge from each node to the minimum node with the same ``keys``, avoiding an edge for every pair."""
    min_nodes = df.groupBy(keys).agg(F.min(node_col).alias("low"))
    return _select_edges(
        salted_join(df, min_nodes, keys, spread_by=node_col), node_col, "low"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component, given edges from ``high`` to ``low``.

    Root nodes have no row of their own.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _select_edges(df: DataFrame, high_col: str, low_col: str) -> DataFrame:
    return df.filter(F.col(high_col) != F.col(low_col)).select(
        F.col(high_col).alias("high"), F.col(low_col).alias("low")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], "left", spread_by="high")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    neighbour_edges = _select_edges(
        salted_join(edges, min_neighbours, ["high"], spread_by="low"), "low", "least"
    )
    return neighbour_edges.union(
        _select_edges(min_neighbours, "high", "least")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("end").alias("first_end")
    )
    return degrees.filter((F.col("first_end") == 0) & (F.col("degree") > 1)).isEmpty()
