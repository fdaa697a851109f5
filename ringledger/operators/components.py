"""Compute connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (2014). Chain lengths halve with each iteration, and the number of edges never grows.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, least, posexplode, when

from ringledger.operators.skew import with_group_min
from ringledger.storage import materialize, scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    The input is an undirected edge list with two columns, holding the endpoints in either order.
    """
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = edges.filter(col("high") != col("low"))
    with scratch_folder(edges.sparkSession) as scratch_dir:
        for iteration in count():
            edges = materialize(edges.distinct(), f"{scratch_dir}/{iteration}")
            if _is_star_forest(edges):
                return materialize(edges.toDF("node", "root"))
            edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and all its neighbours."""
    node, neighbour = col("node"), col("other")
    symmetric_edges = edges.toDF("node", "other").union(edges.select("low", "high"))
    edges_with_min = with_group_min(
        symmetric_edges, "node", least(node, neighbour), "smallest", "other"
    )
    return (
        edges_with_min.filter(neighbour > node)
        .select("other", "smallest")
        .toDF("high", "low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = col("low")
    edges_with_min = with_group_min(edges, "high", low, "smallest", "low")
    node_to_link = when(low == col("smallest"), col("high")).otherwise(low)
    return edges_with_min.select(node_to_link, "smallest").toDF("high", "low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
