"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter, and the
number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.operators.skew import salted_join
from lowtide.session import checkpointed


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the smallest node in its component as ``root``.

    Root nodes have no row of their own.
    """
    endpoints = [
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("other"),
    ]
    edges = checkpointed(_drop_self_loops(edges.select(*endpoints)))
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(checkpointed(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(edges.union(edges.select("other", "node")))
    larger_neighbours = neighbours.filter(F.col("other") > F.col("node"))
    return _drop_self_loops(
        larger_neighbours.select("other", "least").toDF("node", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_edges = _with_min_neighbour(edges).select(
        F.explode(F.array("node", "other")), "least"
    )
    return _drop_self_loops(new_edges.toDF("node", "other"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("other"), "node").alias("least")
    )
    return salted_join(edges, min_neighbours, ["node"], "other")


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("other")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("other", F.lit(False))
    )
    node_flags = endpoints.groupBy("node").agg(
        (F.bool_or("points") & (F.count("*") > 1)).alias("is_tangled")
    )
    return node_flags.filter("is_tangled").isEmpty()
