"""Connected components of a graph given as an edge list of integer node ids.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The iteration count is logarithmic in the length of the longest path,
the edge count never grows, and a node's neighbours are only ever aggregated to their minimum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least

from martwright.operators.joins import join_dimension
from martwright.scratch import IterationCheckpointer


def connected_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node id it is connected to.

    The smallest node of each component is omitted from the ``node`` column.
    """
    edges = pairs.filter(col(left) != col(right)).select(
        greatest(left, right).alias("high"), least(left, right).alias("low")
    )
    checkpointer = IterationCheckpointer(pairs.sparkSession)
    edges = checkpointer.advance(edges.distinct())
    while not _has_converged(edges):
        edges = checkpointer.advance(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_dimension(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    return join_dimension(edges, _min_neighbours(edges), "high").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node is either a root or points to exactly one root."""
    endpoints = edges.unpivot([], ["high", "low"], "side", "node")
    nodes = endpoints.groupBy("node").agg(
        bool_or(col("side") == "high").alias("points_down"), count("*").alias("degree")
    )
    return nodes.filter("points_down AND degree > 1").isEmpty()
