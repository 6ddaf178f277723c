"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of edges never grows, and the number of iterations grows with the logarithm of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.operators.frames import alias_columns
from claimwright.operators.joins import join_lookup
from claimwright.sources.scratch import IterationCheckpoint


def component_roots(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component."""
    directed = pairs.select(
        *alias_columns(high=F.greatest(src_col, dst_col), low=F.least(src_col, dst_col))
    )
    checkpoint = IterationCheckpoint(pairs.sparkSession, "links")
    edges = checkpoint.replace(directed.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint.replace(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest neighbour, if it has a smaller one."""
    joined = join_lookup(
        edges, _smallest_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _smallest_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = smallest, high, low) as high", "smallest as low"
    ).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, is_high)")
    node_status = endpoints.groupBy("node").agg(
        (F.bool_or("is_high") & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
