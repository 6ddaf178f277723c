"""Cluster near duplicates by finding the connected components of a similarity graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.operators.components import component_roots
from claimwright.operators.joins import join_lookup


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and, for each, the smallest node in its connected component.

    Tasks emit this instead of the full edge list because it preserves connectivity with one row per node.
    """
    nodes, node_indices = np.unique(np.concatenate((src, dst)), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parents]


def with_root(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root``: the smallest node reachable from the row's ``node`` via ``edges`` (``node``, ``other``)."""
    joined = join_lookup(df, component_roots(edges, "node", "other"), ["node"])
    return joined.withColumn("root", F.coalesce("root", "node"))


def with_component_id(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``: the minimum id per ``root``. Rows with a null root use their own id."""
    min_ids = (
        df.filter("root is not null")
        .groupBy("root")
        .agg(F.min(id_column).alias("component_id"))
    )
    return join_lookup(df, min_ids, ["root"]).withColumn(
        "component_id", F.coalesce("component_id", id_column)
    )
