"""Link dense clusters of near-duplicate vectors without pairwise comparison.

By the triangle inequality, all vectors within half the threshold angle of a centroid meet the threshold
with each other. Such a dense core needs one row per member instead of a quadratic number of comparisons.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm.arrays import to_matrix
from claimwright.llm.tasks import group_batches_by, map_batches
from claimwright.operators.frames import alias_columns, create_small_df
from claimwright.operators.joins import join_lookup
from claimwright.sources.scratch import materialize

# Maximum number of centroids collected to the driver. Further clusters fall back to tiled pairwise comparison.
MAX_CENTROIDS = 256

_MEMBER_SCHEMA = "node long, copies long, core int"
_ROUNDING_MARGIN = 1e-9


def unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """Return the L2-normalised ``vector`` of each row in double precision."""
    vectors = to_matrix(batch["vector"].cast(pa.list_(pa.float64())))
    # Scale first to avoid overflow or underflow when squaring very large or very small components.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def find_dense_cores(
    nodes: DataFrame, buckets: DataFrame, max_bucket_size: int, threshold: float
) -> DataFrame:
    """Assign a ``core`` to each node that is close to the centroid of an oversized bucket.

    ``buckets`` must contain one ``bucket`` per node.
    """
    oversized = (
        buckets.groupBy("length", "bucket")
        .count()
        .filter(F.col("count") > max_bucket_size)
    )
    top_buckets = oversized.orderBy(F.desc("count"), "length", "bucket").take(
        MAX_CENTROIDS
    )
    if not top_buckets:
        return create_small_df(nodes.sparkSession, [], _MEMBER_SCHEMA)
    core_rows = [(core, row.length, row.bucket) for core, row in enumerate(top_buckets)]
    core_lookup = F.broadcast(
        create_small_df(
            nodes.sparkSession, core_rows, "core int, length int, bucket long"
        )
    )
    vectors = nodes.join(
        buckets.join(core_lookup, ["length", "bucket"]), "node"
    ).select("core", "vector")
    partial_sums = map_batches(
        vectors, _sum_unit_vectors, "core int, axis int, total double"
    ).groupBy("core", "axis")

    directions = defaultdict(list)
    for core, _, total in sorted(partial_sums.sum("total").collect()):
        directions[core].append(total)
    centres = {
        core: np.divide(direction, np.linalg.norm(direction))
        for core, direction in directions.items()
    }
    least_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    return materialize(
        map_batches(
            nodes, partial(_assign_to_centroids, centres, least_cosine), _MEMBER_SCHEMA
        ),
        "cores",
    )


def build_core_edges(members: DataFrame) -> DataFrame:
    """Link each ``node`` to its core's smallest node, ``other``. ``linked_rows`` counts the other members' rows."""
    core_stats = members.groupBy("core").agg(
        *alias_columns(other=F.min("node"), rows=F.sum("copies"))
    )
    return join_lookup(members, core_stats, ["core"]).selectExpr(
        "node", "other", "rows - copies as linked_rows"
    )


def _sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for core, batch in group_batches_by(batches, "core"):
        total = unit_vectors(batch).sum(axis=0)
        yield [np.full(len(total), core), np.arange(len(total)), total]


def _assign_to_centroids(
    centres: dict[int, np.ndarray],
    least_cosine: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    """Assign vectors to a centroid with similarity of at least ``least_cosine``, preferring the largest bucket."""
    for dim, batch in group_batches_by(batches, "length"):
        if cores := [
            core for core, centroid in centres.items() if len(centroid) == dim
        ]:
            is_close = (
                unit_vectors(batch) @ np.column_stack([centres[core] for core in cores])
                >= least_cosine
            )
            is_member = is_close.any(axis=1)
            assigned_cores = np.take(cores, is_close[is_member].argmax(axis=1))
            yield [
                *batch.select(["node", "copies"]).filter(is_member).columns,
                assigned_cores,
            ]
