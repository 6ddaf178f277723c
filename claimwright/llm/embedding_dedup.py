"""Detect near-duplicate embeddings, using binary codes to prune pairs before exact cosine comparison.

1. Identical vectors are deduplicated into one node. Each node's code and correction factor are materialized.
2. Random-hyperplane LSH bands assign the codes, without their vectors, to buckets. Larger tables use longer
   bands to keep buckets small, and more bands to keep the false negative rate constant.
3. Within a bucket, confidence bounds on the estimated similarity prune nearly all pairs. Full vectors are
   joined back only for the nodes in the remaining candidate pairs.
4. Each candidate pair's exact cosine similarity is computed in the first band where it collides. Tasks emit
   one row per linked node rather than per pair, regardless of the size of a near-duplicate cluster.

The dense core of an oversized bucket is linked without pairwise comparison; see ``crowds``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm.arrays import from_strings, to_lists, to_matrix, to_strings
from claimwright.llm.clusters import (
    compute_spanning_edges,
    with_component_id,
    with_root,
)
from claimwright.llm.crowds import build_core_edges, find_dense_cores, unit_vectors
from claimwright.llm.rotated_codes import Codes, encode, may_reach_threshold
from claimwright.llm.tasks import group_batches_by, map_batches, slices_by_weight
from claimwright.llm.tiles import assign_tiles, repartition_by_tile, iter_tile_batches
from claimwright.operators.frames import union_by_name
from claimwright.operators.joins import join_lookup
from claimwright.sources.scratch import materialize

_BUCKET_KEY = ["length", "band", "bucket"]
_TILE_KEY = [*_BUCKET_KEY, "tile"]
_CODE_COLUMNS = ["signs", "factor", "levels", "lowest", "step"]
_CODE_SCHEMA = "node long, length int, buckets array<long>, signs binary, factor float, levels binary, lowest float, step float"
_CANDIDATE_SCHEMA = "length int, band int, bucket long, tile long, side byte, node long"
_EDGE_SCHEMA = "node long, other long, linked_rows long"
_VECTOR_ELEMENTS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity threshold and partitioning settings for the cosine search.

    A pair at the ``threshold`` is missed with probability at most ``miss_rate``, and more similar pairs far less
    often. Buckets hold about ``bucket_rows`` vectors and are split into tiles when they exceed ``tile_rows``.
    """

    threshold: float = 0.95
    miss_rate: float = 1e-5
    bucket_rows: int = 128
    tile_rows: int = 1024
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    def bands(self, num_vectors: int) -> tuple[int, int]:
        """Return the band count and bits per band. LSH and the confidence bounds each get half of ``miss_rate``."""
        bits = max(2, (num_vectors // self.bucket_rows).bit_length())
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        return (
            math.ceil(math.log(self.miss_rate / 2) / math.log1p(-collision_prob)),
            bits,
        )


def cluster_embeddings(
    embeddings: DataFrame, search: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) whose double-precision cosine similarity meets the threshold.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest reachable id, including its own) and ``kept`` (whether the two ids match).

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are
    vectors of different dimensions. Identical vectors and duplicate rows are linked to each other.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty
    input produces an empty result.
    """
    vector = F.col("embedding")
    digest = F.when(
        _is_finite_nonzero(vector),
        F.struct(F.xxhash64(vector), F.xxhash64(F.size(vector), vector)),
    )
    hashed = embeddings.select(
        F.col("vec_id").cast("long"), vector.alias("vector"), digest.alias("digest")
    )
    distinct_vectors = (
        hashed.filter("digest is not null")
        .groupBy("digest")
        .agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
    )
    nodes = materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    edges = materialize(_build_similarity_edges(nodes, search), "links")

    degrees = edges.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
    node_stats = join_lookup(nodes.drop("vector"), degrees, ["node"])
    clustered = with_component_id(
        with_root(join_lookup(hashed.drop("vector"), node_stats, ["digest"]), edges),
        "vec_id",
    )
    return clustered.selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(linked_rows, 0) as n_links",
        "component_id",
        "vec_id <=> component_id as kept",
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _build_similarity_edges(nodes: DataFrame, search: CosineSearchConfig) -> DataFrame:
    """Return spanning edges (``node``, ``other``), each with a partial ``linked_rows`` count for ``node``."""
    # Each row explodes into one row per band, so even a small file benefits from many partitions.
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encode_fn = partial(_encode_vectors, search, *search.bands(nodes.count()))
    vectors = nodes.select("node", "vector", "copies", F.size("vector").alias("length"))
    codes = materialize(
        map_batches(vectors, encode_fn, _CODE_SCHEMA).repartition(
            num_partitions, "node"
        ),
        "codes",
    )
    first_band_buckets = codes.select(
        "node", "length", F.col("buckets")[0].alias("bucket")
    )
    cores = find_dense_cores(
        vectors, first_band_buckets, search.tile_rows, search.threshold
    )
    codes = codes.join(cores.drop("copies"), "node", "left")

    exploded = codes.select(
        "node",
        "length",
        "core",
        *_CODE_COLUMNS,
        F.posexplode("buckets").alias("band", "bucket")
    )
    tiles = repartition_by_tile(
        assign_tiles(exploded, _BUCKET_KEY, search.tile_rows, clique="core"), _TILE_KEY
    )
    candidates = map_batches(
        tiles, partial(_filter_candidates, search), _CANDIDATE_SCHEMA
    )
    candidate_vectors = join_lookup(
        candidates, vectors.join(codes, "node").drop("length"), ["node"], "inner"
    )
    return union_by_name(
        [
            map_batches(
                repartition_by_tile(candidate_vectors, _TILE_KEY),
                partial(_verify_candidates, search),
                _EDGE_SCHEMA,
            ),
            build_core_edges(cores),
        ]
    )


def _encode_vectors(
    search: CosineSearchConfig, bands: int, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for dim, group in group_batches_by(batches, "length"):
        hyperplanes = np.random.default_rng([search.seed, dim, bits]).standard_normal(
            (dim, bands * bits)
        )
        for chunk in slices_by_weight(
            np.full(len(group), dim + bands * bits), _VECTOR_ELEMENTS_PER_BATCH
        ):
            batch = group[chunk]
            unit_vecs = unit_vectors(batch)
            buckets = (unit_vecs @ hyperplanes > 0).reshape(-1, bands, bits) @ (
                1 << np.arange(bits)
            )
            yield [
                batch["node"],
                batch["length"],
                to_lists(buckets),
                *_codes_to_columns(encode(unit_vecs, search.seed)),
            ]


def _filter_candidates(
    search: CosineSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Keep the rows of each tile that belong to at least one candidate pair after code-based pruning."""
    for batch, offsets in iter_tile_batches(batches, _TILE_KEY):
        is_candidate = np.zeros(len(batch), bool)
        for start, tile in _iter_multi_row_tiles(batch, offsets):
            left, right, pair_mask = _find_candidate_pairs(search, tile)
            is_candidate[start + left[pair_mask.any(axis=1)]] = is_candidate[
                start + right[pair_mask.any(axis=0)]
            ] = True
        yield batch.select([*_TILE_KEY, "side", "node"]).filter(is_candidate).columns


def _verify_candidates(
    search: CosineSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch, offsets in iter_tile_batches(batches, _TILE_KEY):
        edges = [
            _compute_exact_edges(search, tile)
            for _, tile in _iter_multi_row_tiles(batch, offsets)
        ]
        if edges:
            yield list(np.hstack(edges))


def _compute_exact_edges(
    search: CosineSearchConfig, tile: pa.RecordBatch
) -> np.ndarray:
    left, right, pair_mask = _find_candidate_pairs(search, tile)
    for prev_buckets in to_matrix(tile["buckets"]).T[: tile["band"][0].as_py()]:
        pair_mask &= prev_buckets[left, None] != prev_buckets[None, right]
        if not pair_mask.any():
            return np.zeros((3, 0), np.int64)
    left_idx, right_idx = np.nonzero(pair_mask)
    src = left[left_idx]
    dst = right[right_idx]
    unit_vecs = unit_vectors(tile)
    is_match = np.zeros(len(src), bool)
    for chunk in slices_by_weight(
        np.full(len(src), unit_vecs.shape[1]), _VECTOR_ELEMENTS_PER_BATCH
    ):
        is_match[chunk] = (
            np.einsum("ij,ij->i", unit_vecs[src[chunk]], unit_vecs[dst[chunk]])
            >= search.threshold
        )

    src = src[is_match]
    dst = dst[is_match]
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    degrees_by_node = degrees[np.argsort(nodes)].astype(np.int64)
    return np.vstack(
        (
            *compute_spanning_edges(nodes[src], nodes[dst]),
            degrees_by_node[degrees_by_node > 0],
        )
    )


def _find_candidate_pairs(
    search: CosineSearchConfig, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile's left and right row indices, and a mask of the pairs that need an exact comparison."""
    sides = tile["side"].to_numpy()
    nodes = tile["node"].to_numpy()
    codes = _codes_from_rows(tile)
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    pair_mask = may_reach_threshold(
        codes[left], codes[right], search.threshold, search.miss_rate / 2
    )
    cores = tile["core"].fill_null(-1).to_numpy()
    pair_mask &= (cores[left, None] != cores[None, right]) | (cores[left, None] < 0)
    if not sides.any():
        pair_mask &= nodes[:, None] < nodes[None, :]
    return left, right, pair_mask


def _iter_multi_row_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (start offset, tile) for each tile with more than one row."""
    for tile_idx in np.flatnonzero(np.diff(offsets) > 1):
        yield offsets[tile_idx], batch[offsets[tile_idx] : offsets[tile_idx + 1]]


def _codes_to_columns(codes: Codes) -> list:
    def to_binary_array(byte_matrix: np.ndarray) -> pa.Array:
        return to_strings(
            byte_matrix.ravel(),
            np.arange(len(byte_matrix) + 1) * byte_matrix.shape[1],
            pa.binary(),
        )

    return [
        to_binary_array(codes.signs),
        codes.factor,
        to_binary_array(codes.levels),
        codes.lowest,
        codes.step,
    ]


def _codes_from_rows(batch: pa.RecordBatch) -> Codes:
    signs, levels = (
        from_strings(batch[name])[0].reshape(len(batch), -1)
        for name in ("signs", "levels")
    )
    factor, lowest, step = (
        batch[name].to_numpy() for name in ("factor", "lowest", "step")
    )
    return Codes(signs, factor, levels, lowest, step)
