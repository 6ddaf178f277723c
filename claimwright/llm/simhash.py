"""Near-duplicate detection using SimHash fingerprints bucketed by the anchor points of a covering code.

Two fingerprints within Hamming distance ``d`` differ by at most ``d // 2`` bits in one of their 32-bit halves.
The anchors for each half are the 2^27 codewords of the Hamming code with one free bit, whose covering radius
is 1. The anchor that covers a half is its home anchor. Each fingerprint is replicated to every anchor within
the covering radius plus the per-half threshold, so by the triangle inequality it reaches a home anchor of every
near duplicate. For ``d = 3`` this takes 33 replicas; a single code over all 64 bits would take thousands.

See Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (2014).
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimwright.llm.arrays import offsets_to_segment_ids, concat_ranges
from claimwright.llm.clusters import (
    compute_spanning_edges,
    with_component_id,
    with_root,
)
from claimwright.llm.documents import (
    DOCUMENT_KEY,
    document_id,
    key_columns,
    wrap_with_key,
    text_or_empty,
)
from claimwright.llm.tasks import map_batches, slices_by_weight, make_text_udf
from claimwright.llm.tiles import assign_tiles, repartition_by_tile, iter_tile_batches
from claimwright.llm.words import Words
from claimwright.operators.frames import create_small_df
from claimwright.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TILE_ROWS = 2048

_HALF_BITS = 32
_COVERING_RADIUS = 1
_MAX_COMPARISONS_PER_BATCH = 1 << 20
_TILE_KEYS = ["anchor", "tile"]


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group near-duplicate documents into connected components by SimHash fingerprint.

    Returns one row per input row with ``doc_id``, its 64-bit ``fingerprint``, and ``component_id``, the
    smallest id reachable through pairs of fingerprints within Hamming distance ``max_distance``.

    A fingerprint bit is set if it is set in more than half of the full text's shingle hashes, after ASCII
    lowercasing; ties give 0. A text shorter than ``shingle_words`` words is a single shingle. Null and empty
    texts have fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows with null ids are
    also matched, but ``component_id`` is null only if every id in the group is null. Other columns are
    ignored, and empty input gives an empty result.
    """
    components = with_component_id(
        _fingerprints_with_roots(docs, shingle_words, max_distance, tile_rows), "doc_id"
    )
    return components.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` group, choosing the smallest id and preserving all columns."""
    fingerprints = _fingerprints_with_roots(
        docs, shingle_words, max_distance, TILE_ROWS
    )
    canonical_keys = (
        fingerprints.groupBy("root")
        .agg(F.min(F.struct(*DOCUMENT_KEY)).alias("first"))
        .select("first.*")
    )
    return (
        wrap_with_key(docs)
        .dropDuplicates(DOCUMENT_KEY)
        .join(canonical_keys, DOCUMENT_KEY)
        .select("document.*")
    )


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Build edges (``node``, ``other``) between distinct fingerprints.

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be between 0 and 7")
    tiles = repartition_by_tile(
        assign_tiles(replicate_to_anchors(nodes, max_distance), ["anchor"], tile_rows),
        _TILE_KEYS,
    )
    return map_batches(
        tiles, partial(_compare_at_anchors, max_distance), "node long, other long"
    )


def replicate_to_anchors(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each fingerprint ``node`` to every ``anchor`` near either half, flagging home anchors as ``at_home``.

    A word's syndrome is the XOR of the positions of its set bits, and anchors are the words with syndrome 0.
    Nearby anchors are therefore found by XORing a half with the low-weight bit masks that share its syndrome.
    """
    search_radius = _COVERING_RADIUS + max_distance // 2
    flip_masks = [
        (
            reduce(xor, bits, 0),
            sum(1 << bit for bit in bits),
            n_flips <= _COVERING_RADIUS and 0 not in bits,
        )
        for n_flips in range(search_radius + 1)
        for bits in combinations(range(_HALF_BITS), n_flips)
    ]
    mask_lookup = create_small_df(
        nodes.sparkSession, flip_masks, "syndrome int, flips long, at_home boolean"
    )
    # Set a 33rd bit on the upper half so that anchors from the two halves cannot collide.
    lower = F.col("node").bitwiseAND((1 << _HALF_BITS) - 1)
    upper = F.shiftrightunsigned("node", _HALF_BITS).bitwiseOR(1 << _HALF_BITS)
    halves = nodes.select("node", F.explode(F.array(lower, upper)).alias("half"))
    replicas = halves.withColumn("syndrome", _syndrome(F.col("half"))).join(
        F.broadcast(mask_lookup), "syndrome"
    )
    return replicas.select(
        F.col("half").bitwiseXOR(F.col("flips")).alias("anchor"), "node", "at_home"
    )


def _fingerprints_with_roots(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    fingerprint_udf = make_text_udf(
        docs.sparkSession, partial(_compute_fingerprints, shingle_words), "long"
    )
    fingerprints = materialize(
        docs.select(
            document_id(),
            *key_columns(),
            fingerprint_udf(text_or_empty()).alias("node")
        ),
        "prints",
    )
    # Deduplicate so that identical fingerprints are compared once. Each row then fans out into dozens,
    # so set an explicit partition count to prevent partition coalescing.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = (
        fingerprints.select("node")
        .distinct()
        .repartition(n_partitions, F.xxhash64("node"))
    )
    return with_root(
        fingerprints, build_fingerprint_edges(nodes, max_distance, tile_rows)
    )


def _syndrome(half: Column) -> Column:
    masks = [
        sum(1 << bit for bit in range(_HALF_BITS) if bit >> digit & 1)
        for digit in range(5)
    ]
    return sum(
        F.bit_count(half.bitwiseAND(mask)) % 2 * (1 << digit)
        for digit, mask in enumerate(masks)
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    shingle_widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_widths > 0, words.counts - shingle_widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    content, word_offsets = words.respaced()
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(shingle_widths, shingle_counts)] - 1
    shingles = map(
        content.__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    fingerprints[shingle_counts > 0] = _majority_bits(
        hashes, shingle_counts[shingle_counts > 0]
    )
    return pa.array(fingerprints.view(np.int64))


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each segment of ``hashes``, given segment lengths ``counts``."""
    starts = np.cumsum(counts) - counts
    majority = np.zeros(len(counts), np.uint64)
    for byte_index, byte_values in enumerate(
        hashes.view(np.uint8).reshape(-1, 8).T.copy()
    ):
        for bit in range(8):
            votes = np.add.reduceat(byte_values >> bit & 1, starts, dtype=np.uint32)
            majority |= (votes > counts // 2).astype(np.uint64) << 8 * byte_index + bit
    return majority


def _compare_at_anchors(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Compare each ``at_home`` fingerprint with all others in its tile and yield spanning edges for the matches."""
    for batch, tile_offsets in iter_tile_batches(batches, _TILE_KEYS):
        nodes = batch["node"].to_numpy()
        home_indices = np.flatnonzero(batch["at_home"].to_numpy(zero_copy_only=False))
        tile_ids = offsets_to_segment_ids(tile_offsets)[home_indices]
        sizes = np.diff(tile_offsets)[tile_ids]
        for chunk in slices_by_weight(sizes, _MAX_COMPARISONS_PER_BATCH):
            left = np.repeat(nodes[home_indices[chunk]], sizes[chunk])
            right = nodes[concat_ranges(tile_offsets[tile_ids[chunk]], sizes[chunk])]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            ) & (left != right)
            yield list(compute_spanning_edges(left[is_match], right[is_match]))
