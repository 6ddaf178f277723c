import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from claimwright.llm.embedding_dedup import CosineSearchConfig, cluster_embeddings
from claimwright.llm.rotated_codes import encode, estimate_cosines, may_reach_threshold
from claimwright.llm.tiles import assign_tiles
from tests.llm.corpora import (
    find_connected_components,
    smallest_id,
    table,
    collect_row_counts,
)

SCHEMA = "vec_id long, embedding array<float>"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(rows, threshold=0.95):
    valid_mask = [
        bool(vector)
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
        for _, vector in rows
    ]
    unit_vectors = [
        l2_normalise(np.float32(vector).astype(float)) if is_valid else None
        for (_, vector), is_valid in zip(rows, valid_mask)
    ]

    def has_edge(i, j):
        comparable = (
            valid_mask[i]
            and valid_mask[j]
            and len(unit_vectors[i]) == len(unit_vectors[j])
        )
        return comparable and unit_vectors[i] @ unit_vectors[j] >= threshold

    expected = Counter()
    for i, component in enumerate(find_connected_components(len(rows), has_edge)):
        component_id = smallest_id(rows[member][0] for member in component)
        degree = sum(bool(has_edge(i, j)) for j in component - {i})
        expected[rows[i][0], degree, component_id, rows[i][0] == component_id] += 1
    return expected


@pytest.mark.parametrize(
    "search", [CosineSearchConfig(), CosineSearchConfig(bucket_rows=2, tile_rows=16)]
)
def test_finds_all_similar_pairs_and_none_below_threshold(spark, search):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalise(rng.standard_normal((150, 64)))
    cluster = make_vectors_at_cosine(rng, np.tile(base_vectors[0], (200, 1)), 0.975)
    chain = [base_vectors[1]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.96))
    near_threshold = [
        3 * make_vectors_at_cosine(rng, base_vectors, 0.9501),
        make_vectors_at_cosine(rng, base_vectors[:50], 0.9499),
    ]
    rows = list(
        enumerate(
            rng.permutation(
                np.vstack([base_vectors, cluster, cluster[:9], chain, *near_threshold])
            ).tolist()
        )
    )
    assert collect_row_counts(
        cluster_embeddings(table(spark, rows, SCHEMA), search)
    ) == brute_force_duplicates(rows)


def test_dense_clusters_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base_vectors = l2_normalise(rng.standard_normal((300, 64)))
    second_centre = make_vectors_at_cosine(rng, base_vectors[0], 0.96)
    cluster_specs = [
        (base_vectors[0], 0.995, 150),
        (base_vectors[0], 0.9875, 30),
        (base_vectors[0], 0.96, 30),
        (second_centre, 0.999, 60),
    ]
    clusters = [
        make_vectors_at_cosine(rng, np.tile(centre, (size, 1)), cosine)
        for centre, cosine, size in cluster_specs
    ]
    rows = list(
        enumerate(
            rng.permutation(
                np.vstack([base_vectors, *clusters, clusters[0][:20]])
            ).tolist()
        )
    )
    search = CosineSearchConfig(bucket_rows=4, tile_rows=20)
    assert collect_row_counts(
        cluster_embeddings(table(spark, rows, SCHEMA), search)
    ) == brute_force_duplicates(rows)


def test_tiles_cover_each_pair_once_and_skip_intra_clique_pairs(spark):
    entries_df = spark.range(400).selectExpr(
        "id as node", "0 as bucket", "if(id < 15, null, int(id < 390)) as core"
    )
    tiles = defaultdict(list)
    for row in assign_tiles(entries_df, ["bucket"], 20, clique="core").collect():
        tiles[row.tile].append(row)
    pairs = (
        pair
        for rows in tiles.values()
        for pair in combinations(sorted(rows, key=lambda row: row.node), 2)
    )
    pair_counts = Counter(
        (left.node, right.node) for left, right in pairs if left.side + right.side == 0
    )
    assert pair_counts == Counter(
        pair
        for pair in combinations(range(400), 2)
        if pair[0] < 15 or pair[0] < 390 <= pair[1]
    )
    assert len(tiles) < 50 and max(map(len, tiles.values())) < 60


def test_edge_case_rows(spark):
    vectors = 2 * [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    vectors += [
        [1.0],
        [2.0],
        [-1.0],
        [1.0, 0.0],
        [1.0, -0.0],
        [1.0, 0.01],
        [1.0, 0.0, 0.0],
    ]
    vectors += [[3e38, 3e38], [1e-44, 1e-44]]
    vectors += [[1.0] * 700, [1.0] * 699 + [0.0]]
    rows = [*enumerate(vectors), (50, [5.0, -9.0]), (50, [5.0, -9.0])]
    rows += [(None, [5.0, -9.1]), (None, [-4.0, -9.0]), (None, None)]
    assert collect_row_counts(
        cluster_embeddings(table(spark, rows, SCHEMA))
    ) == brute_force_duplicates(rows)


def test_empty_table(spark):
    assert cluster_embeddings(table(spark, [], SCHEMA)).count() == 0


def test_estimates_are_unbiased_over_rotations():
    rng = np.random.default_rng(2)
    base_vectors = l2_normalise(rng.standard_normal((1, 40)))
    query_vectors = np.vstack(
        [
            make_vectors_at_cosine(rng, base_vectors, cosine)
            for cosine in (-0.3, 0.5, 0.95)
        ]
    )
    estimates = [
        estimate_cosines(encode(base_vectors, seed), encode(query_vectors, seed))[0]
        for seed in range(1500)
    ]
    assert np.mean(estimates, axis=0) == pytest.approx([-0.3, 0.5, 0.95], abs=0.008)


def test_bounds_retain_similar_pairs_and_prune_nearly_all_others():
    rng = np.random.default_rng(3)
    base_vectors = l2_normalise(rng.standard_normal((2000, 64)))
    codes = encode(base_vectors, 1), encode(
        make_vectors_at_cosine(rng, base_vectors, 0.95), 1
    )
    assert may_reach_threshold(*codes, 0.95, risk=0.05).diagonal().mean() >= 0.95
    candidate_mask = may_reach_threshold(*codes, 0.95, risk=5e-6)
    assert candidate_mask.diagonal().all() and candidate_mask.sum() < 2100


@pytest.mark.parametrize("vectors", [10, 10**6, 10**10])
def test_lsh_bands_bound_false_negative_rate_across_dataset_sizes(vectors):
    bands, bits = CosineSearchConfig().bands(vectors)
    assert (
        1 - (1 - math.acos(0.95) / math.pi) ** bits
    ) ** bands <= 5e-6 and vectors / 2**bits <= 128
