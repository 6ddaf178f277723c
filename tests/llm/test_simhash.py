import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from claimwright.llm.clusters import with_root
from claimwright.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    replicate_to_anchors,
    simhash_groups,
)
from claimwright.operators.frames import create_small_df
from tests.llm.corpora import (
    find_connected_components,
    make_edge_case_rows,
    generate_text,
    smallest_id,
    table,
    collect_row_counts,
    tokenize,
)


def fingerprint(text):
    words = tokenize(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def corpus():
    original = generate_text(1, 900).split(" ")
    edited = [
        (n, " ".join(original[: 20 * n] + ["new"] + original[20 * n + n // 3 :]))
        for n in range(30)
    ]
    return (
        edited
        + [(doc_id, generate_text(doc_id, 4 + doc_id % 3)) for doc_id in range(30, 60)]
        + make_edge_case_rows()
    )


def test_groups_match_brute_force(spark):
    rows = corpus()
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = find_connected_components(
        len(rows), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    )
    expected = Counter(
        (doc_id, signed(value), smallest_id(rows[member][0] for member in group))
        for (doc_id, _), value, group in zip(rows, fingerprints, groups, strict=True)
    )
    assert len({fingerprints[member] for member in groups[0]}) > 3
    assert collect_row_counts(simhash_groups(table(spark, rows))) == expected


@pytest.mark.parametrize(
    "max_distance, tile_rows", [(0, 100), (3, 100), (3, 4), (5, 100)]
)
def test_anchor_blocking_preserves_connected_components(spark, max_distance, tile_rows):
    rng, values = random.Random(5), []
    for _ in range(60):
        values.append(rng.getrandbits(64))
        for _ in range(8):
            bit_positions = rng.choice(
                [range(64), range(32), range(32, 64), [0, 1, 2, 31, 32, 33, 63]]
            )
            flipped_bits = rng.sample(bit_positions, rng.randint(1, 6))
            values.append(values[-1] ^ sum(1 << bit for bit in flipped_bits))
    values = list(set(values))
    groups = find_connected_components(
        len(values), lambda i, j: (values[i] ^ values[j]).bit_count() <= max_distance
    )
    nodes_df = create_small_df(
        spark, [(signed(value),) for value in values], "node long"
    )
    roots = dict(
        with_root(
            nodes_df, build_fingerprint_edges(nodes_df, max_distance, tile_rows)
        ).collect()
    )
    expected_roots = (
        min(signed(values[member]) for member in group) for group in groups
    )
    assert roots == dict(zip(map(signed, values), expected_roots))


def test_each_fingerprint_half_has_one_primary_anchor_and_bounded_replicas(spark):
    rng = random.Random(6)
    nodes_df = create_small_df(
        spark, [(signed(rng.getrandbits(64)),) for _ in range(300)], "node long"
    )
    replica_counts = collect_row_counts(
        replicate_to_anchors(nodes_df, 3), "node", "at_home"
    )
    assert {
        count for (_, is_primary), count in replica_counts.items() if is_primary
    } == {2}
    assert max(replica_counts.values()) == 32


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(2, 50)
    rows = [
        (5, text),
        (5, text),
        (6, text.replace(" ", "\n")),
        (None, text),
        (8, None),
        (9, ""),
        (None, generate_text(3, 50)),
    ]
    assert collect_row_counts(
        drop_near_duplicates(table(spark, rows))
    ) == collect_row_counts(table(spark, [rows[0], rows[4], rows[6]]))


def test_handles_empty_table_and_null_text(spark):
    assert (
        simhash_groups(table(spark, [])).count()
        == drop_near_duplicates(table(spark, [])).count()
        == 0
    )
    assert list(collect_row_counts(simhash_groups(table(spark, [(1, None)])))) == [
        (1, 0, 1)
    ]
