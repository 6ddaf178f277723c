import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimwright.errors import QualityError
from claimwright.llm.bin_plan import (
    BinGroup,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from claimwright.llm.packing import assemble_sequences, pack_pieces
from claimwright.llm.pieces import WordEncoder, tokenize_pieces
from claimwright.llm.vocabularies import tokenizer_path
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    table,
    collect_row_counts,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


@cache
def fewest_bins(sizes, capacity, rooms=()):
    """Return the optimal bin count by exhaustive search. `rooms` is the remaining capacity of each open bin."""
    if not sizes:
        return len(rooms)
    options = [
        rooms[:i] + (remaining - sizes[0],) + rooms[i + 1 :]
        for i, remaining in enumerate((*rooms, capacity))
    ]
    return min(
        fewest_bins(sizes[1:], capacity, tuple(sorted(option)))
        for option in options
        if min(option) >= 0
    )


def expand_sizes_descending(histogram):
    return tuple(sorted(Counter(histogram).elements(), reverse=True))


def get_bin_loads(plan):
    return sorted(
        sum(size * count for size, count in group.content)
        for group in plan
        for _ in range(group.count)
    )


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, items_per_bin = random.Random(1), Counter()
    for _ in range(600):
        bounds = (
            (rng.choice([1, 5, 7]), rng.choice([12, 24]))
            for _ in range(rng.randint(1, 9))
        )
        sizes = Counter(rng.randint(low, high) for low, high in bounds)
        fixed_bins, remaining = reduce_by_dominance(sizes, 24)
        optimum, remaining_optimum = (
            fewest_bins(expand_sizes_descending(items), 24)
            for items in (sizes, remaining)
        )
        assert (
            len(get_bin_loads(fixed_bins)) + remaining_optimum == optimum
            and max(get_bin_loads(fixed_bins), default=0) <= 24
        )
        assigned = (
            Counter({size: count * group.count})
            for group in fixed_bins
            for size, count in group.content
        )
        assert sum(assigned, Counter(remaining)) == sizes
        items_per_bin.update(
            sum(count for _, count in group.content) for group in fixed_bins
        )
    assert set(items_per_bin) == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(2)
    for _ in range(200):
        sizes, loads = (
            Counter({rng.randint(1, 50): rng.randint(1, 30) for _ in range(8)}),
            [],
        )
        for size in expand_sizes_descending(sizes):
            best_load = max((load for load in loads if load + size <= 50), default=0)
            loads = [
                *(Counter(loads) - Counter([best_load])).elements(),
                best_load + size,
            ]
        assert get_bin_loads(best_fit_decreasing(sizes, 50)) == sorted(loads)


def test_plan_stays_compact_for_trillions_of_items():
    count = 10**12
    assert plan_bins({2048: count, 1024: count}, 2048) == [
        BinGroup(((2048, 1),), count),
        BinGroup(((1024, 2),), count // 2),
    ]
    assert (
        len(plan_bins({size: 10**12 // size for size in range(1, 2049)}, 2048))
        < 4 * 2048
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_preserve_document_tokens(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 50)) for doc_id in range(200)
    ] + make_edge_case_rows()
    rows += [
        (300, "a " * 62 + "a"),
        (301, "a " * 63 + "a"),
        (302, "It's<|endoftext|> <|ENDOFTEXT|>'ll 123"),
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start // 64, tuple(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        )

    packed_df = pack_pieces(
        tokenize_pieces(table(spark, rows), tokenizer_path(name), 64, 0), 64
    )
    sequences = assemble_sequences(packed_df).collect()
    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 64
        for offset, doc_id, piece, length in sequence.layout:
            actual[doc_id, piece, tuple(ids[offset : offset + length])] += 1
    assert actual == expected
    assert packed_df.filter("start != 64 * piece").isEmpty()
    assert len(sequences) <= 1.005 * sum(sequence.length for sequence in sequences) / 64


@pytest.mark.parametrize("slots", [1, 50, 1 << 20])
def test_word_cache_does_not_change_token_ids(slots):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    encoder = WordEncoder(tokenizer, slots)
    boundary_text = "internationalism internationalisms internationalismo 12345678 123456789 a a\x00 \xa0"
    for text in (
        "",
        generate_text(1, 200),
        boundary_text,
        generate_text(2, 5),
        generate_text(3, 200),
        generate_text(1, 200),
        boundary_text,
    ):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_packing_is_deterministic_with_ties_and_skewed_lengths(spark, set_conf):
    rows = [(doc_id, 0, 3 if doc_id % 2 else 1 + doc_id % 10) for doc_id in range(2000)]
    baseline = collect_row_counts(
        pack_pieces(table(spark, rows, PIECES_SCHEMA), 10),
        "doc_id",
        "sequence_id",
        "offset",
        "row",
    )
    set_conf({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_row_counts(
            pack_pieces(table(spark, rows[::-1], PIECES_SCHEMA), 10),
            "doc_id",
            "sequence_id",
            "offset",
            "row",
        )
        == baseline
    )
    assert (
        len({(sequence_id, offset) for _, sequence_id, offset, _ in baseline}) == 2000
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(QualityError):
        pack_pieces(table(spark, [(1, 0, length)], PIECES_SCHEMA), 10)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    pieces_df = tokenize_pieces(
        table(spark, rows), tokenizer_path("word_bpe_49k.json"), 64, 0
    )
    assert list(collect_row_counts(pack_pieces(pieces_df, 64))) == [
        (1, 0, 0, 1, bytes(4), 0, 0)
    ] * len(rows)


def test_pieces_with_skewed_doc_id_get_unique_positions(spark):
    rows = [(None, 0, 3)] * 12_000 + [
        (doc_id, 0, 3 + 2 * (doc_id % 4 > 0)) for doc_id in range(24_000)
    ]
    packed_df = pack_pieces(table(spark, rows, PIECES_SCHEMA), 8)
    placements = packed_df.select(
        "doc_id", "piece", "length", "sequence_id", "offset"
    ).collect()
    assert Counter(row[:3] for row in placements) == Counter(rows)
    assert {row[3:] for row in placements} == {
        (sequence_id, offset) for sequence_id in range(18_000) for offset in (0, 5)
    }
