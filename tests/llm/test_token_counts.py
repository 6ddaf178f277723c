import random
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from claimwright.errors import SourceError
from claimwright.llm.token_counts import count_tokens
from claimwright.llm.transducer import TokenTransducer
from claimwright.llm.vocabularies import tokenizer_path
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    table,
    collect_row_counts,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000'srevltdmS.!<|>-=0²٣éоのゼ漢字🙂\u0301\u200d\U00011f04\U0001e4d0",
    *(
        "  ",
        "\n\n",
        "'re",
        "'ll",
        "the",
        "ation",
        "ing",
        "aaaa",
        "0000",
        "--------",
        "ÃÂÃÂ",
        "привет",
        "龍喚士",
    ),
    *("<|endoftext|>", "<|endof", "text|>", "<|"),
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library_count(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def generate_edge_case_texts(count, seed):
    """Generate texts from edge-case fragments, using a small subset per text so fragments repeat and interact."""
    rng = random.Random(seed)
    subsets = (rng.sample(FRAGMENTS, rng.randint(1, 8)) for _ in range(count))
    return ["".join(rng.choices(subset, k=rng.randint(1, 30))) for subset in subsets]


@pytest.mark.parametrize("max_transitions", [100, 100_000])
def test_transducer_counts_match_reference_tokenizer(
    tokenizer_file, library_count, max_transitions
):
    transducer = TokenTransducer(Path(tokenizer_file).read_bytes(), max_transitions)
    for text in generate_edge_case_texts(4000, max_transitions):
        assert transducer.state_map(None, text, True) == {
            0: (0, library_count(text))
        }, text


def test_exit_state_depends_on_entry_state_for_repeated_characters(tokenizer_file):
    state_map = TokenTransducer(Path(tokenizer_file).read_bytes()).state_map(
        "a" * 64, "a" * 1000, False
    )
    assert len({exit_state for exit_state, _ in state_map.values()}) > 1


@pytest.mark.parametrize("chunk_chars, context_chars", [(1, 1), (23, 2), (40, 40)])
def test_counts_are_independent_of_chunk_boundaries(
    spark, tokenizer_file, library_count, chunk_chars, context_chars
):
    rows = (
        list(
            enumerate(
                [
                    *generate_edge_case_texts(150, 1),
                    "a" * 201,
                    " " * 150 + "x",
                    generate_text(1, 30),
                ]
            )
        )
        + [(None, "ab" * 60)] * 2
    )
    counts_df = count_tokens(
        table(spark, rows), tokenizer_file, chunk_chars, context_chars
    )
    assert collect_row_counts(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, library_count(text)) for doc_id, text in rows
    )


def test_scan_returns_cumulative_count_per_chunk(spark, tokenizer_file):
    row = count_tokens(
        table(spark, [(1, " word" * 22)]), tokenizer_file, chunk_chars=20
    ).first()
    assert row.running_tokens == [3, 7, 11, 15, 19, 22]


def test_handles_edge_case_rows(spark, tokenizer_file, library_count):
    counts_df = count_tokens(table(spark, make_edge_case_rows()), tokenizer_file)
    expected = Counter(
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in make_edge_case_rows()
    )
    assert collect_row_counts(counts_df, "doc_id", "n_bytes", "n_tokens") == expected
    assert len(counts_df.filter("doc_id = 912").first().running_tokens) == 3


def test_empty_table_and_unsupported_tokenizer(spark, tokenizer_file):
    assert count_tokens(table(spark, []), tokenizer_file).count() == 0
    with pytest.raises(SourceError):
        count_tokens(table(spark, []), tokenizer_path("word_bpe_49k.json"))
