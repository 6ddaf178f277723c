import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimwright.llm.lattice import END_PIECE, Lattice, PieceTrie, read_vocabulary
from claimwright.llm.lattice_scores import LatticeConfig, score_documents
from claimwright.llm.vocabularies import tokenizer_path
from tests.llm.corpora import make_edge_case_rows, generate_text, table, tokenize


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return dict(zip(*read_vocabulary(Path(model_file).read_bytes()), strict=True))


def enumerate_segmentations(data, vocabulary):
    if not data:
        yield []
    for size in range(1, len(data) + 1):
        if data[:size] in vocabulary:
            yield from (
                [data[:size], *rest]
                for rest in enumerate_segmentations(data[size:], vocabulary)
            )


def test_score_sums_all_segmentations_of_the_whole_text(spark, model_file, vocabulary):
    texts = ["The cat", "é  x\nyz", "𠀀a", "banana", ""]
    docs_df = table(spark, list(enumerate(texts)))
    scored_df = score_documents(
        docs_df, F.lit(True), model_file, LatticeConfig(adaptation_steps=0)
    )
    for row in scored_df.collect():
        encoded_text = (
            "".join(f" {word}" for word in tokenize(texts[row.doc_id])).encode()
            + END_PIECE
        )
        likelihood = sum(
            math.prod(map(vocabulary.get, pieces))
            for pieces in enumerate_segmentations(encoded_text, vocabulary)
        )
        assert row.score == pytest.approx(math.log10(likelihood))
    assert sum(vocabulary.values()) == pytest.approx(1)


def test_expected_counts_weight_segmentations_by_probability(vocabulary):
    word_counts = {"there": 3, "añ": 2}
    expected = Counter({END_PIECE: 5})
    for word, frequency in word_counts.items():
        segmentations = enumerate_segmentations(f" {word}".encode(), vocabulary)
        weighted_paths = [
            (pieces, math.prod(map(vocabulary.get, pieces))) for pieces in segmentations
        ]
        for pieces, probability in weighted_paths:
            for piece in pieces:
                expected[piece] += (
                    frequency
                    * probability
                    / sum(weight for _, weight in weighted_paths)
                )
    lattice = Lattice(PieceTrie(list(vocabulary)), pa.array([*word_counts, ""]))
    counts = lattice.expected_counts(
        np.log(list(vocabulary.values())), np.array([*word_counts.values(), 5])
    )
    assert {
        piece: count for piece, count in zip(vocabulary, counts) if count
    } == pytest.approx(dict(expected))


@pytest.mark.parametrize("common_words", [0, 20, 100_000])
def test_word_model_matches_reference_unigram_model(spark, model_file, common_words):
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id)) for doc_id in range(60)
    ] + make_edge_case_rows()
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    ]
    counts = Counter(
        token for text in training_texts for token in [*tokenize(text), None]
    )
    total, expected = counts.total(), []
    for doc_id, text in rows:
        tokens = [*tokenize(text), None]
        base_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        expected.append(
            (
                str(doc_id),
                len(tokens),
                sum(counts[token] > 0 for token in tokens),
                total,
                base_score,
            )
        )

    config = LatticeConfig(adaptation_steps=1, common_words=common_words)
    scored_rows = score_documents(
        table(spark, rows), F.col("doc_id") % 3 != 0, model_file, config
    ).collect()
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in scored_rows
    )
    assert actual == [(*row[:-1], pytest.approx(row[-1])) for row in sorted(expected)]
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_adaptation_improves_held_out_scores_without_data_leakage(spark, model_file):
    def score_held_out_texts(texts, steps):
        training_rows = [
            (doc_id, generate_text(doc_id, 200)) for doc_id in range(1, 100)
        ]
        docs_df = table(
            spark, training_rows + [(-i, text) for i, text in enumerate(texts)]
        )
        scored_df = score_documents(
            docs_df,
            F.col("doc_id") > 0,
            model_file,
            LatticeConfig(adaptation_steps=steps),
        )
        return [
            row.score
            for row in scored_df.filter("not training")
            .orderBy(F.desc("doc_id"))
            .collect()
        ]

    text = generate_text(0, 200)
    (baseline_score,), (adapted_score,) = score_held_out_texts(
        [text], 0
    ), score_held_out_texts([text], 2)
    forward_score, reversed_score = score_held_out_texts([text, text[::-1]], 2)
    assert (
        baseline_score < adapted_score == pytest.approx(forward_score)
        and reversed_score < 1.5 * forward_score
    )


def test_tables_without_words_or_training_data(spark, model_file):
    assert score_documents(table(spark, []), F.lit(True), model_file).count() == 0
    row = score_documents(table(spark, [(1, None)]), F.lit(False), model_file).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (1, 0, 0, 0)
