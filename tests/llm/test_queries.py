"""Test the built-in queries on the shared tables against Python reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from claimwright.llm import queries
from claimwright.llm.vocabularies import tokenizer_path
from tests.llm import (
    test_decontamination,
    test_embedding_dedup,
    test_simhash,
    test_span_dedup,
)
from tests.llm.corpora import find_connected_components, collect_row_counts, tokenize


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


def read_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def docs(data_dir):
    return read_rows(data_dir, "documents", "doc_id", "text")


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_repeated_span_removal(spark, data_dir, docs):
    actual = {
        row.doc_id: row[1:4]
        for row in queries.repeated_span_removal(spark, data_dir).collect()
    }
    assert actual == test_span_dedup.brute_force_span_dedup(docs, 2, 20, 16)


def test_url_verdicts(spark, data_dir):
    urls = dict(read_rows(data_dir, "pages", "page_id", "url"))
    for row in queries.url_verdicts(spark, data_dir).collect():
        assert f"://{row.host}{row.path}" in urls.pop(row.page_id)
        host_rules = (
            rule
            for rule in queries.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
        )
        matching_rules = {
            str(rule): rule.verdict
            for rule in host_rules
            if row.path.startswith(rule.path)
        }
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == matching_rules.get(
            row.rule, "block" if row.distrust > 2 * row.trust else "allow"
        )
    assert not urls


def test_simhash_near_duplicates(spark, data_dir, docs):
    fingerprints = [test_simhash.fingerprint(text) for _, text in docs]
    groups = find_connected_components(
        len(docs), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    )
    min_ids = (min(docs[member][0] for member in group) for group in groups)
    expected = Counter(
        (doc_id, f"{value:016x}", min_id)
        for (doc_id, _), value, min_id in zip(docs, fingerprints, min_ids)
    )
    assert (
        collect_row_counts(queries.simhash_near_duplicates(spark, data_dir)) == expected
    )


def test_embedding_near_duplicates(spark, data_dir):
    expected = test_embedding_dedup.brute_force_duplicates(
        read_rows(data_dir, "embeddings", "vec_id", "embedding")
    )
    assert (
        collect_row_counts(queries.embedding_near_duplicates(spark, data_dir))
        == expected
    )


def test_document_shards(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    manifest = queries.document_shards(spark, data_dir).collect()
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in manifest) == sorted(expected)
    for shard in range(24):
        shard_rows = [row for row in manifest if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) == pytest.approx(
            sum(row.size for row in manifest) / 24, rel=0.03
        )


def test_packed_sequences(spark, data_dir, docs):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = enumerate(np.split(ids, range(2048, len(ids), 2048)))
        expected += [
            (doc_id, piece, 2048 * piece, len(tokens), zlib.crc32(tokens))
            for piece, tokens in pieces
        ]
    packed_rows = queries.packed_sequences(spark, data_dir).orderBy("offset").collect()
    sequence_lengths = defaultdict(int)
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    for row in packed_rows:
        assert row.offset == sequence_lengths[row.sequence_id] <= 2048 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 2048 + 2


def test_benchmark_contamination(spark, data_dir, docs):
    expected = test_decontamination.brute_force_contamination(
        docs, read_rows(data_dir, "benchmark", "item_id", "text"), 0.8
    )
    assert (
        collect_row_counts(queries.benchmark_contamination(spark, data_dir))
        == expected
        != Counter()
    )


def test_subword_likelihoods(spark, data_dir, docs):
    tokens = {doc_id: [*tokenize(text), None] for doc_id, text in docs}
    train_counts = Counter(
        token
        for doc_id in tokens
        if assign_fold(doc_id, 10)
        for token in tokens[doc_id]
    )
    denominator = train_counts.total() + 0.1 * (len(train_counts) + 1)
    for row in queries.subword_likelihoods(spark, data_dir).collect():
        counts = [train_counts[token] for token in tokens.pop(row.doc_id)]
        assert row[1:5] == (
            assign_fold(row.doc_id, 10) == 0,
            len(counts),
            sum(map(bool, counts)),
            train_counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.1) / denominator) for count in counts)
        )
    assert not tokens


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_toxicity_scores_on_held_out_documents(spark, data_root, scale):
    labels = dict(read_rows(data_root / scale, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, str(data_root / scale)).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1]
        >= 9 * max(confusion_matrix[1, 0], confusion_matrix[0, 1])
        and confusion_matrix[1, 1]
    )


def test_document_token_counts(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    ids, texts = zip(*read_rows(data_dir, "documents", "doc_id", "text"))
    counts = map(len, tokenizer.encode_batch(texts, add_special_tokens=False))
    expected = Counter(
        (doc_id, len(text.encode()), count, count > 512)
        for doc_id, text, count in zip(ids, texts, counts)
    )
    assert (
        collect_row_counts(queries.document_token_counts(spark, data_dir)) == expected
    )
