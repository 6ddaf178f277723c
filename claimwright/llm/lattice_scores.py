"""Score documents by their marginal probability under a unigram subword model.

A text's probability is the sum, over all its segmentations into the pieces of an existing vocabulary, of
the product of the piece probabilities. Pieces never cross word boundaries, so the forward algorithm runs
once per distinct word in the corpus, and a document's score is the sum over its words and end-of-text token.

The vocabulary's original scores are the prior. Expectation-maximization (EM) over all training words adapts
the probabilities to the corpus; the set of pieces stays fixed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm.documents import document_id, text_or_empty
from claimwright.llm.lattice import END_WORD, Lattice, PieceTrie, read_vocabulary
from claimwright.llm.tasks import (
    BATCH_BYTES,
    map_batches,
    slice_batches,
    make_text_udf,
    text_slices,
)
from claimwright.llm.vocabularies import read_tokenizer_file
from claimwright.llm.words import Words
from claimwright.operators.frames import alias_columns
from claimwright.operators.joins import join_lookup
from claimwright.sources.scratch import materialize

# Additive smoothing constant for the baseline word-level model.
SMOOTHING = 0.1

_SUM_COLUMNS = ["n_known", "base_score", "score"]
_SCORE_SCHEMA = (
    "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double,"
    " rare_words array<string>"
)
_LATTICE_BATCH_BYTES = 128 << 10
_MAX_COMMON_WORD_LENGTH = 64
_BANDS_PER_DOUBLING = 8


@dataclass(frozen=True)
class LatticeConfig:
    """Configuration for lattice scoring.

    ``prior_pieces`` is the total pseudocount given to the vocabulary's original scores, which are used
    unchanged if ``adaptation_steps`` is 0. Up to ``common_words`` frequent short words are broadcast and the
    rest are joined, which keeps hot keys out of the shuffle without affecting the results.
    """

    adaptation_steps: int = 2
    prior_pieces: float = 10_000
    common_words: int = 1 << 18


def score_documents(
    docs: DataFrame,
    is_training: Column,
    vocabulary_file: str,
    config: LatticeConfig = LatticeConfig(),
) -> DataFrame:
    """Fit the model on rows where ``is_training`` is true, then score every document.

    ``vocabulary_file`` is a SentencePiece model. Tokens are a text's ASCII-lowercased words plus an end-of-text
    token. Returns one row per input row with ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, and two log10 probabilities: ``base_score`` from smoothed word counts, and
    ``score`` from the subword lattice, which gives unseen words a probability based on their spelling.

    A null or empty text has only the end-of-text token. Texts and words are never truncated. Rows where
    ``is_training`` is null are excluded from training. Null ids are preserved, and duplicate rows are each
    counted and scored. Other columns are ignored. Empty input produces an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(
        document_id(),
        F.coalesce(is_training, F.lit(False)).alias("training"),
        text_or_empty(),
    )
    grouped_counts = map_batches(
        texts.drop("doc_id"), _count_words, "word string, count long, uses long"
    ).groupBy("word")
    word_counts = materialize(
        grouped_counts.agg(*alias_columns(count=F.sum("count"), uses=F.sum("uses"))),
        "word-counts",
    )
    train_tokens, vocab_size = word_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)
    ).first()

    trie, log_probabilities = _fit_piece_probabilities(
        word_counts, read_tokenizer_file(spark, vocabulary_file), config
    )
    log10_likelihood = make_text_udf(
        spark, partial(_log10_likelihoods, trie, log_probabilities), "double"
    )
    score_columns = alias_columns(
        n_known=(F.col("count") > 0).cast("long"),
        base_score=F.log10(
            (F.col("count") + SMOOTHING) / (train_tokens + SMOOTHING * (vocab_size + 1))
        ),
        score=log10_likelihood("word"),
    )
    word_scores = materialize(
        word_counts.select("word", "uses", *score_columns), "word-scores"
    )
    scored_df = _sum_word_scores(texts, word_scores, config.common_words)
    train_tokens_column = F.lit(train_tokens).cast("long").alias("train_tokens")
    return scored_df.select(
        "doc_id",
        "training",
        "n_tokens",
        "n_known",
        train_tokens_column,
        "base_score",
        "score",
    )


def _fit_piece_probabilities(
    word_counts: DataFrame, model: bytes, config: LatticeConfig
) -> tuple[PieceTrie, np.ndarray]:
    """Return the piece trie and EM-fitted log probabilities. Each step collects one value per piece to the driver."""
    pieces, prior = read_vocabulary(model)
    trie, probabilities = PieceTrie(pieces), prior
    for _ in range(config.adaptation_steps):
        e_step = partial(_expected_counts, trie, np.log(probabilities))
        partial_counts = map_batches(
            word_counts.filter("count > 0").select("word", "count"),
            e_step,
            "piece int, uses double",
        )
        piece_ids, piece_counts = (
            partial_counts.groupBy("piece").sum("uses").toArrow().columns
        )
        smoothed_counts = prior * config.prior_pieces
        smoothed_counts[piece_ids.to_numpy()] += piece_counts.to_numpy()
        probabilities = smoothed_counts / smoothed_counts.sum()
    return trie, np.log(probabilities)


def _sum_word_scores(
    texts: DataFrame, words: DataFrame, max_common_words: int
) -> DataFrame:
    lookup = texts.sparkSession.sparkContext.broadcast(
        _collect_common_words(words, max_common_words)
    )
    partial_scores = map_batches(
        texts, partial(_sum_common_words, lookup), _SCORE_SCHEMA
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id()),
        "partial-scores",
    )

    rare_scores = join_lookup(
        partial_scores.select("row", F.explode("rare_words").alias("word")),
        words,
        ["word"],
        "inner",
    )
    rare_totals = rare_scores.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
        for name in _SUM_COLUMNS
    }
    return (
        partial_scores.drop("rare_words")
        .join(rare_totals, "row", "left")
        .withColumns(totals)
    )


def _collect_common_words(words: DataFrame, max_words: int) -> pa.Table:
    """Collect the end-of-text token, then the short words of the top frequency bands that fit in ``max_words``."""
    band = F.floor(F.log2("uses") * _BANDS_PER_DOUBLING)
    short_words = words.filter(F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    bands, sizes = (
        np.array(
            sorted(short_words.groupBy(band).count().collect(), reverse=True), np.int64
        )
        .reshape(-1, 2)
        .T
    )
    cutoff_band = bands[np.cumsum(sizes) > max_words].max(initial=-1)
    return (
        short_words.filter((band > int(cutoff_band)) | (F.col("word") == END_WORD))
        .toArrow()
        .sort_by("word")
        .combine_chunks()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield per-slice word frequencies in the training texts (``count``) and in all texts (``uses``)."""
    for batch in slice_batches(batches, BATCH_BYTES):
        words = Words(pc.ascii_lower(batch["text"]))
        is_training = batch["training"].to_numpy(zero_copy_only=False)
        vocabulary, vocab_indices = words.distinct()
        train_counts = np.bincount(
            vocab_indices[np.repeat(is_training, words.counts)],
            minlength=len(vocabulary),
        )
        yield [vocabulary, train_counts, np.bincount(vocab_indices)]
        yield [[END_WORD], [is_training.sum()], [len(batch)]]


def _expected_counts(
    trie: PieceTrie, log_probabilities: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    piece_counts = np.zeros(len(log_probabilities))
    for batch in batches:
        for row_slice in text_slices(batch["word"], _LATTICE_BATCH_BYTES):
            words, word_counts = batch[row_slice].columns
            piece_counts += Lattice(trie, words).expected_counts(
                log_probabilities, word_counts.to_numpy()
            )
    yield [np.flatnonzero(piece_counts), piece_counts[piece_counts != 0]]


def _log10_likelihoods(
    trie: PieceTrie, log_probabilities: np.ndarray, words: pa.Array
) -> pa.Array:
    scores = np.zeros(len(words))
    for row_slice in text_slices(words, _LATTICE_BATCH_BYTES):
        scores[row_slice] = Lattice(trie, words[row_slice]).log_likelihoods(
            log_probabilities
        )
    return pa.array(scores / np.log(10))


def _sum_common_words(
    lookup: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Sum the scores of each text's common words and end-of-text token (lookup row 0), and list its rare words."""
    common_words = lookup.value
    for batch in slice_batches(batches, BATCH_BYTES):
        words = Words(pc.ascii_lower(batch["text"]))
        vocabulary, vocab_indices = words.distinct()
        lookup_indices = (
            pc.index_in(vocabulary, common_words["word"])
            .fill_null(len(common_words))
            .to_numpy()[vocab_indices]
        )
        columns = (np.append(common_words[name].to_numpy(), 0) for name in _SUM_COLUMNS)
        sums = [
            (words.sum_by_text(column[lookup_indices]) + column[0]).astype(column.dtype)
            for column in columns
        ]
        rare_indices = np.flatnonzero(lookup_indices == len(common_words))
        rare_words = pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, words.bounds),
            vocabulary.take(vocab_indices[rare_indices]),
        )
        yield [batch["doc_id"], batch["training"], words.counts + 1, *sums, rare_words]
