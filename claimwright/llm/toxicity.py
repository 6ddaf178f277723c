"""Toxicity scoring with a lexicon that matches misspellings and distinguishes quotation from abuse.

The lexicon is learned from labelled documents, so it supports any language they cover. ``abuse_evidence``
weights the lexicon hits, and a logistic regression on their sum and density produces the score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from claimwright.errors import QualityError
from claimwright.llm.abuse_evidence import (
    LexiconHits,
    Lexicon,
    NormalisedWords,
    is_misspelling,
)
from claimwright.llm.documents import document_id, text_or_empty
from claimwright.llm.tasks import map_batches, slice_batches, make_text_udf
from claimwright.operators.frames import alias_columns
from claimwright.sources.scratch import materialize, scratch_scope

TOXICITY_THRESHOLD = 0.5

# Intercept, evidence and density coefficients: the default without labels, and the prior when fitting.
_PRIOR_COEFFICIENTS = np.array([-5.0, 2.0, 3.0])
_PRIOR_STRENGTH = 0.1
# Added to the word count to smooth the density (evidence per 100 words).
_PADDING_WORDS = 20
_STEM_LENGTHS = (5, 6, 7)
_HIT_TYPE = pa.struct(
    {
        "position": pa.int64(),
        "word": pa.string(),
        "term": pa.string(),
        "edits": pa.int32(),
        "score": pa.float64(),
    }
)
_SCORE_SCHEMA = (
    "struct<score double, n_words long, evidence double,"
    " hits array<struct<position long, word string, term string, edits int, score double>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    curve: tuple[float, ...] = tuple(_PRIOR_COEFFICIENTS)


@dataclass(frozen=True)
class FitSettings:
    """Size limits and term selection thresholds for fitting a toxicity model.

    At most ``max_labels`` labelled documents are used, sampled by id hash. A term, or its stem, must be at least
    ``min_rate_ratio`` times as frequent in toxic documents, with a log-likelihood ratio of at least
    ``min_significance``. The model keeps all such terms, any ``known_terms``, and every similarly spelled word that
    recurs in clean documents. The model is copied to each task, so fitting fails if it exceeds ``max_term_bytes``
    or ``max_ordinary_bytes``.
    """

    max_labels: int = 200_000
    min_rate_ratio: float = 10.0
    min_significance: float = 6.0
    max_term_bytes: int = 1 << 20
    max_ordinary_bytes: int = 16 << 20
    known_terms: Sequence[str] = ()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: FitSettings = FitSettings()
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Label rows containing nulls are ignored, and a document with conflicting labels counts as toxic. Unless both
    classes are present, the model falls back to the known terms and the default coefficients.
    """
    with scratch_scope(docs.sparkSession):
        sampled_labels = F.broadcast(
            materialize(_sample_labels(labels, settings.max_labels), "labels")
        )
        examples = docs.select(document_id(), text_or_empty()).join(
            sampled_labels, "doc_id"
        )
        lexicon = _learn_lexicon(examples, settings)
        scored = examples.select(
            "doc_id",
            "toxic",
            _score_column(examples, ToxicityModel(lexicon)).alias("found"),
        )
        doc_stats = scored.groupBy("doc_id").agg(
            *map(F.max, ("toxic", "found.evidence", "found.n_words"))
        )
        _, toxic, evidence, n_words = (
            column.to_numpy()
            for column in doc_stats.toArrow().sort_by("doc_id").columns
        )
    return ToxicityModel(
        lexicon,
        tuple(
            _fit_logistic_regression(_build_features(evidence, n_words), toxic).tolist()
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_words``, total ``evidence`` and ``hits`` for each input row.

    The score depends only on the text, which is never truncated. Null and empty texts score near 0, like any
    text without hits. Null ids and duplicate rows are preserved. Other columns are ignored, and an empty
    input gives an empty result.
    """
    return docs.select(document_id(), _score_column(docs, model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, keeping all columns."""
    return docs.filter(_score_column(docs, model).score < threshold)


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Sample up to ``max_labels`` labelled ids with the lowest hashes, sorting only about twice that many."""
    valid_labels = labels.select(
        document_id(), (F.col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = valid_labels.filter(
        hash_fraction * valid_labels.count() <= 2 * max_labels
    ).groupBy("doc_id")
    return (
        candidates.agg(F.max("toxic").alias("toxic"))
        .orderBy(hash_fraction, "doc_id")
        .limit(max_labels)
    )


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(
        docs.sparkSession, partial(_score_texts, model), _SCORE_SCHEMA
    )(text_or_empty())


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    hits = LexiconHits(model.lexicon, texts)
    positions = hits.places - hits.words.bounds[hits.owners]
    hit_rows = [
        (position, word, model.lexicon.terms[match.term], match.edits, score)
        for position, word, match, score in zip(
            positions, hits.spellings, hits.matches, hits.scores, strict=True
        )
    ]
    fields = {
        "score": _logistic(
            _build_features(hits.totals, hits.words.counts) @ model.curve
        ),
        "n_words": hits.words.counts,
        "evidence": hits.totals,
        "hits": pa.ListArray.from_arrays(
            np.searchsorted(hits.places, hits.words.bounds),
            pa.array(hit_rows, _HIT_TYPE),
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _learn_lexicon(examples: DataFrame, settings: FitSettings) -> Lexicon:
    contexts = map_batches(
        examples.drop("doc_id"),
        _extract_word_contexts,
        "word string, toxic_context long, clean long",
    )
    count_exprs = alias_columns(
        toxic=F.count_distinct("toxic_context"), clean=F.sum("clean")
    )
    word_counts = materialize(contexts.groupBy("word").agg(*count_exprs), "word-uses")
    weights = _term_weights(word_counts, settings) | dict.fromkeys(
        map(str.lower, settings.known_terms), 1.0
    )

    resembles_term = make_text_udf(
        examples.sparkSession, partial(is_misspelling, tuple(weights)), "boolean"
    )
    allowlist = (
        word_counts.filter("clean > 1").filter(resembles_term("word")).select("word")
    )
    allowed_words = frozenset(
        row.word
        for row in _collect_words(allowlist, "look-alikes", settings.max_ordinary_bytes)
    )
    return Lexicon(tuple(weights), tuple(weights.values()), allowed_words)


def _term_weights(word_counts: DataFrame, settings: FitSettings) -> dict[str, float]:
    """Return weights for the words that indicate toxicity, either individually or pooled by stem.

    A term's weight is the toxic fraction of the word's or stem's count, shrunk towards zero for low counts.
    """
    total_toxic, total_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (total_toxic and total_clean):
        return {}
    toxic = F.col("toxic")
    clean = F.col("clean")
    word = F.col("word")
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    significance = _log_likelihood_ratio_term(
        toxic, pooled_rate * total_toxic
    ) + _log_likelihood_ratio_term(clean, pooled_rate * total_clean)
    meets_rate_ratio = (
        toxic / total_toxic >= settings.min_rate_ratio * clean / total_clean
    )
    indicates_toxicity = meets_rate_ratio & (significance >= settings.min_significance)
    support = F.struct(
        *alias_columns(significance=significance, weight=toxic / (toxic + clean + 3))
    ).alias("support")

    stems = F.array_distinct(
        F.array(word, *(F.left(word, F.lit(length)) for length in _STEM_LENGTHS))
    )
    word_stems = word_counts.withColumn("stem", F.explode(stems))
    stem_counts = word_stems.groupBy("stem").agg(
        *alias_columns(toxic=F.sum(toxic), clean=F.sum(clean))
    )
    toxic_stems = materialize(
        stem_counts.filter(indicates_toxicity).select("stem", support), "stems"
    )
    candidates = word_stems.filter(toxic / total_toxic > clean / total_clean).join(
        toxic_stems, "stem"
    )
    terms = _collect_words(
        candidates.groupBy(word).agg(F.max("support").alias("support")),
        "terms",
        settings.max_term_bytes,
    )
    return {
        term.word: term.support.weight
        for term in sorted(terms, key=lambda term: term.support, reverse=True)
    }


def _collect_words(words: DataFrame, kind: str, max_bytes: int) -> list[Row]:
    """Collect all rows sorted by ``word``, after checking that the words fit within ``max_bytes``."""
    materialized = materialize(words, kind)
    total_bytes = materialized.agg(F.sum(F.octet_length("word"))).first()[0] or 0
    if total_bytes > max_bytes:
        raise QualityError(
            f"The {kind} take {total_bytes} bytes, of {max_bytes} allowed; allow more, or use fewer labels"
        )
    return sorted(materialized.collect(), key=lambda row: row.word)


def _log_likelihood_ratio_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0)


def _extract_word_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield each word's distinct contexts in toxic texts and its distinct context count in clean texts.

    A context is a hash of the previous and next word. Counting contexts rather than occurrences prevents a
    heavily duplicated document from adding its words to the lexicon.
    """
    for batch in slice_batches(batches):
        words = NormalisedWords(batch["text"])
        vocabulary, word_ids = words.distinct()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_pylist()), np.uint64
        )[word_ids]
        has_words = words.counts > 0
        prev_hashes = np.roll(hashes, 1)
        next_hashes = np.roll(hashes, -1)
        prev_hashes[words.bounds[:-1][has_words]] = next_hashes[
            words.bounds[1:][has_words] - 1
        ] = 0
        is_toxic = np.repeat(
            batch["toxic"].to_numpy(zero_copy_only=False), words.counts
        )
        occurrences = pa.table(
            {
                "word": word_ids,
                "context": (3 * prev_hashes ^ next_hashes).view(np.int64),
                "toxic": is_toxic,
            }
        )
        distinct = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([])
        word_ids, contexts, is_toxic = (
            distinct[name].to_numpy() for name in occurrences.column_names
        )

        yield [
            vocabulary.take(word_ids[is_toxic]),
            contexts[is_toxic],
            np.zeros(is_toxic.sum(), np.int64),
        ]
        clean_counts = np.bincount(word_ids[~is_toxic], minlength=len(vocabulary))
        yield [vocabulary, pa.nulls(len(vocabulary), pa.int64()), clean_counts]


def _build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    density = 100 * evidence / (n_words + _PADDING_WORDS)
    return np.column_stack(
        (np.ones(len(evidence)), np.log1p(evidence), np.log1p(density))
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression coefficients using Newton's method with a capped step size."""
    coefficients = _PRIOR_COEFFICIENTS.copy()
    if labels.all() or not labels.any():
        return coefficients
    for _ in range(100):
        scores = _logistic(features @ coefficients)
        gradient = features.T @ (scores - labels) + _PRIOR_STRENGTH * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * (scores * (1 - scores))
        ) @ features + _PRIOR_STRENGTH * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return coefficients
