"""Passage-level deduplication using sliding sentence spans.

A span is a sequence of consecutive sentences long enough not to repeat by chance. Every sentence in a later
occurrence of a span is removed, so each passage is kept once in the corpus. Only the shortest span starting
at each sentence and the shortest span ending at it need to be hashed, because these cover every longer span.

A single aggregation over all spans finds the first occurrence of each hash. With partial aggregation, even a
passage shared by a third of the corpus shuffles only one row per task. The first occurrences are joined back
to their documents, and all other spans in a document are duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from claimwright.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    to_strings,
)
from claimwright.llm.documents import DOCUMENT_KEY, key_columns, wrap_with_key
from claimwright.llm.tasks import map_batches, slice_batches, make_text_udf
from claimwright.llm.words import LINE_FEED, SPACE, Words
from claimwright.operators.joins import join_lookup

_SENTENCE_ENDS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")
# Knuth's multiplicative hash constant, used to spread each word's byte sum over 32 bits.
_HASH_MULTIPLIER = 2654435761
_SPAN_SCHEMA = "high long, low long, id_rank long, text_hash long, span int"
_DEDUP_RESULT_SCHEMA = "struct<text string, n_sentences long, n_removed long, removed_ranges array<struct<start long, end long>>>"


@dataclass(frozen=True)
class SpanRule:
    """Span settings: each span has at least ``min_sentences`` sentences and ``min_words`` words.

    A sentence ends at a line break or at a word ending in ``.``, ``!`` or ``?``. Long sentences are split by
    content-defined chunking: each window of ``run_on_words`` words with no sentence boundary is split after
    the word with the minimum hash. These splits depend only on nearby words, so by default a passage of over
    50 words contains a complete span, even if it lacks punctuation or was pasted into the middle of a sentence.
    """

    min_sentences: int = 2
    min_words: int = 20
    run_on_words: int = 16

    def __post_init__(self):
        if min(self.min_sentences, self.run_on_words) < 1:
            raise ValueError("min_sentences and run_on_words must be positive")


def remove_duplicate_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove the sentences of every span that already occurred in the same document or an earlier one.

    Spans match if their sentences are equal after whitespace normalization.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_sentences`` before removal,
    ``n_removed``, ``removed_ranges`` as byte offsets into the original text, and the input row as ``document``.

    Null and empty texts are unchanged, and no text is truncated. Null ids sort last, and different texts with
    the same id are ordered by hash. Rows with the same id and text count as one document, and each gets the
    same result. Other columns are only passed through in ``document``. Empty input gives an empty result.
    """
    texts = docs.select(*key_columns(), F.col("text").cast("string"))
    spans = map_batches(texts, partial(_hash_spans, rule), _SPAN_SCHEMA)
    first_occurrences = (
        spans.groupBy("high", "low")
        .agg(F.min(F.struct(*DOCUMENT_KEY, "span")).alias("first"))
        .select("first.*")
    )
    # collect_list is bounded here: a document's span list is shorter than its text.
    first_spans_by_doc = first_occurrences.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list("span").alias("first_spans")
    )

    dedup_udf = make_text_udf(
        docs.sparkSession, partial(_deduplicate_texts, rule), _DEDUP_RESULT_SCHEMA
    )
    deduplicated = join_lookup(
        wrap_with_key(docs), first_spans_by_doc, DOCUMENT_KEY
    ).select(
        "document",
        dedup_udf(F.col("document.text").cast("string"), "first_spans").alias("edit"),
    )
    return deduplicated.select(
        F.col("document.doc_id").cast("long").alias("doc_id"), "edit.*", "document"
    )


class _Spans:
    """Sentence and span boundaries for a batch of texts. Span ``i`` covers sentences ``[starts[i], ends[i])``."""

    def __init__(self, texts: pa.Array, rule: SpanRule):
        self.words = Words(texts)
        self.closes_sentence = _is_sentence_end(self.words)
        self.closes_sentence[
            _find_long_sentence_splits(
                self.words, self.closes_sentence, rule.run_on_words
            )
        ] = True
        self.first_words = np.concatenate(
            ([0], np.flatnonzero(self.closes_sentence) + 1)
        )
        self.sentence_bounds = np.searchsorted(self.first_words, self.words.bounds)
        self.sentence_owners = offsets_to_segment_ids(self.sentence_bounds)
        self.starts, self.ends = self._shortest_runs(rule)
        self.owners = self.sentence_owners[self.starts]
        self.bounds = np.searchsorted(self.starts, self.sentence_bounds)

    def _shortest_runs(self, rule: SpanRule) -> tuple[np.ndarray, np.ndarray]:
        first_words = self.first_words
        sentence_indices = np.arange(len(self.sentence_owners))
        ends_by_word_count = np.searchsorted(
            first_words, first_words[:-1] + rule.min_words
        )
        starts_by_word_count = (
            np.searchsorted(first_words, first_words[1:] - rule.min_words, "right") - 1
        )
        ends = np.maximum(sentence_indices + rule.min_sentences, ends_by_word_count)
        starts = np.minimum(
            sentence_indices + 1 - rule.min_sentences, starts_by_word_count
        )
        forward_spans = (sentence_indices << 32 | ends)[
            ends <= self.sentence_bounds[self.sentence_owners + 1]
        ]
        backward_spans = (starts << 32 | sentence_indices + 1)[
            starts >= self.sentence_bounds[self.sentence_owners]
        ]
        packed_spans = np.sort(np.concatenate((forward_spans, backward_spans)))
        return np.divmod(packed_spans[np.diff(packed_spans, prepend=-1) > 0], 1 << 32)

    def hashes(self) -> np.ndarray:
        """Return each span's 128-bit hash as a row of two int64 values."""
        content, word_offsets = self.words.respaced(
            np.where(self.closes_sentence, LINE_FEED, SPACE)
        )
        sentence_offsets = word_offsets[self.first_words]
        span_slices = map(
            slice,
            sentence_offsets[self.starts].tolist(),
            sentence_offsets[self.ends].tolist(),
        )
        digests = b"".join(
            xxh3_128_digest(content[span_slice]) for span_slice in span_slices
        )
        return np.frombuffer(digests, np.int64).reshape(-1, 2)


def _is_sentence_end(words: Words) -> np.ndarray:
    last_byte_offsets = words.ends - 1
    last_byte_offsets -= np.isin(
        words.data[last_byte_offsets], _CLOSING_PUNCTUATION
    ) & (last_byte_offsets > words.starts)
    ends_sentence = np.isin(words.data[last_byte_offsets], _SENTENCE_ENDS)
    line_end_words = (
        np.searchsorted(words.ends, np.flatnonzero(words.data == LINE_FEED), "right")
        - 1
    )
    ends_sentence[line_end_words[line_end_words >= 0]] = True
    return ends_sentence


def _find_long_sentence_splits(
    words: Words, ends_sentence: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the index of the first minimum-hash word in each sliding window that has no sentence-ending word."""
    last_words = np.flatnonzero(ends_sentence)
    run_lengths = np.diff(last_words, prepend=-1) - 1
    long_run_lengths = run_lengths[run_lengths >= window_size]
    word_indices = concat_ranges(
        last_words[run_lengths >= window_size] - long_run_lengths, long_run_lengths
    )
    if not len(word_indices):
        return word_indices
    word_lengths = (words.ends - words.starts)[word_indices]
    byte_sums = np.add.reduceat(
        words.data[concat_ranges(words.starts[word_indices], word_lengths)],
        sizes_to_offsets(word_lengths)[:-1],
        dtype=np.uint32,
    )
    window_starts = concat_ranges(
        sizes_to_offsets(long_run_lengths)[:-1], long_run_lengths - window_size + 1
    )
    return word_indices[
        window_starts
        + sliding_window_view(byte_sums * np.uint32(_HASH_MULTIPLIER), window_size)[
            window_starts
        ].argmin(axis=1)
    ]


def _hash_spans(rule: SpanRule, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in slice_batches(batches):
        spans = _Spans(batch["text"], rule)
        span_indices = np.arange(len(spans.owners)) - spans.bounds[spans.owners]
        yield [
            *spans.hashes().T,
            *(batch[name].take(spans.owners) for name in DOCUMENT_KEY),
            span_indices,
        ]


def _deduplicate_texts(
    rule: SpanRule, texts: pa.Array, first_spans: pa.Array
) -> pa.Array:
    spans = _Spans(texts, rule)
    is_duplicate = np.ones(len(spans.starts), bool)
    first_span_counts = pc.list_value_length(first_spans).fill_null(0).to_numpy()
    is_duplicate[
        np.repeat(spans.bounds[:-1], first_span_counts)
        + first_spans.flatten().to_numpy()
    ] = False
    is_removed = np.zeros(len(spans.sentence_owners), bool)
    is_removed[
        concat_ranges(
            spans.starts[is_duplicate], (spans.ends - spans.starts)[is_duplicate]
        )
    ] = True

    text_indices, starts, ends = _byte_ranges(spans, np.flatnonzero(is_removed))
    text_bounds = spans.words.text_bounds
    keep_mask = np.ones(len(spans.words.data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = keep_mask[text_bounds[1:] - 1] = (
        False
    )
    sizes = (
        np.diff(text_bounds)
        - 1
        - np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64)
    )
    deduplicated_texts = to_strings(
        spans.words.data[keep_mask], sizes_to_offsets(sizes)
    )

    removed_ranges = pa.StructArray.from_arrays(
        [starts - text_bounds[text_indices], ends - text_bounds[text_indices]],
        ["start", "end"],
    )
    fields = {
        "text": pc.if_else(texts.is_valid(), deduplicated_texts, None),
        "n_sentences": np.diff(spans.sentence_bounds),
        "n_removed": np.bincount(
            spans.sentence_owners[is_removed], minlength=len(texts)
        ),
        "removed_ranges": pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(text_indices, minlength=len(texts))),
            removed_ranges,
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _byte_ranges(
    spans: _Spans, sentence_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent sentences into byte ranges (text index, start, end), including trailing whitespace."""
    words = spans.words
    text_indices = spans.sentence_owners[sentence_indices]
    offsets = np.append(words.starts, len(words.data))[spans.first_words]
    starts = offsets[sentence_indices]
    ends = np.minimum(
        offsets[sentence_indices + 1], words.text_bounds[text_indices + 1] - 1
    )
    is_range_start = starts != np.roll(ends, 1)
    return (
        text_indices[is_range_start],
        starts[is_range_start],
        ends[np.roll(is_range_start, -1)],
    )
