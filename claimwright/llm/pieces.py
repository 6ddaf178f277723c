"""Tokenize documents and chunk long ones into pieces that fit in a training sequence."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from claimwright.llm.arrays import (
    sizes_to_offsets,
    from_strings,
    offsets_to_segment_ids,
    to_strings,
)
from claimwright.llm.documents import document_id, text_or_empty
from claimwright.llm.tasks import get_worker_cached, map_batches, slice_batches
from claimwright.llm.vocabularies import read_tokenizer_file
from claimwright.llm.words import SPACE, Words

TOKEN_ID_DTYPE = np.dtype("<u4")

# Number of words whose token ids each worker can cache to avoid retokenizing them.
WORD_CACHE_SIZE = 1 << 20

_REMEMBERED_BYTES = 16
_REMEMBERED_IDS = 8
_MAX_CREDITS = 3
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLICE_BYTES = 4 << 20
_WORD_BATCH_SIZE = 128
_WHITESPACE_PROBES = (
    "one two\tthree",
    " Lead,  and trail. ",
    "line\n\nbreak\r\n1 2\x0b3\x0c!",
    "it 's ' s",
)


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of ``max_length`` tokens plus any remainder.

    ``tokenizer_file`` is a JSON file from the tokenizers library. Returns one row per piece with ``doc_id``,
    a zero-based ``piece`` index, ``start`` (token offset in the document), ``length``, and the token ``ids``
    as little-endian 32-bit integers.

    A null or empty text yields only ``end_id``, and texts are never truncated. Every input row gets its own
    pieces, even if its id is null or duplicated. Other columns are ignored. Empty input produces an empty result.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        read_tokenizer_file(spark, tokenizer_file)
    )
    tokenize_batches = partial(_tokenize_and_chunk, definition, max_length, end_id)
    return map_batches(
        docs.select(document_id(), text_or_empty()), tokenize_batches, _PIECE_SCHEMA
    )


def _tokenize_and_chunk(
    definition: Broadcast,
    max_length: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    encode = get_worker_cached(_build_encoder, definition.value)
    for batch in slice_batches(batches, _SLICE_BYTES):
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_offsets = sizes_to_offsets(-(-doc_lengths // max_length))
        doc_indices = offsets_to_segment_ids(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * max_length, max_length
        )
        id_bytes = to_strings(
            ids.view(np.uint8),
            sizes_to_offsets(piece_lengths * TOKEN_ID_DTYPE.itemsize),
            pa.binary(),
        )
        yield [
            batch["doc_id"].take(doc_indices),
            piece_indices,
            piece_indices * max_length,
            piece_lengths,
            id_bytes,
        ]


def _build_encoder(
    definition: bytes,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts as a flat array of token ids and per-text offsets."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        WordEncoder(tokenizer).encode
        if _ignores_whitespace(tokenizer)
        else partial(_encode_whole_texts, tokenizer)
    )


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer drops whitespace, so that encoding word by word gives the same ids."""
    return all(
        tokenizer.encode(probe, add_special_tokens=False).ids
        == tokenizer.encode(
            probe.split(), is_pretokenized=True, add_special_tokens=False
        ).ids
        for probe in _WHITESPACE_PROBES
    )


def _encode_whole_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        np.array(
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )
        for text in texts
    ]
    return np.concatenate(encoded), sizes_to_offsets([len(ids) for ids in encoded])


class WordEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses.

    Short words with few tokens are stored in a direct-mapped cache. In each batch, a hit adds a credit to the
    entry, up to ``_MAX_CREDITS``, and a collision removes one, or evicts the entry if it has none left.
    """

    def __init__(self, tokenizer: Tokenizer, cache_size: int = WORD_CACHE_SIZE):
        self._tokenizer = tokenizer
        self._words = np.full((cache_size, _REMEMBERED_BYTES), SPACE, np.uint8).view(
            np.uint64
        )
        self._ids = np.zeros((cache_size, _REMEMBERED_IDS), TOKEN_ID_DTYPE)
        self._counts = np.zeros(cache_size, np.int8)
        self._credits = np.zeros(cache_size, np.int8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        vocabulary, vocab_indices = words.distinct()
        id_bytes, word_offsets = from_strings(
            self._look_up(vocabulary).take(vocab_indices)
        )
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            word_offsets[words.bounds] // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes and update the cache."""
        padded = pc.binary_slice(
            pc.ascii_rpad(vocabulary, _REMEMBERED_BYTES).cast(pa.binary()),
            0,
            _REMEMBERED_BYTES,
        )
        keys = from_strings(padded)[0].reshape(-1, _REMEMBERED_BYTES).view(np.uint64)
        slots = ((keys ^ keys >> 32) @ _HASH_MULTIPLIERS >> 32) % len(self._counts)
        is_short = pc.binary_length(vocabulary).to_numpy() <= _REMEMBERED_BYTES
        is_hit = is_short & (self._words[slots] == keys).all(axis=1)

        counts = self._counts[slots].astype(np.int64)
        new_ids, counts[~is_hit] = self._tokenize(vocabulary.filter(~is_hit))
        ids = np.empty(counts.sum(), TOKEN_ID_DTYPE)
        is_cached_id = np.repeat(is_hit, counts)
        offsets = sizes_to_offsets(counts)
        ids[is_cached_id] = self._ids[slots[is_hit]][
            np.arange(_REMEMBERED_IDS) < counts[is_hit, None]
        ]
        ids[~is_cached_id] = new_ids

        candidates = np.flatnonzero(
            ~is_hit & is_short & (counts > 0) & (counts <= _REMEMBERED_IDS)
        )
        candidate_slots, first_indices = np.unique(slots[candidates], return_index=True)
        self._credits[slots[is_hit]] = np.minimum(
            self._credits[slots[is_hit]] + 1, _MAX_CREDITS
        )
        has_credit = self._credits[candidate_slots] > 0
        self._credits[candidate_slots[has_credit]] -= 1
        insert_slots = candidate_slots[~has_credit]
        insert_indices = candidates[first_indices[~has_credit]]
        self._words[insert_slots], self._counts[insert_slots] = (
            keys[insert_indices],
            counts[insert_indices],
        )
        self._ids[insert_slots] = ids.take(
            offsets[insert_indices, None] + np.arange(_REMEMBERED_IDS), mode="clip"
        )
        return to_strings(
            ids.view(np.uint8), offsets * TOKEN_ID_DTYPE.itemsize, pa.binary()
        ).cast(pa.large_binary())

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count of each word."""
        ids = [np.zeros(0, TOKEN_ID_DTYPE)]
        counts = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = (
                words[start : start + _WORD_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
            counts[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
        return np.concatenate(ids), counts
