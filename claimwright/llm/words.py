"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimwright.llm.arrays import (
    sizes_to_offsets,
    from_strings,
    offsets_to_segment_ids,
    to_strings,
)

SPACE, LINE_FEED = ord(" "), ord("\n")


class Words:
    """A batch of texts split into words on ASCII whitespace. A null text has no words.

    ``data`` holds the concatenated bytes with a line feed appended to each text, and ``text_bounds`` holds the
    byte offsets of the texts. Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains the words from
    ``bounds[t]`` up to but excluding ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.text_bounds = from_strings(terminated_texts)
        self._inside = self._word_bytes()
        word_boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def _word_bytes(self) -> np.ndarray:
        return (self.data != SPACE) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = to_strings(
            self.data[self._inside], sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def respaced(
        self, separators: np.ndarray | int = SPACE
    ) -> tuple[bytes, np.ndarray]:
        """Return the words as bytes with exactly one separator after each, and their offsets including separators."""
        data = self.data.copy()
        keep_mask = self._inside.copy()
        data[self.ends], keep_mask[self.ends] = separators, True
        return data[keep_mask].tobytes(), sizes_to_offsets(self.ends - self.starts + 1)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts))
