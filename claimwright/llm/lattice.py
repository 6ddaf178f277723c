"""Segmentation lattices of words over a subword vocabulary."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from claimwright.llm.arrays import from_strings, offsets_to_segment_ids

# End of text is a sentinel word with its own piece. Real words are never empty and never contain this piece.
END_WORD = ""
END_PIECE = b"\n"

_WORD_START = "▁"
_PRIOR_END_PROBABILITY = 1e-3


def read_vocabulary(model: bytes) -> tuple[list[bytes], np.ndarray]:
    """Return a SentencePiece model's pieces and their probabilities, adding any missing single-byte pieces.

    Unigram model scores are log probabilities. BPE model scores are integers that only rank the pieces,
    so they are converted to probabilities using Zipf's law.
    """
    processor = SentencePieceProcessor(model_proto=model)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([processor.get_score(piece_id) for piece_id in ids])
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
    weights = 1 / ranks if np.array_equal(scores, scores.round()) else np.exp(scores)

    pieces = (
        processor.id_to_piece(piece_id).replace(_WORD_START, " ").encode()
        for piece_id in ids
    )
    vocabulary = dict.fromkeys((bytes([byte]) for byte in range(256)), weights.min())
    vocabulary |= dict(zip(pieces, weights, strict=True)) | {
        END_PIECE: _PRIOR_END_PROBABILITY * weights.sum()
    }
    probabilities = np.array(list(vocabulary.values()))
    return list(vocabulary), probabilities / probabilities.sum()


class PieceTrie:
    """Trie for finding all occurrences of vocabulary pieces in a byte array."""

    def __init__(self, pieces: Sequence[bytes]):
        # Breadth-first order keeps the branches sorted and makes branch ``i`` lead to node ``i + 1``.
        prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        )
        prefixes.sort(key=len)
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._branches = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def occurrences(self, data: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return a 3 x N array of start, end and piece id for all matches with ``end <= limits[start]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = []
        while len(starts):
            ends = starts + len(matches) + 1
            branch_keys = nodes << 8 | data[ends - 1]
            nodes = np.searchsorted(self._branches, branch_keys, "right")
            in_trie = self._branches[nodes - 1] == branch_keys
            piece_ids = self._piece_at[nodes]
            is_match = in_trie & (piece_ids >= 0)
            can_extend = in_trie & (ends < limits[starts])
            matches.append(
                np.stack((starts[is_match], ends[is_match], piece_ids[is_match]))
            )
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return np.hstack(matches)


class Lattice:
    """Segmentation lattice for a batch of words, each prefixed with a space.

    A word of ``n`` bytes has ``n + 1`` nodes and one edge per matching piece. The forward and backward passes
    are vectorized across words: edges that start at the same offset within their word form one layer.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        prefixed_words = pc.if_else(
            pc.equal(words, END_WORD),
            END_PIECE.decode(),
            pc.binary_replace_slice(words, 0, 0, " "),
        )
        data, offsets = from_strings(prefixed_words)
        word_indices = offsets_to_segment_ids(offsets)
        starts, ends, piece_ids = trie.occurrences(data, offsets[word_indices + 1])
        depths = starts - offsets[word_indices[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._words = word_indices[starts[order]]
        self._pieces = piece_ids[order]
        self._sources, self._targets = (
            starts[order] + self._words,
            ends[order] + self._words,
        )
        layer_offsets = [0, *np.cumsum(np.bincount(depths)).tolist()]
        self._layers = list(map(slice, layer_offsets, layer_offsets[1:]))
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        return self._forward(log_probabilities[self._pieces])[self._last]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by ``word_counts``."""
        weights = log_probabilities[self._pieces]
        log_alpha = self._forward(weights)
        log_beta = self._sweep(
            weights, self._last, self._targets, self._sources, self._layers[::-1]
        )
        posteriors = np.exp(
            log_alpha[self._sources]
            + weights
            + log_beta[self._targets]
            - log_alpha[self._last][self._words]
        )
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(log_probabilities)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            weights, self._first, self._sources, self._targets, self._layers
        )

    def _sweep(
        self,
        weights: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        layers: list[slice],
    ) -> np.ndarray:
        """For each node, return the log of the total weight of all paths from its word's start node."""
        log_mass = np.full(self._last[-1] + 1, -np.inf)
        log_mass[start_nodes] = 0
        for layer in layers:
            np.logaddexp.at(
                log_mass, targets[layer], log_mass[sources[layer]] + weights[layer]
            )
        return log_mass
