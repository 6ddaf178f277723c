"""Binary quantization of randomly rotated unit vectors, with unbiased cosine estimates and confidence bounds.

A vector's code is the sign bits of its rotated coordinates, which identify a hypercube vertex. Its correction
factor is its inner product with that vertex. A query unit vector's inner product with the vertex, divided by
the factor, is an unbiased estimate of their cosine similarity with sub-Gaussian error. The query vector is
quantized to 4 bits per coordinate, using stochastic rounding to keep the estimate unbiased.

See Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound" (2024).
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_MAX_QUANTIZATION_LEVEL = 15
_WORD_BITS = 64


@dataclass(frozen=True)
class Codes:
    """Quantized vectors of the same dimension, one per row. ``signs`` and ``levels`` are packed into bytes."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    lowest: np.ndarray
    step: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> "Codes":
        return Codes(**{name: values[rows] for name, values in vars(self).items()})


def encode(unit_vectors: np.ndarray, seed: int) -> Codes:
    """Rotate unit vectors and quantize them to sign bits and 4-bit levels."""
    rotation, dither = _random_rotation(unit_vectors.shape[1], seed)
    rotated = unit_vectors @ rotation
    min_values = rotated.min(axis=1)
    step = np.maximum(rotated.max(axis=1) - min_values, 1e-12) / _MAX_QUANTIZATION_LEVEL
    levels = np.minimum(
        (rotated - min_values[:, None]) / step[:, None] + dither,
        _MAX_QUANTIZATION_LEVEL,
    ).astype(np.uint8)
    high_nibbles, low_nibbles = np.hsplit(levels, 2)
    return Codes(
        signs=np.packbits(rotated > 0, axis=1),
        factor=(np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])).astype(
            np.float32
        ),
        levels=high_nibbles << 4 | low_nibbles,
        lowest=min_values.astype(np.float32),
        step=step.astype(np.float32),
    )


def estimate_cosines(stored: Codes, queries: Codes) -> np.ndarray:
    """Return unbiased cosine similarity estimates between stored vectors (rows) and queries (columns)."""
    bits = np.unpackbits(stored.signs, axis=1).astype(np.float32)
    scaled_vertices = (2 * bits - 1) / (stored.factor[:, None] * bits.shape[1] ** 0.5)
    levels = np.hstack((queries.levels >> 4, queries.levels & _MAX_QUANTIZATION_LEVEL))
    return (
        scaled_vertices @ (levels * queries.step[:, None] + queries.lowest[:, None]).T
    )


def may_reach_threshold(
    stored: Codes, queries: Codes, threshold: float, risk: float
) -> np.ndarray:
    """Return a mask of the pairs whose upper confidence bound on cosine similarity is at least ``threshold``.

    The false negative probability per pair is at most ``risk``. The quantization error is orthogonal to the
    stored vector, so its effect scales with the sine of the pair's angle, which the threshold bounds.
    """
    n_bits = 8 * stored.signs.shape[1]
    squared_factor = stored.factor[:, None] ** 2
    sign_variance = (1 - squared_factor) * (1 - threshold**2) / (n_bits - 1)
    rounding_variance = queries.step[None, :] ** 2 / 4
    margin = np.sqrt(
        (sign_variance + rounding_variance)
        * (np.float32(-2 * np.log(risk)) / squared_factor)
    )
    return estimate_cosines(stored, queries) + margin >= threshold


@lru_cache(maxsize=4)
def _random_rotation(length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a uniformly random isometry and a dither offset for each output dimension.

    The output dimension is ``length`` rounded up to a multiple of the 64-bit word size.
    """
    rng = np.random.default_rng([seed, length])
    n_bits = -(-length // _WORD_BITS) * _WORD_BITS
    q, r = np.linalg.qr(rng.standard_normal((n_bits, length)))
    return (q * np.sign(np.diag(r))).T, rng.random(n_bits)
