"""Compute sort keys for vectors on randomly projected and shifted Hilbert curves."""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Vectors are projected to DIMENSIONS dimensions, each quantized to BITS_PER_DIMENSION bits, giving 60-bit keys.
DIMENSIONS = 10
BITS_PER_DIMENSION = 6


@dataclass(frozen=True)
class HilbertCurves:
    """A family of Hilbert curves, each with its own projection and grid shift so their cell boundaries differ."""

    count: int = 8
    seed: int = 0

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a matrix of Hilbert keys with one row per unit vector and one column per curve."""
        projections, shifts = _sample_projections(self, unit_vectors.shape[1])
        # Projected coordinates are roughly standard normal, so the logistic function makes them roughly uniform.
        uniform = 1 / (
            1 + np.exp(-1.7 * (np.tensordot(unit_vectors, projections, 1) + shifts))
        )
        cells = np.minimum(
            uniform * 2**BITS_PER_DIMENSION, 2**BITS_PER_DIMENSION - 1
        ).astype(np.int64)
        return hilbert_keys(cells.reshape(-1, DIMENSIONS), BITS_PER_DIMENSION).reshape(
            len(unit_vectors), self.count
        )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # Invert the low bits of the first axis, or swap them with those of the current axis.
            is_set = axis >> level & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are the Gray code of the key, so decode them one at a time.
            keys = keys << 1 | (keys & 1) ^ (axis >> level & 1)
    return keys


@lru_cache(maxsize=4)
def _sample_projections(
    curves: HilbertCurves, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(curves.seed)
    projections = rng.standard_normal((dimensions, curves.count, DIMENSIONS))
    return projections, rng.uniform(-0.5, 0.5, (curves.count, DIMENSIONS))
