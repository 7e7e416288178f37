"""Shifted Hilbert curves over random projections of unit vectors."""

from dataclasses import dataclass

import numpy as np

# A key has one bit per axis and level, and must fit in a signed 64-bit integer.
AXES, LEVELS = 15, 4
# Maximum shift of each curve's grid along each axis, as a fraction of the data range.
MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, levels: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given coordinates along the first axis.

    At each level, the lower bits are reflected and swapped to match the orientation of their
    sub-cube. The interleaved bits then form the Gray code of the index (Skilling, 2004).
    """
    axes = cells.copy()
    for level in range(levels - 1, 0, -1):
        lower_mask = (1 << level) - 1
        for axis in range(len(axes)):
            is_set = axes[axis] >> level & 1
            swap_mask = (axes[0] ^ axes[axis]) & lower_mask * (1 - is_set)
            axes[0] ^= swap_mask | lower_mask * is_set
            axes[axis] ^= swap_mask
    keys = np.zeros(cells.shape[1:], np.int64)
    for level in reversed(range(levels)):
        for coordinates in axes:
            keys = keys << 1 | (keys ^ coordinates >> level) & 1
    return keys


@dataclass(frozen=True)
class Curves:
    """The data mean, and each curve's projection (scaled to unit variance) and shift."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, count: int, seed: int) -> "Curves":
        """Fit ``count`` random curves to a sample of unit vectors."""
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        bases, _ = np.linalg.qr(rng.normal(size=(count, max(dimensions, AXES), AXES)))
        directions = bases[:, :dimensions].transpose(1, 2, 0).reshape(dimensions, -1)
        std = (sample @ directions).std(axis=0) + 1e-12
        shifts = rng.uniform(0, MAX_SHIFT, AXES * count)
        return cls(sample.mean(axis=0), directions / std, shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return Hilbert keys with one row per unit vector and one column per curve."""
        # Approximate the normal CDF so that vectors are evenly distributed across cells.
        quantiles = (1 + np.tanh(0.85 * (vectors - self.centre) @ self.projections)) / 2
        cells = ((quantiles + self.shifts) / (1 + MAX_SHIFT) * (1 << LEVELS)).astype(
            np.uint8
        )
        return hilbert_keys(
            cells.reshape(len(vectors), AXES, -1).transpose(1, 0, 2), LEVELS
        )
