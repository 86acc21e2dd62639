"""Sort keys for projected vectors on shifted Hilbert curves (Liao, Lopez and Leutenegger, ICDE 2001)."""

from dataclasses import dataclass

import numpy as np

KEY_BITS = 62
# Half-width of the grid around the data mean, in standard deviations, before a random shift of up to one more.
GRID_STDDEVS = 4


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves, each with its own projection and shift, scaled so that the data fills the unit cube.

    Maximum inner product search reduces to nearest neighbor search when all vectors lie on one sphere (Bachrach et al.,
    RecSys 2014). Candidates are mapped onto it by adding a coordinate, and queries by normalization, which preserves
    their ranking of the candidates.
    """

    radius: float
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, num_curves: int, dimensions: int
    ) -> "Curves":
        """Fit curves on random subspaces biased towards the highest-variance directions of `sample`."""
        points = _project_to_sphere(sample, radius)
        mean = points.mean(axis=0)
        centered = points - mean
        dimensions = min(dimensions, points.shape[1])
        rng = np.random.default_rng(0)
        projections, shifts = [], []
        for _ in range(num_curves):
            basis, _ = np.linalg.qr(
                centered.T @ (centered @ rng.normal(size=(points.shape[1], dimensions)))
            )
            basis = basis @ np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
            basis /= 2 * GRID_STDDEVS * max((centered @ basis).std(), 1e-9)
            projections.append(basis)
            shifts.append(
                0.5 + rng.uniform(-1, 1, dimensions) / (2 * GRID_STDDEVS) - mean @ basis
            )
        return cls(radius, np.array(projections), np.array(shifts))

    def keys(self, vectors: np.ndarray, are_queries: bool) -> np.ndarray:
        """Return a matrix of Hilbert keys with one row per vector and one column per curve."""
        if are_queries:
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            points = _project_to_sphere(
                vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 1.0
            )
        else:
            points = _project_to_sphere(vectors, self.radius)
        bits = min(KEY_BITS // self.shifts.shape[1], 20)
        projected = (
            points @ projection + shift
            for projection, shift in zip(self.projections, self.shifts)
        )
        quantized = (
            np.clip(coords * 2**bits, 0, 2**bits - 1).astype(np.int64)
            for coords in projected
        )
        return np.stack(
            [compute_hilbert_keys(cells, bits) for cells in quantized], axis=1
        )


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given as a row of `bits`-bit coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_bits)
            axis ^= swap_bits
    # Interleaving the bits level by level gives the key's Gray code, which is decoded here.
    keys = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> level) & 1
            keys = keys << 1 | parity
    return keys


def _project_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )
