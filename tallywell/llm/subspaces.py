"""Subspace partitioning for a similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity c have squared distance 2 - 2c. When the dimensions are split
into blocks, the per-block squared distances sum to that value, so at least one block is within its
proportional share. A random rotation first spreads each vector evenly across the blocks. Rotated
coordinates are quantized to integers so that all tasks agree exactly on every candidate pair; the
search radius allows for the rounding error.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallywell.llm.arrays import odd_constants

_SCALE = 32000


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Return L2-normalized matrix rows. Vectors must be finite, non-zero and of equal dimension."""
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class Subspaces:
    """A partitioning of `dims` dimensions into blocks of about `block_dims` each."""

    dims: int
    block_dims: int
    threshold: float

    @property
    def blocks(self) -> list[slice]:
        """The slice of dimensions for each block."""
        count = math.ceil(self.dims / self.block_dims)
        return [
            slice(self.dims * i // count, self.dims * (i + 1) // count)
            for i in range(count)
        ]

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Apply a fixed random rotation to unit vectors and quantize the result to int16."""
        gaussian = np.random.default_rng(self.dims).normal(size=(self.dims, self.dims))
        q, r = np.linalg.qr(gaussian)
        return np.rint(vectors @ (q * np.sign(np.diag(r))) * _SCALE).astype(np.int16)

    def radius(self, width: int) -> float:
        """Return the maximum distance of matching vectors in their closest block of this width."""
        max_sq_dist = (2 - 2 * self.threshold) * width / self.dims
        return _SCALE * math.sqrt(max_sq_dist) + math.sqrt(width) + 1

    def in_range(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the `left` and `right` points within one block's radius."""
        left = left.astype(np.float64)
        right = right.astype(np.float64)
        partial_sq_dist = left @ (-2 * right.T)
        partial_sq_dist += (right**2).sum(axis=1)
        max_sq_dist = math.ceil(self.radius(left.shape[1]) ** 2)
        return partial_sq_dist <= (max_sq_dist - (left**2).sum(axis=1))[:, None]

    def cells(
        self, points: np.ndarray, n_cells: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign one block's points to a grid of about `n_cells` cells.

        Returns row indices, cell IDs and a mask marking each point's home (containing) cell. A
        point is also replicated to every cell within its radius that has a higher ID, so two points
        in range share exactly one cell that is the home cell of either.
        """
        radius = self.radius(points.shape[1])
        n_axes = min(math.ceil(math.log2(n_cells)), points.shape[1])
        width = 2.0 * _SCALE
        if n_cells > 2**n_axes:
            width = (
                2 * _SCALE * math.sqrt(math.pi / self.dims) / n_cells ** (1 / n_axes)
            )
        width = math.ceil(max(width, 2 * radius + 2))
        coords, offset = np.divmod(points[:, :n_axes].astype(np.int64), width)
        edge_dist = np.minimum(offset, width - offset)
        step = np.where(2 * offset < width, -1, 1)
        strides = odd_constants(n_axes, seed=0).view(np.int64)
        home_cell = coords @ strides

        row = np.arange(len(points))
        cell = home_cell
        sq_dist = np.zeros(len(points))
        for axis in range(n_axes):
            next_sq_dist = sq_dist + edge_dist[row, axis] ** 2
            nearby = np.flatnonzero(next_sq_dist <= math.ceil(radius**2))
            cell = np.concatenate(
                [cell, cell[nearby] + step[row[nearby], axis] * strides[axis]]
            )
            row = np.concatenate([row, row[nearby]])
            sq_dist = np.concatenate([sq_dist, next_sq_dist[nearby]])
        row, cell = row[cell >= home_cell[row]], cell[cell >= home_cell[row]]
        return row, cell, cell == home_cell[row]
