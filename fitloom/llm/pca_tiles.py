"""Tiled all-pairs cosine similarity search, with pruning along the principal axes.

The dot product of two unit vectors is at most the dot product of their leading coordinates plus the
product of their suffix norms. Each tile accumulates further coordinates only for rows and columns
with a pair that can still reach the threshold, and stops early when no such pair remains.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fitloom.arrow import to_numpy_vector
from fitloom.llm.vectors import inner_product, truncate_with_tail_norms

TILE_ROWS = 256
INITIAL_DIMENSIONS = 16
_ROUNDING_TOLERANCE = 1e-9


class Tile(NamedTuple):
    """A block of results: `linked[i, j]` is true if `rows[i]` and `columns[j]` are a match."""

    rows: np.ndarray
    columns: np.ndarray
    linked: np.ndarray


def reach(threshold: float) -> float:
    """Return the maximum distance along any axis between unit vectors with cosine `threshold`."""
    return float(np.sqrt(2 * (1 - threshold + _ROUNDING_TOLERANCE)))


def normalize_and_truncate(
    vectors: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first `width` components of the normalised vectors, and their tail norms."""
    points = truncate_with_tail_norms(vectors, width)
    # Rescale first, since squaring very large or small components would overflow or underflow.
    points /= np.abs(points).max(axis=1, keepdims=True)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return points[:, :-1], points[:, -1]


class TiledComparison:
    """Compare non-zero `vectors` along orthonormal `axes`. Sort by the first to skip most tiles.

    `n_products` counts the coordinate multiplications performed.
    """

    def __init__(self, vectors: pa.Array, axes: np.ndarray, threshold: float):
        self.vectors = vectors
        self.threshold = threshold
        self.n_products = 0
        points, tail_norms = normalize_and_truncate(vectors, len(axes))
        stage_bounds = [0]
        while stage_bounds[-1] < len(axes):
            stage_bounds.append(2 * stage_bounds[-1] or INITIAL_DIMENSIONS)
        self.stages = [
            points @ axes[:, start:end] for start, end in pairwise(stage_bounds)
        ]
        self.lead = self.stages[0][:, 0]
        squared_norms = [np.square(stage).sum(axis=1) for stage in self.stages[1:]] + [
            tail_norms**2
        ]
        self.suffix_norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])

    def tiles(self, left: np.ndarray, right: np.ndarray) -> Iterator[Tile]:
        """Yield tiles of matches between each index in `left` and the higher indices in `right`."""
        max_distance = reach(self.threshold)
        column_spans = list(self._spans(right))
        for rows, row_min, row_max in self._spans(left):
            for columns, col_min, col_max in column_spans:
                if (
                    rows[0] < columns[-1]
                    and max(col_min - row_max, row_min - col_max) <= max_distance
                ):
                    tile = self._compare(rows, columns)
                    if tile.linked.any():
                        yield tile

    def _spans(self, indices: np.ndarray) -> Iterator[tuple[np.ndarray, float, float]]:
        for start in range(0, len(indices), TILE_ROWS):
            block = indices[start : start + TILE_ROWS]
            yield block, self.lead[block].min(), self.lead[block].max()

    def _compare(self, rows: np.ndarray, columns: np.ndarray) -> Tile:
        products = 0.0
        candidates = rows[:, None] < columns
        for stage, suffix_norm in zip(self.stages, self.suffix_norms, strict=True):
            self.n_products += candidates.size * stage.shape[1]
            products = products + stage[rows] @ stage[columns].T
            candidates &= (
                products + np.outer(suffix_norm[rows], suffix_norm[columns])
                >= self.threshold - _ROUNDING_TOLERANCE
            )
            active = candidates.any(axis=1), candidates.any(axis=0)
            rows = rows[active[0]]
            columns = columns[active[1]]
            products = products[np.ix_(*active)]
            candidates = candidates[np.ix_(*active)]
            if not len(rows):
                break

        # Only pairs right at the threshold or with components beyond the axes need an exact check.
        lower_bounds = products - np.outer(suffix_norm[rows], suffix_norm[columns])
        for i, j in np.argwhere(
            candidates & (lower_bounds < self.threshold + _ROUNDING_TOLERANCE)
        ):
            candidates[i, j] = self._cosine(rows[i], columns[j]) >= self.threshold
        return Tile(rows, columns, candidates)

    def _cosine(self, *pair: int) -> float:
        raw_vectors = (to_numpy_vector(self.vectors[index].values) for index in pair)
        a, b = (
            np.ldexp(vector, -np.frexp(np.abs(vector).max())[1])
            for vector in raw_vectors
        )
        return inner_product(a, b) / (np.linalg.norm(a) * np.linalg.norm(b))
