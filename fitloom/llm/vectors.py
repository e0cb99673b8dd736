"""Helpers for columns of variable-length vectors. Missing components are treated as zeros."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import to_numpy_vector
from fitloom.functions.columns import ColumnOrName, column

# Every double of at least this magnitude is an integer.
_EXACT_DOUBLE_LIMIT = 2.0**52
_CELLS_PER_MATRIX = 2**20


def is_finite(vector: ColumnOrName) -> Column:
    """Return false if the vector is null or has a null, NaN or infinite component, else true."""
    return F.coalesce(
        F.forall(column(vector), lambda x: F.abs(x) < float("inf")), F.lit(False)
    )


def quantize(vector: ColumnOrName, scale: float) -> Column:
    """Map each component to `floor(scale * x)` as a double, or null if that is null or non-finite."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        floored = F.when(
            F.abs(scaled) < _EXACT_DOUBLE_LIMIT, F.floor(scaled).cast("double")
        )
        return floored.when(F.abs(scaled) < float("inf"), scaled)

    return F.transform(column(vector), quantize_component)


def get_count_and_modal_width(
    df: DataFrame, vector_col: str = "vector"
) -> tuple[int, int]:
    """Return the row count and the most common vector length (at least 1)."""
    n_rows, width = df.agg(
        F.count("*"), F.mode(F.size(vector_col), deterministic=True)
    ).first()
    return n_rows, width or 1


def to_truncated_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with each vector truncated or zero-padded to `width` components."""
    values, lengths = _flatten_vectors(vectors)
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = values[
        _element_positions(lengths) < width
    ]
    return matrix


def tails(vectors: pa.Array, width: int) -> dict[int, np.ndarray]:
    """Return the components beyond `width`, keyed by row index.

    Storing them separately keeps one long vector from widening the whole matrix.
    """
    values, lengths = _flatten_vectors(vectors)
    ends = np.cumsum(lengths)
    long_rows = np.flatnonzero(lengths > width).tolist()
    return {
        row: values[ends[row] - lengths[row] + width : ends[row]] for row in long_rows
    }


def truncate_with_tail_norms(vectors: pa.Array, width: int) -> np.ndarray:
    """Return the truncated matrix plus a column of tail norms, which preserves each row's norm."""
    points = np.pad(to_truncated_matrix(vectors, width), ((0, 0), (0, 1)))
    for row, tail in tails(vectors, width).items():
        points[row, -1] = np.hypot.reduce(np.abs(tail))
    return points


def iter_matrix_batches(vectors: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the truncated matrix in row batches, to limit memory use for wide vectors."""
    batch_size = max(_CELLS_PER_MATRIX // width, 1)
    return (
        to_truncated_matrix(vectors[start : start + batch_size], width)
        for start in range(0, len(vectors), batch_size)
    )


def inner_product(a: np.ndarray, b: np.ndarray):
    """Return the inner product of two vectors whose lengths may differ."""
    return a[: len(b)] @ b[: len(a)]


def _flatten_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(vectors).fill_null(0)
    return to_numpy_vector(pc.list_flatten(vectors)), to_numpy_vector(lengths, np.int64)


def _element_positions(lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
