"""Matrix-free PCA whitening of embeddings.

Jacobi-Davidson needs only products of the covariance with a few vectors. Each product is one scan:
a task centres its rows X, computes `(X @ V).T @ X` for those vectors V, and returns a matrix the
size of V. Rows are never shuffled, and no cost is quadratic in the embedding width.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import to_list_array
from fitloom.functions.columns import column
from fitloom.llm.batches import limit_arrow_batch_size
from fitloom.llm.jacobi_davidson import (
    EigensolverConfig,
    compute_top_eigenpairs,
    precision,
)
from fitloom.llm.vectors import is_finite, iter_matrix_batches
from fitloom.operators.sums import sum_matrices


@dataclass(frozen=True)
class CompensatedMean:
    """A mean stored as an estimate plus a correction, so centring stays precise at large offsets."""

    rough: np.ndarray
    rest: np.ndarray

    def centre(self, points: np.ndarray) -> np.ndarray:
        return (points - self.rough) - self.rest


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    The columns of `components` are unit eigenvectors, in descending order of `variances`. All
    variances use the divisor `n_rows`; `total_variance` is the trace of the covariance.
    """

    n_rows: int
    mean: CompensatedMean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)


def fit_whitening(
    df: DataFrame,
    n_components: int = 32,
    vector_col: str = "embedding",
    solver_config: EigensolverConfig = EigensolverConfig(),
) -> WhiteningModel:
    """Fit the top principal components on all rows, to double precision.

    Vectors that are null or have a null or non-finite entry are excluded. Shorter vectors,
    including empty ones, are zero-padded, and duplicate rows all count. Repeated eigenvalues get an
    arbitrary orthonormal basis of their eigenspace. Zero-variance directions cannot be whitened, so
    low-rank data gives fewer components, and empty input gives none. Other columns are ignored.
    The input is scanned many times, so materialize it first if it is expensive to compute.
    """
    if n_components < 1:
        raise ValueError("n_components must be positive")
    covariance = _CovarianceOperator(df, vector_col)
    variances = np.empty(0)
    components = np.empty((covariance.width, 0))
    if covariance.trace:
        eigenpairs = compute_top_eigenpairs(
            covariance.times, covariance.width, n_components, solver_config
        )
        has_variance = eigenpairs[0] > precision(covariance.width) * eigenpairs[0][0]
        variances = eigenpairs[0][has_variance]
        components = eigenpairs[1][:, has_variance]
        dominant_entries = components[
            np.abs(components).argmax(axis=0), np.arange(len(variances))
        ]
        components = components * np.sign(dominant_entries)
    return WhiteningModel(
        covariance.n_rows, covariance.mean, components, variances, covariance.trace
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    vector_col: str = "embedding",
    whitened_col: str = "whitened",
) -> DataFrame:
    """Add a column of centred projections scaled to unit variance, without a shuffle.

    Vectors that `fit_whitening` would exclude map to null, and entries beyond the fitted width do
    not contribute. Duplicate rows and other columns pass through, but an existing `whitened_col` is
    replaced. Empty input gives empty output.
    """
    limit_arrow_batch_size(df.sparkSession)
    mean = model.mean
    projection = model.components / np.sqrt(model.variances)

    def project(batch: pa.Array) -> pa.Array:
        with np.errstate(invalid="ignore"):
            chunks = [
                mean.centre(points) @ projection
                for points in iter_matrix_batches(batch, len(projection))
            ]
        return to_list_array(np.vstack(chunks))

    projected = F.arrow_udf(project, "array<double>")(column(vector_col))
    return df.withColumn(whitened_col, F.when(is_finite(vector_col), projected))


def identity_error(df: DataFrame, whitened_col: str = "whitened") -> float:
    """Return the largest absolute entry of covariance minus identity, or 0 if there are no vectors."""
    covariance = _CovarianceOperator(
        df.filter(F.size(column(whitened_col)) > 0), whitened_col
    )
    identity = np.eye(covariance.width)
    return (
        float(np.abs(covariance.times(identity) - identity).max())
        if covariance.n_rows
        else 0.0
    )


class _CovarianceOperator:
    """The covariance of a column's finite vectors, as a matrix-free linear operator."""

    def __init__(self, df: DataFrame, vector_col: str):
        limit_arrow_batch_size(df.sparkSession)
        vectors_df = df.select(column(vector_col).alias("vector"))
        size = F.array_size("vector")
        shape = (
            vectors_df.filter(is_finite("vector"))
            .agg(F.count("*"), F.max(size))
            .first()
        )
        self.n_rows, self.width = shape[0], shape[1] or 1
        self.rows = vectors_df.filter(size <= self.width)
        self.mean = CompensatedMean(*np.zeros((2, self.width)))
        self.trace = 0.0
        if self.n_rows:
            (approx_mean,) = self._average(
                lambda points: points.sum(axis=0, keepdims=True)
            )
            correction, mean_squares = self._average(
                lambda points: _compute_power_sums(points - approx_mean)
            )
            variances = mean_squares - correction**2
            self.mean = CompensatedMean(approx_mean, correction)
            self.trace = float(
                variances[variances > precision(self.n_rows) * mean_squares].sum()
            )

    def times(self, directions: np.ndarray) -> np.ndarray:
        mean = self.mean

        def compute_partial_product(points: np.ndarray) -> np.ndarray:
            centred = mean.centre(points)
            return (centred @ directions).T @ centred

        return self._average(compute_partial_product).T

    def _average(self, sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        width = self.width

        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            chunks = iter_matrix_batches(batch["vector"], width)
            return sum(
                sum_fn(points[np.isfinite(points).all(axis=1)]) for points in chunks
            )

        return sum_matrices(self.rows, sum_batch) / self.n_rows


def _compute_power_sums(points: np.ndarray) -> np.ndarray:
    return np.stack([points.sum(axis=0), np.square(points).sum(axis=0)])
