"""Matrix-free computation of the leading eigenpairs of a covariance matrix.

Implements the block Jacobi-Davidson method (Sleijpen and van der Vorst, 1996). Each matrix product
costs one table scan regardless of the number of vectors, so all unconverged pairs are batched.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

LinearOperator = Callable[[np.ndarray], np.ndarray]

_EPSILON = np.finfo(float).eps
# A direction is linearly dependent if less than this fraction of its norm remains after
# orthogonalization against the search space.
_LINEAR_DEPENDENCE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class EigensolverConfig:
    """Settings for the Jacobi-Davidson eigensolver.

    The search space restarts at `space_factor` vectors per requested eigenpair. Each correction
    solve uses at most `inner_steps` matrix products. The solver raises an error if it has not
    converged after `max_rounds` outer iterations.
    """

    space_factor: int = 6
    inner_steps: int = 12
    max_rounds: int = 200
    seed: int = 0


def precision(width: int) -> float:
    """Return the rounding error of a matrix product, relative to the largest eigenvalue."""
    return 16 * _EPSILON * np.sqrt(width)


def compute_top_eigenpairs(
    matmul: LinearOperator,
    width: int,
    k: int,
    config: EigensolverConfig = EigensolverConfig(),
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` largest eigenvalues in descending order and their unit eigenvectors as columns.

    Every residual norm is at most `precision(width)` times the largest eigenvalue. Eigenpairs are
    locked in descending order, so none is skipped.
    """
    k = min(k, width)
    rng = np.random.default_rng(config.seed)
    eigenvalues = np.empty(0)
    locked_vectors = np.empty((width, 0))
    basis = _orthonormalize_against(rng.normal(size=(width, k)), locked_vectors)
    products = matmul(basis)
    for iteration in range(1, config.max_rounds + 1):
        ritz_values, basis, products = _rayleigh_ritz(
            basis, products, (config.space_factor - 1) * k
        )
        n_remaining = k - len(eigenvalues)
        residuals = _project_out(
            products[:, :n_remaining]
            - basis[:, :n_remaining] * ritz_values[:n_remaining],
            locked_vectors,
        )
        is_unconverged = _column_norms(residuals) > precision(width) * eigenvalues.max(
            initial=abs(ritz_values[0])
        )

        n_converged = is_unconverged.argmax() if is_unconverged.any() else n_remaining
        deflation_basis = np.hstack([locked_vectors, basis[:, :n_remaining]])
        eigenvalues, locked_vectors = (
            np.append(eigenvalues, ritz_values[:n_converged]),
            deflation_basis[:, : len(eigenvalues) + n_converged],
        )
        if n_converged == n_remaining:
            order = np.argsort(-eigenvalues, kind="stable")
            return eigenvalues[order], locked_vectors[:, order]

        correction_operator = _build_correction_operator(
            matmul, ritz_values[:n_remaining][is_unconverged], deflation_basis
        )
        rhs = -_project_out(residuals[:, is_unconverged], deflation_basis)
        # Early shifts are inaccurate, so solve their correction equations only approximately.
        n_steps = min(2**iteration, config.inner_steps)
        corrections = minres(correction_operator, rhs, 0.5**iteration, n_steps)
        basis = basis[:, n_converged:]
        products = products[:, n_converged:]
        new_directions = _orthonormalize_against(
            corrections, np.hstack([locked_vectors, basis])
        )
        if new_directions.size:
            basis = np.hstack([basis, new_directions])
            products = np.hstack([products, matmul(new_directions)])
        else:
            # With no new directions, the residual is accumulated rounding error. Recompute the products.
            basis = _orthonormalize_against(basis, locked_vectors)
            products = matmul(basis)
    raise RuntimeError(
        f"the eigenvectors did not converge in {config.max_rounds} rounds"
    )


def minres(
    matmul: LinearOperator, rhs: np.ndarray, tolerance: float, max_steps: int
) -> np.ndarray:
    """Solve one symmetric system per column of `rhs` with MINRES (Paige and Saunders, 1975).

    All columns share each matrix product. Iteration stops once every relative residual is at most
    `tolerance`, or after `max_steps`.
    """
    rhs_norm = residual_norm = _column_norms(rhs)
    basis = _safe_divide(rhs, rhs_norm)
    beta = np.zeros_like(rhs_norm)
    solution, prev_basis, direction, prev_direction = np.zeros((4, *rhs.shape))
    cosine = prev_cosine = np.ones_like(rhs_norm)
    sine = prev_sine = np.zeros_like(rhs_norm)
    for _ in range(max_steps):
        next_vector = matmul(basis) - beta * prev_basis
        alpha = np.sum(basis * next_vector, axis=0)
        next_vector -= alpha * basis
        next_beta = _column_norms(next_vector)

        # Givens rotations reduce the tridiagonal Lanczos matrix to upper triangular form.
        second_superdiag = prev_sine * beta
        superdiag = prev_cosine * beta
        superdiag, diagonal = (
            cosine * superdiag + sine * alpha,
            cosine * alpha - sine * superdiag,
        )
        pivot = np.hypot(diagonal, next_beta)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(diagonal, pivot)
        sine = _safe_divide(next_beta, pivot)

        direction, prev_direction = (
            _safe_divide(
                basis - superdiag * direction - second_superdiag * prev_direction, pivot
            ),
            direction,
        )
        solution += cosine * residual_norm * direction
        residual_norm = -sine * residual_norm
        if (np.abs(residual_norm) <= tolerance * rhs_norm).all():
            break
        basis, prev_basis, beta = _safe_divide(next_vector, next_beta), basis, next_beta
    return solution


def _build_correction_operator(
    matmul: LinearOperator, shifts: np.ndarray, basis: np.ndarray
) -> LinearOperator:
    """Return the correction equations' operator: `A - shift * I` with `basis` projected out."""
    return lambda vectors: _project_out(
        matmul(_project_out(vectors, basis)) - shifts * vectors, basis
    )


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray, n_pairs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the `n_pairs` largest Ritz values, their vectors, and those vectors' matrix products."""
    projected = basis.T @ products
    ritz_values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    top_vectors = rotation[:, ::-1][:, :n_pairs]
    return ritz_values[::-1][:n_pairs], basis @ top_vectors, products @ top_vectors


def _orthonormalize_against(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize `vectors` against `basis`, dropping linearly dependent directions.

    A second pass removes the rounding error left by the first.
    """
    vectors = _safe_divide(vectors, _column_norms(vectors))
    for _ in range(2):
        directions, singular_values, _ = np.linalg.svd(
            _project_out(vectors, basis), full_matrices=False
        )
        vectors = directions[:, singular_values > _LINEAR_DEPENDENCE_TOLERANCE]
    return vectors


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _column_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=0)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
    )
