"""Matrix-free solver for the largest eigenpairs of a positive semi-definite matrix.

Uses a block Jacobi-Davidson method (Sleijpen and van der Vorst 1996), so each matrix product, which costs a table
scan, is shared by all vectors in the block. Only a few dozen vectors are held in memory; the matrix is never formed.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.linalg import norm

LinearOperator = Callable[[np.ndarray], np.ndarray]

# Relative to the largest eigenvalue. A residual this small is comparable to the rounding error of one matrix product.
RESIDUAL_TOLERANCE = 64 * np.finfo(float).eps
# Refining a few extra vectors widens the spectral gap that determines how fast the requested ones converge.
_GUARD_VECTORS = 4
_MAX_BASIS_BLOCKS = 4
_INNER_TOLERANCE = 1e-3
_LINEAR_DEPENDENCE_TOLERANCE = 1e-8


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, their unit eigenvectors as columns, and their residual norms."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, np.inf, denominator)


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def minres(
    matmul: LinearOperator, rhs: np.ndarray, max_steps: int, rtol: float
) -> np.ndarray:
    """Solve a symmetric system for all columns of `rhs` simultaneously with MINRES (Paige and Saunders 1975).

    Stops after `max_steps` matrix products, or once every relative residual is at most `rtol`.
    """
    residual = rhs_norm = norm(rhs, axis=0)
    solution = direction = prev_direction = prev_lanczos = np.zeros_like(rhs)
    lanczos, off_diagonal, (cos, sin), (prev_cos, prev_sin) = (
        _safe_divide(rhs, rhs_norm),
        0,
        (1, 0),
        (1, 0),
    )
    for _ in range(max_steps):
        next_lanczos = matmul(lanczos) - off_diagonal * prev_lanczos
        diagonal = (lanczos * next_lanczos).sum(axis=0)
        next_lanczos -= diagonal * lanczos
        # The last two Givens rotations map the tridiagonal matrix's new column to a column of its triangular factor.
        next_direction = (
            lanczos - (sin * diagonal + prev_cos * cos * off_diagonal) * direction
        )
        next_direction -= prev_sin * off_diagonal * prev_direction
        pivot = cos * diagonal - prev_cos * sin * off_diagonal
        off_diagonal = norm(next_lanczos, axis=0)
        length = np.hypot(pivot, off_diagonal)
        prev_cos = cos
        prev_sin = sin
        cos = _safe_divide(pivot, length)
        sin = _safe_divide(off_diagonal, length)
        prev_direction = direction
        direction = _safe_divide(next_direction, length)
        prev_lanczos = lanczos
        lanczos = _safe_divide(next_lanczos, off_diagonal)
        solution = solution + cos * residual * direction
        residual = -sin * residual
        if (np.abs(residual) <= rtol * rhs_norm).all():
            break
    return solution


def _orthonormalise_against(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise the candidates against an orthonormal basis, dropping linearly dependent directions."""
    for _ in range(2):
        u, sigma, _ = np.linalg.svd(
            _project_out(_safe_divide(candidates, norm(candidates, axis=0)), basis),
            False,
        )
        candidates = u[:, sigma > _LINEAR_DEPENDENCE_TOLERANCE]
    return candidates


def _rayleigh_ritz(
    basis: np.ndarray, images: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order, the Ritz vectors, and the matrix applied to those vectors."""
    projected = basis.T @ images
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], images @ rotation[:, ::-1]


def _solve_correction_equations(
    matmul: LinearOperator,
    deflation_basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Approximately solve P (A - shift) P t = -residual for each column, where P projects out `deflation_basis`."""

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(vectors, deflation_basis)
        return _project_out(matmul(vectors) - shifts * vectors, deflation_basis)

    return minres(
        apply_projected_operator,
        -_project_out(residuals, deflation_basis),
        steps,
        _INNER_TOLERANCE,
    )


def largest_eigenpairs(
    matmul: LinearOperator,
    size: int,
    count: int,
    *,
    inner_steps: int = 12,
    max_iterations: int = 200,
) -> Eigenpairs:
    """Compute the `min(count, size)` largest eigenpairs to `RESIDUAL_TOLERANCE`, or raise `ArithmeticError`.

    Converged leading pairs are locked: they are removed from the search space, which stays orthogonal to them. Early
    corrections use few inner steps and a shift above the Ritz value, to avoid converging to an interior eigenvalue.
    """
    count = min(count, size)
    rng = np.random.default_rng(0)
    block_size = min(count + _GUARD_VECTORS, size)
    locked = basis = images = np.empty((size, 0))
    expansion = _orthonormalise_against(rng.standard_normal((size, block_size)), basis)
    max_value = 0.0
    for iteration in range(1, max_iterations + 1):
        values, basis, images = _rayleigh_ritz(
            np.hstack([basis, expansion]), np.hstack([images, matmul(expansion)])
        )
        residuals = _project_out(images, np.hstack([locked, basis]))
        max_value = max(max_value, values[0])
        residual_norms = norm(residuals, axis=0)
        unconverged = residual_norms > RESIDUAL_TOLERANCE * max_value
        active = np.flatnonzero(unconverged[: block_size - locked.shape[1]])
        deflation_basis = np.hstack([locked, basis])[:, :block_size]

        n_converged = np.append(unconverged, True).argmax()
        locked = np.hstack([locked, basis[:, :n_converged]])
        if locked.shape[1] >= count:
            values, vectors, images = _rayleigh_ritz(locked, matmul(locked))
            return Eigenpairs(
                values[:count],
                vectors[:, :count],
                norm(images - values * vectors, axis=0)[:count],
            )

        retained = slice(
            n_converged, n_converged + (_MAX_BASIS_BLOCKS - 1) * block_size
        )
        basis = basis[:, retained]
        images = images[:, retained]
        shifts = (values + residual_norms)[active]
        steps = min(2 * iteration, inner_steps)
        corrections = _solve_correction_equations(
            matmul, deflation_basis, shifts, residuals[:, active], steps
        )
        expansion = _orthonormalise_against(corrections, np.hstack([locked, basis]))
    raise ArithmeticError(
        f"The eigenvectors have not converged in {max_iterations} iterations"
    )
