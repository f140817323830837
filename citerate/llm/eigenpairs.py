"""Eigenpairs of a symmetric matrix, computed in single precision and refined in double precision.

Each refinement step (Ogita and Aishima, 2018) takes four matrix products and roughly doubles the
correct digits of every eigenvector with a well-separated eigenvalue. For eigenvalues closer than
the current error, it can only correct the subspace that their vectors span. Each such cluster is
solved separately (Ogita and Aishima, 2019): shifting to zero and rescaling separates its
eigenvalues.
"""

from typing import NamedTuple

import numpy as np

_MAX_STEPS = 20
_MACHINE_EPSILON = np.finfo(np.float64).eps
# Relative to the norm. Dividing by a smaller gap would add more rounding error than a step removes.
_MIN_EIGENGAP = 1e-6


class Eigenpairs(NamedTuple):
    """Descending eigenvalues, and unit eigenvectors as columns.

    The largest-magnitude entry of each eigenvector is positive.
    """

    values: np.ndarray
    vectors: np.ndarray


def compute_eigenpairs(matrix: np.ndarray) -> Eigenpairs:
    """Compute all eigenpairs to double precision.

    Repeated eigenvalues get an arbitrary basis of their eigenspace.
    """
    size = len(matrix)
    norm = np.hypot.reduce(matrix, axis=None, initial=0)
    if not norm:
        return Eigenpairs(np.zeros(size), np.eye(size))
    matrix = matrix / norm
    tolerance = 16 * np.sqrt(size) * _MACHINE_EPSILON
    vectors = single_precision_eigenvectors(matrix)
    for _ in range(_MAX_STEPS):
        vectors, clusters = refine_eigenvectors(matrix, vectors)
        for cluster in clusters:
            vectors[:, cluster] @= _solve_cluster(
                matrix, vectors[:, cluster], tolerance / 2
            )
        projected, residual, values = _evaluate_basis(matrix, vectors)
        if (
            max(np.abs(projected - np.diag(values)).max(), np.abs(residual).max())
            <= tolerance
        ):
            order = np.argsort(-values, kind="stable")
            signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(size)])
            return Eigenpairs(norm * values[order], (vectors * signs)[:, order])
    raise ArithmeticError(f"the eigenvectors did not settle within {_MAX_STEPS} steps")


def single_precision_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(np.float64)


def refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run one step on a unit-norm matrix; return the refined vectors and each cluster's columns."""
    projected, residual, values = _evaluate_basis(matrix, vectors)
    error = np.linalg.norm(projected - np.diag(values)) + np.linalg.norm(residual)
    min_gap = max(2 * error, _MIN_EIGENGAP)
    gaps = values - values[:, None]
    separated = np.abs(gaps) > min_gap
    correction = np.divide(
        projected + values * residual, gaps, out=residual / 2, where=separated
    )
    order = np.argsort(values)
    clusters = np.split(order, np.flatnonzero(np.diff(values[order]) > min_gap) + 1)
    return vectors + vectors @ correction, [
        cluster for cluster in clusters if len(cluster) > 1
    ]


def _evaluate_basis(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the projected matrix, the orthonormality residual and the Rayleigh quotients."""
    projected = vectors.T @ matrix @ vectors
    residual = np.eye(len(vectors)) - vectors.T @ vectors
    projected = (projected + projected.T) / 2
    return projected, residual, projected.diagonal() / (1 - residual.diagonal())


def _solve_cluster(
    matrix: np.ndarray, basis: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the rotation that turns a basis of a cluster's subspace into eigenvectors."""
    image = matrix @ basis
    shifted = basis.T @ (image - np.mean(np.sum(basis * image, axis=0)) * basis)
    if np.abs(shifted - np.diag(shifted.diagonal())).max() <= tolerance:
        return np.eye(len(shifted))
    return compute_eigenpairs((shifted + shifted.T) / 2).vectors
