"""Eigendecomposition of a symmetric matrix by spectral divide-and-conquer.

The orthogonal polar factor of ``A - shift * I`` is +1 on the eigenvectors above the shift and -1 on those below, so it
gives the projector onto either invariant subspace. ``A`` is restricted to both, and each is split recursively until it
holds one eigenvalue. See Nakatsukasa and Higham, "Stable and Efficient Spectral Divide and Conquer Algorithms for the
Symmetric Eigenvalue Decomposition and the SVD" (2013).
"""

from collections.abc import Iterator

import numpy as np

EPSILON = np.finfo(float).eps
# Reject a shift that is this close to an eigenvalue, relative to the spread of the spectrum.
MIN_GAP = 1e-9
MAX_SHIFT_ATTEMPTS = 50


def roundoff_tolerance(matrix: np.ndarray) -> float:
    """Return the magnitude below which an entry or eigenvalue of ``matrix`` is numerically zero."""
    return 8 * EPSILON * np.sqrt(len(matrix)) * np.linalg.norm(matrix)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Subspaces below the requested eigenvalues are never split.
    """
    tolerance = roundoff_tolerance(matrix)
    rng = np.random.default_rng(0)
    values, vectors = np.empty(0), np.empty((len(matrix), 0))
    pending = [(matrix, np.eye(len(matrix)))]
    while pending and len(values) < count:
        block, basis = pending.pop()
        if np.linalg.norm(block - np.diag(block.diagonal())) <= tolerance:
            values, vectors = np.append(values, block.diagonal()), np.hstack(
                (vectors, basis)
            )
        else:
            lower, upper = _split_spectrum(block, tolerance, rng)
            pending += [
                (_symmetrize(subspace.T @ block @ subspace), basis @ subspace)
                for subspace in (lower, upper)
            ]
    order = np.argsort(-values, kind="stable")[:count]
    signs = [np.sign(vector[np.abs(vector).argmax()]) for vector in vectors.T[order]]
    return values[order], vectors[:, order] * signs


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square matrix's orthogonal polar factor by QR-based dynamically weighted Halley iteration (QDWH).

    Converges in at most six iterations. Raises ``LinAlgError`` if the matrix is nearly singular.
    """
    identity = np.eye(len(matrix))
    factor = matrix / np.linalg.norm(matrix)
    # All singular values lie between this lower bound and 1. Each iteration moves it as close to 1 as possible.
    low = 1 / np.linalg.norm(np.linalg.inv(factor))
    if not low > MIN_GAP:
        raise np.linalg.LinAlgError("The matrix is nearly singular.")
    while 1 - low > 4 * EPSILON:
        gamma = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + gamma) + np.sqrt(
            2 - gamma + 2 * (2 - low**2) / (low**2 * np.sqrt(1 + gamma))
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        top, bottom = np.split(
            np.linalg.qr(np.vstack((np.sqrt(c) * factor, identity))).Q, 2
        )
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * top @ bottom.T
        low *= (a + b * low**2) / (1 + c * low**2)
    # One Newton-Schulz step removes the remaining round-off error.
    return factor @ (3 * identity - factor.T @ factor) / 2


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces below and above a shift. Both are non-empty."""
    identity = np.eye(len(block))
    centred = block - block.diagonal().mean() * identity
    for shift in _candidate_shifts(centred, rng):
        try:
            projector = (
                _symmetrize(polar_factor(centred - shift * identity)) + identity
            ) / 2
        except np.linalg.LinAlgError:
            continue
        rank = round(projector.trace())
        basis = rng.standard_normal(block.shape)
        if 0 < rank < len(block):
            for _ in range(2):
                basis = np.linalg.qr(projector @ basis[:, :rank], "complete").Q
            upper, lower = basis[:, :rank], basis[:, rank:]
            if np.linalg.norm(lower.T @ centred @ upper) <= tolerance:
                return lower, upper
    raise np.linalg.LinAlgError("No shift separates the eigenvalues.")


def _candidate_shifts(centred: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield an estimate of the median eigenvalue, then random shifts close enough to the mean to split the spectrum."""
    yield np.median(centred.diagonal())
    yield from rng.uniform(-1, 1, MAX_SHIFT_ATTEMPTS) * np.linalg.norm(centred) / len(
        centred
    )


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
