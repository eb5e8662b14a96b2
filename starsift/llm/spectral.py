"""Eigenvectors of a symmetric matrix by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The orthogonal polar factor of `A - shift * I` has the eigenvectors of `A`, with eigenvalue 1 above the shift and -1
below it. Averaging it with the identity gives the projector onto the upper invariant subspace. That splits `A` into
two smaller matrices, which are split recursively. Blocks that contain no requested eigenvalues are skipped.
"""

import numpy as np

_EPSILON = np.finfo(float).eps
# Differences within this tolerance, relative to the matrix norm, are treated as rounding error.
_TOLERANCE = 16 * _EPSILON
_MAX_POLAR_STEPS = 12
_MAX_SHIFTS = 64


def leading_eigenpairs(
    matrix: np.ndarray, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `wanted` of the largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary orthonormal eigenbasis.
    """
    vector_blocks = [np.empty((len(matrix), 0))]
    stack = [(np.eye(len(matrix)), matrix)]
    remaining = min(wanted, len(matrix))
    while remaining > 0:
        basis, block = stack.pop()
        noise = _TOLERANCE * np.linalg.norm(block)
        if _eigenvalue_std(block) <= noise:
            vector_blocks.append(basis[:, :remaining])
            remaining -= len(block)
        else:
            stack += [
                (basis @ subspace, _symmetrise(subspace.T @ block @ subspace))
                for subspace in reversed(_split(block, noise))
            ]
    vectors = np.hstack(vector_blocks)
    vectors *= np.where(
        vectors.max(axis=0, initial=0) >= -vectors.min(axis=0, initial=0), 1, -1
    )
    values = (vectors * (matrix @ vectors)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal factor of a square matrix's polar decomposition using QDWH.

    QDWH is a dynamically weighted Halley iteration that uses QR factorisations instead of inverses. Singular values
    as small as machine epsilon converge to 1 in six iterations.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = _EPSILON
    for _ in range(_MAX_POLAR_STEPS):
        a, b, c = _halley_weights(lower_bound)
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        previous = factor
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        lower_bound = min(
            lower_bound * (a + b * lower_bound**2) / (1 + c * lower_bound**2), 1.0
        )
        if 1 - lower_bound <= _TOLERANCE and np.linalg.norm(
            factor - previous
        ) <= np.cbrt(_EPSILON):
            break
    return factor


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    """Return the weights that map singular values between `lower_bound` and 1 closest to 1."""
    gamma = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
    root = np.sqrt(1 + gamma)
    a = root + np.sqrt(2 - gamma + 2 * (2 - lower_bound**2) / (lower_bound**2 * root))
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _symmetrise(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2


def _centre_spectrum(block: np.ndarray) -> np.ndarray:
    return block - block.diagonal().mean() * np.eye(len(block))


def _eigenvalue_std(block: np.ndarray) -> float:
    """Return the standard deviation of the eigenvalues."""
    return np.linalg.norm(_centre_spectrum(block)) / np.sqrt(len(block))


def _split(block: np.ndarray, noise: float) -> tuple[np.ndarray, np.ndarray]:
    """Return non-empty orthonormal bases of the invariant subspaces above and below a shift.

    The diagonal's median tends to bisect the spectrum. If it equals an eigenvalue, shifts near the mean are tried.
    """
    size = len(block)
    centred = _centre_spectrum(block)
    rng = np.random.default_rng(size)
    shift = np.median(centred.diagonal())
    for _ in range(_MAX_SHIFTS):
        projector = (
            _symmetrise(polar_factor(centred - shift * np.eye(size))) + np.eye(size)
        ) / 2
        # Zero out rounding noise, which would determine the QR signs and make later splits CPU-dependent.
        projector[abs(projector) <= _TOLERANCE] = 0
        rank = round(projector.trace())
        if 0 < rank < size:
            sketch, _ = np.linalg.qr(projector @ rng.standard_normal((size, rank)))
            upper, lower = np.hsplit(
                np.linalg.qr(projector @ sketch, "complete")[0], [rank]
            )
            if np.linalg.norm(lower.T @ centred @ upper) <= noise:
                return upper, lower
        shift = rng.uniform(-1, 1) * _eigenvalue_std(block) / np.sqrt(size)
    raise np.linalg.LinAlgError("no shift separates the spectrum")
