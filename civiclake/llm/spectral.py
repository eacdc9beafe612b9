"""Eigendecomposition of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted symmetric matrix maps eigenvalues above the shift to 1 and the rest
to -1. This gives the projector onto the upper part of the spectrum, whose range and null space
split the matrix into two independent subproblems (Nakatsukasa and Higham, "Stable and efficient
spectral divide and conquer algorithms", 2013). Only matrix products and QR factorisations are
needed.
"""

import numpy as np

EPSILON = np.finfo(float).eps

_FALLBACK_SHIFTS = 20


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a nonsingular matrix.

    Uses the QR-based dynamically weighted Halley (QDWH) iteration. Each iteration maximises a lower
    bound on the singular values, which converges to 1 in six iterations.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    bound = EPSILON
    while 1 - bound > 10 * EPSILON:
        gamma = np.cbrt(4 * (1 - bound**2) / bound**4)
        root = np.sqrt(1 + gamma)
        a = root + np.sqrt(2 - gamma + 2 * (2 - bound**2) / (bound**2 * root))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q1, q2 = np.split(
            np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)])).Q, 2
        )
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q1 @ q2.T
        bound *= (a + b * bound**2) / (1 + c * bound**2)
    return factor


def split_spectrum(block: np.ndarray, tolerance: float) -> list[np.ndarray]:
    """Return orthonormal bases for the eigenspaces above and below a shift.

    The median of the diagonal is tried first, as it tends to bisect the spectrum. A shift equal to
    an eigenvalue gives no projector, so the fallback is to retry with random shifts close enough to
    the mean eigenvalue to lie within the spectrum.
    """
    size = len(block)
    identity = np.eye(len(block))
    rng = np.random.default_rng(0)
    mean = np.trace(block) / size
    shift_radius = np.linalg.norm(block - mean * identity) / size
    fallback_shifts = mean + shift_radius * rng.uniform(-1, 1, _FALLBACK_SHIFTS)
    for shift in (np.median(np.diag(block)), *fallback_shifts):
        sign = polar_factor(block - shift * identity)
        projector = (sign + sign.T) / 4 + identity / 2
        rank = round(np.trace(projector))
        basis = rng.standard_normal((size, size))
        for _ in range(2):
            basis = np.linalg.qr(projector @ basis[:, :rank], mode="complete").Q
        upper, lower = np.split(basis, [rank], axis=1)
        if 0 < rank < size and np.linalg.norm(lower.T @ block @ upper) <= tolerance:
            return [upper, lower]
    raise ArithmeticError(f"No shift splits the spectrum of a block of size {size}")


def eigen_decomposition(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as columns.

    Each vector's largest-magnitude entry is made positive so that signs are deterministic.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    scaled = matrix / scale
    tolerance = 10 * np.sqrt(len(matrix)) * EPSILON * np.linalg.norm(scaled)
    values = []
    vectors = []
    stack = [(scaled, np.eye(len(matrix)))]
    while stack:
        block, basis = stack.pop()
        block = (block + block.T) / 2
        if np.linalg.norm(np.triu(block, 1)) <= tolerance:
            values.append(np.diag(block))
            vectors.append(basis)
        else:
            subspaces = split_spectrum(block, tolerance)
            stack += [
                (subspace.T @ block @ subspace, basis @ subspace)
                for subspace in subspaces
            ]
    values = np.concatenate(values)
    vectors = np.hstack(vectors)
    has_positive_sign = vectors.max(axis=0, initial=0) >= -vectors.min(
        axis=0, initial=0
    )
    order = np.argsort(-values, kind="stable")
    return (
        scale * values[order],
        np.where(has_positive_sign, vectors, -vectors)[:, order],
    )
