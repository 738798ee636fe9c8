"""Eigenvectors of a symmetric matrix by spectral divide-and-conquer.

Follows Nakatsukasa and Higham, "Stable and Efficient Spectral Divide and
Conquer Algorithms" (2013).  The orthogonal polar factor of A - sI maps the
eigenvectors of eigenvalues above s to themselves and turns the others round.
So it gives the projector onto the upper invariant subspace, which splits the
matrix into two smaller ones.  Polar factors come from the QR-based
dynamically weighted Halley (QDWH) iteration, which needs no inverses.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Where to cut a spectrum, in standard deviations from its mean, in order of trial.
CUTS = (0.0, 0.11, -0.13, 0.29, -0.31, 0.53, -0.59, 0.83, -0.89)
_MOST_STEPS = 30


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor U of the symmetric matrix ``a`` = U H."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = EPS  # below the singular values; six steps lead from here to 1
    for _ in range(_MOST_STEPS):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        f = root + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root))
        g = (f - 1) ** 2 / 4
        h = f + g - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(h) * x, np.eye(n)]))
        after = g / h * x + (f - g / h) / np.sqrt(h) * q[:n] @ q[n:].T
        after = (after + after.T) / 2
        moved = np.linalg.norm(after - x)
        x, low = after, min(low * (f + g * square) / (1 + h * square), 1.0)
        if moved < n * EPS ** (2 / 3) and 1 - low < 10 * EPS:
            break
    return x


def _split(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces of the larger and smaller eigenvalues; None if all are equal."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if spread <= n * EPS * abs(mean):
        return None
    best = None
    for cut in CUTS:
        projector = (polar_factor(a - (mean + cut * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < n:
            continue
        basis = np.linalg.qr(projector @ rng.standard_normal((n, rank)))[0]
        basis = np.linalg.qr(projector @ basis, mode="complete")[0]
        upper, lower = basis[:, :rank], basis[:, rank:]
        left = np.linalg.norm(lower.T @ a @ upper) / np.linalg.norm(a)
        if best is None or left < best[0]:
            best = (left, upper, lower)
        if left <= 10 * n * EPS:  # otherwise an eigenvalue lies at the cut
            break
    return best and best[1:]


def leading_eigenvectors(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of the symmetric matrix ``a``, and their unit eigenvectors as columns."""
    rng = np.random.default_rng(11)
    found: list[np.ndarray] = []
    todo = [np.eye(len(a))]
    # Subspaces are split from the top until the wanted directions stand alone.
    while todo and len(found) < wanted:
        basis = todo.pop()
        parts = _split(basis.T @ a @ basis, rng) if basis.shape[1] > 1 else None
        if parts:
            todo += [basis @ parts[1], basis @ parts[0]]
        else:
            found += list(basis.T)
    vectors = np.array(found[:wanted]).reshape(-1, len(a)).T
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
