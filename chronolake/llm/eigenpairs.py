"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration.

A contour around an interval of the real line separates the eigenvalues inside from
all others: the integral of the resolvent along it projects onto their vectors. A few
complex shifted systems approximate the integral, Rayleigh-Ritz finds the vectors in
the projected space, and both are repeated until the residuals vanish. The signs of
the pivots of a symmetric factorisation say how many eigenvalues lie above a number,
which places the intervals and verifies that none was missed.
"""

from __future__ import annotations

import numpy as np

# Points on each half of a contour.
POINTS = 8
# Eigenvalues that one contour is meant to hold.
PER_INTERVAL = 8
MOST_STEPS = 60
# Eigenvalues nearer than this are not separated; the matrix has norm one then.
CLOSE = 1e-13


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are larger than ``shift``: the positive pivots of the shifted matrix."""
    rest, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        diagonal = size.diagonal().copy()
        np.fill_diagonal(size, 0)
        one, two = int(diagonal.argmax()), np.unravel_index(size.argmax(), size.shape)
        if not max(diagonal[one], size[two]):
            break
        if diagonal[one] >= 0.64 * size[two]:  # the bound that keeps the remaining entries small
            pivot = [one]
            positive += int(rest[one, one] > 0)
        else:
            pivot = [int(i) for i in two]  # one eigenvalue of such a block is positive and one negative
            positive += 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return positive


def _edge_below(matrix: np.ndarray, top: float, bottom: float, least: int, most: int) -> tuple[float, int]:
    """A number below ``top`` that has ``least`` to ``most`` eigenvalues above it; more, if they lie too close together."""
    found = count_above(matrix, bottom)
    while found > most:
        middle = (top + bottom) / 2
        if top - bottom < CLOSE:
            break
        above = count_above(matrix, middle)
        if above < least:
            top = middle
        else:
            bottom, found = middle, above
    return bottom, found


def inside(
    matrix: np.ndarray, low: float, high: float, expected: int, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The ``expected`` eigenvalues between ``low`` and ``high`` in falling order, and their vectors as columns.

    ``known`` has the vectors of all larger eigenvalues; those found are orthogonal to them.
    """
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(POINTS) + 0.5) / POINTS)
    space = np.random.default_rng(11).standard_normal((size, min(size, 2 * expected + 8)))
    enough = 32 * np.finfo(float).eps * np.linalg.norm(matrix, 2)
    best, found = np.inf, None
    for _ in range(MOST_STEPS):
        if space.shape[1] < size:
            projected = np.zeros_like(space)
            for turn in turns:  # the lower half of the contour gives the conjugate of the upper one
                shifted = (centre + radius * turn) * np.eye(size) - matrix
                projected += (radius * turn * np.linalg.solve(shifted, space)).real / POINTS
        else:
            projected = space
        basis = np.linalg.qr(projected - known @ (known.T @ projected))[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ turned
        own = np.flatnonzero((values > low) & (values < high))[::-1]
        if len(own) != expected:
            continue
        residual = np.linalg.norm(matrix @ space[:, own] - space[:, own] * values[own], axis=0).max()
        if residual < best:
            found = values[own], space[:, own]
        if residual <= enough or residual >= best / 2 and best <= 100 * enough:
            return found
        best = min(best, residual)
    raise ArithmeticError(f"{expected} eigenvalues between {low} and {high} were not found")


def largest(matrix: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` largest eigenvalues of a covariance matrix in falling order, and their unit vectors as columns.

    Eigenvalues that are zero, up to rounding errors, are left out.
    """
    scale = 1.01 * np.abs(matrix).sum(1).max() or 1.0
    matrix = matrix / scale  # all eigenvalues now lie below 1
    values, vectors = [np.zeros(0)], [np.zeros((len(matrix), 0))]
    largest_from, edge = 0.0, 1.0
    while edge - largest_from > max(0.1 * largest_from, CLOSE):  # the first contour ends close above all eigenvalues
        middle = (largest_from + edge) / 2
        largest_from, edge = (middle, edge) if count_above(matrix, middle) else (largest_from, middle)
    taken, zero = 0, max(10 * CLOSE * largest_from, CLOSE)
    while taken < min(n, len(matrix)) and edge > zero:
        least = taken + min(n - taken, PER_INTERVAL)
        # A contour that reached over several magnitudes could not tell the small eigenvalues apart.
        low, count = _edge_below(matrix, edge, max(edge / 4, zero), least, taken + 2 * PER_INTERVAL)
        if count > taken:
            found = inside(matrix, low, edge, count - taken, np.concatenate(vectors, 1))
            values.append(found[0])
            vectors.append(found[1])
        edge, taken = low, count
    return np.concatenate(values)[:n] * scale, np.concatenate(vectors, 1)[:, :n]
