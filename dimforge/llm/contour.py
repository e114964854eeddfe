"""Leading components of a symmetric matrix by contour integration.

An integral of shifted solves around a part of the real axis keeps the components
whose eigenvalues lie there and removes all others.  Rayleigh-Ritz extracts them
from what is left.  The signs in a factorisation of the shifted matrix (its
inertia) tell how many eigenvalues lie above the shift, so parts are chosen by
their counts, and none is left before all that lie in it are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

NODES = 8
# Eigenvalues that one contour encloses, where they can be told apart.
IN_CONTOUR = 8
# Bunch and Parlett's bound, up to which a single pivot keeps the factors small.
SINGLE_PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are above ``shift``."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diagonal(rest))
        beside = np.abs(rest - np.diag(np.diagonal(rest)))
        one, pair = int(np.argmax(diagonal)), np.unravel_index(np.argmax(beside), beside.shape)
        if diagonal[one] == 0 and beside[pair] == 0:
            break
        single = diagonal[one] >= SINGLE_PIVOT * beside[pair]
        pivot = [one] if single else list(pair)
        # A pivot of two rows has one positive and one negative eigenvalue.
        above += bool(rest[one, one] > 0) if single else 1
        others = np.delete(np.arange(len(rest)), pivot)
        beyond = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - beyond @ np.linalg.solve(rest[np.ix_(pivot, pivot)], beyond.T)
    return above


def parts(matrix: np.ndarray, low: float, high: float, wanted: int) -> Iterator[tuple[float, float, int]]:
    """Parts of the axis from the top, each with its number of eigenvalues, that hold the ``wanted`` largest."""
    open_parts = [(low, high, count_above(matrix, low), 0)]
    while open_parts:
        low, high, upto, before = open_parts.pop()
        if upto == before or before >= wanted:
            continue
        near = 1e-9 * high
        if upto - before > IN_CONTOUR and high - low > 100 * near:
            # Cut where no eigenvalue is close, so that the contours keep them apart.
            for share in (0.5, 0.4, 0.6, 0.3, 0.7, 0.45, 0.55, 0.35, 0.65):
                cut = low + share * (high - low)
                n = count_above(matrix, cut - near)
                if n == count_above(matrix, cut + near):
                    break
            open_parts += [(low, cut, upto, n), (cut, high, n, before)]
        else:
            yield low, high, upto - before


def enclosed(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` components with eigenvalues from ``low`` to ``high``, as columns."""
    d = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    random = np.random.default_rng(0)
    points, weights = np.polynomial.legendre.leggauss(NODES)
    arms = radius * np.exp(0.5j * np.pi * (1 - points))
    precise = 8 * d * np.finfo(float).eps * np.abs(matrix).sum(axis=1).max()
    size, space = 0, np.zeros((d, 0))
    while True:
        # A wider space always ends the search: the whole one holds every component.
        size = min(d, 2 * size or count + max(4, count // 2))
        space = np.hstack([space, random.standard_normal((d, size - space.shape[1]))])
        for _ in range(8):
            if size < d:
                space = sum(w / 2 * (arm * np.linalg.solve((centre + arm) * np.eye(d) - matrix, space)).real
                            for arm, w in zip(arms, weights))
            basis, _ = np.linalg.qr(space)
            values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
            space = basis @ turns
            inside = np.argsort(np.maximum(low - values, values - high))[:count]
            error = np.linalg.norm(matrix @ space[:, inside] - space[:, inside] * values[inside], axis=0)
            found = np.count_nonzero((values > low) & (values <= high) & (
                np.linalg.norm(matrix @ space - space * values, axis=0) <= precise))
            if size == d or (found == count and (error <= precise).all()):
                return space[:, inside]


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` largest eigenvalues, falling, and their unit components, as columns.

    Eigenvalues that rounding can't tell from 0 are left out.  The largest entry of
    each component is positive.
    """
    d = len(matrix)
    highest = np.abs(matrix).sum(axis=1).max() * 1.01 if d else 0.0
    if not highest:
        return np.zeros(0), np.zeros((d, 0))
    lowest = highest * d * 4 * np.finfo(float).eps
    columns = [enclosed(matrix, *part) for part in parts(matrix, lowest, highest, wanted)]
    if not columns:
        return np.zeros(0), np.zeros((d, 0))
    basis, _ = np.linalg.qr(np.hstack(columns))
    values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
    values, vectors = values[::-1][:wanted], (basis @ turns)[:, ::-1][:, :wanted]
    signs = np.sign(vectors[np.argmax(np.abs(vectors), axis=0), np.arange(len(values))])
    return values, vectors * signs
