"""Eigenvalues and eigenvectors of a scatter matrix that grows by one direction at a time.

A ``Spectrum`` describes vectors by their number, their exact sums and the eigenvalues
and eigenvectors of their centred scatter matrix. Adding the outer product of a vector
moves each eigenvalue to a root of the secular equation, which lies between the old
ones; directions that the vector doesn't touch, and all but one of equal eigenvalues,
are deflated: they stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Part of the largest eigenvalue below which values count as equal or zero.
TINY = 1e-14
STEPS = 80


def secular_roots(values: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(values) + z zT`` for rising, distinct values and nonzero ``z``.

    Also returns ``gaps[j, i] = values[j] - root[i]``, exact even where a root is close to a value.
    """
    size = len(values)
    ends = np.append(values[1:], values[-1] + z @ z)
    square = (z**2)[:, None]
    middle = (values + ends) / 2
    left = 1 + (square / (values[:, None] - middle)).sum(axis=0) > 0
    left[-1] = True
    # Distances are measured from the nearer end of each root's interval.
    origin = np.where(left, np.arange(size), np.minimum(np.arange(size) + 1, size - 1))
    apart = values[:, None] - values[origin]
    width = ends - values
    low, high = np.where(left, 0.0, -width / 2), np.where(left, width / 2, 0.0)
    high[-1] = width[-1]
    at = (low + high) / 2
    found = np.zeros(size, bool)
    for _ in range(STEPS):
        gaps = apart - at
        with np.errstate(divide="ignore", invalid="ignore"):
            part = square / gaps
            f, slope = 1 + part.sum(axis=0), (part / gaps).sum(axis=0)
            # Newton's step for ``at * f``, which has no pole at the nearer end.
            step = at - at * f / (f + at * slope)
        low, high = np.where(f < 0, at, low), np.where(f < 0, high, at)
        found |= (np.abs(step - at) <= 1e-14 * np.abs(at)) | (np.abs(f) <= 1e-15 * len(values) * np.abs(part).sum(axis=0))
        if found.all():
            break
        at = np.where(found, at, np.where((step > low) & (step < high), step, (low + high) / 2))
    return values[origin] + at, apart - at


def add_outer(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding ``v vT``."""
    z = vectors.T @ v
    scale = max(values[-1], v @ v)
    if scale <= 0:
        return values, vectors
    # Rotate within runs of equal eigenvalues until one vector of each carries all of z.
    starts = np.flatnonzero(np.append(True, np.diff(values) > TINY * scale))
    if len(starts) < len(values):
        vectors = vectors.copy()
        for a, b in zip(starts, [*starts[1:], len(values)]):
            length = np.linalg.norm(z[a:b])
            if b - a > 1 and length > 0:
                mirror = z[a:b] / length
                sign = 1.0 if mirror[-1] >= 0 else -1.0
                mirror[-1] += sign
                vectors[:, a:b] -= np.outer(vectors[:, a:b] @ mirror, mirror) * (2 / (mirror @ mirror))
                z[a:b] = 0
                z[b - 1] = -sign * length
    moved = np.flatnonzero(z**2 > TINY**2 * scale)
    if not len(moved):
        return values, vectors
    old = values[moved]
    roots, gaps = secular_roots(old, z[moved])
    # The z for which these roots are exact, so that the new vectors are orthogonal.
    between = old[:, None] - old
    np.fill_diagonal(between, 1.0)
    product = np.prod(np.where(np.eye(len(old), dtype=bool), -gaps, -gaps / -between), axis=1)
    exact = np.copysign(np.sqrt(np.abs(product)), z[moved])
    turned = exact[:, None] / gaps
    turned /= np.linalg.norm(turned, axis=0)
    values, vectors = values.copy(), vectors.copy()
    values[moved], vectors[:, moved] = roots, vectors[:, moved] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(size: int) -> Spectrum:
        return Spectrum(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def _add(self, n: int, sums: np.ndarray, directions: np.ndarray) -> None:
        """Adds ``n`` vectors with these sums, whose own centred scatter is that of the rows of ``directions``."""
        if self.n and n:
            # What the two means differ by, from whole numbers.
            between = ((sums * self.n - self.sums * n) / (self.n * n)) * np.sqrt(self.n * n / (self.n + n))
            directions = np.vstack([directions, between])
        for v in directions:
            self.values, self.vectors = add_outer(self.values, self.vectors, v)
        self.n, self.sums = self.n + n, self.sums + sums

    def add_vectors(self, x: np.ndarray) -> None:
        """Adds the rows of ``x`` (whole numbers). Many rows are first turned into as few directions as they span."""
        sums = x.sum(axis=0)
        base = sums // len(x)
        centred = (x - base) - (sums - base * len(x)) / len(x)
        if len(x) > x.shape[1]:
            centred = np.linalg.qr(centred, mode="r")
        self._add(len(x), sums, centred)

    def merge(self, other: Spectrum) -> None:
        kept = other.values > 0
        self._add(other.n, other.sums, (other.vectors[:, kept] * np.sqrt(other.values[kept])).T)

    def pack(self) -> bytes:
        return np.int64(self.n).tobytes() + self.sums.tobytes() + self.values.tobytes() + self.vectors.tobytes()

    @staticmethod
    def unpack(data: bytes, size: int) -> Spectrum:
        whole = np.frombuffer(data, np.int64, size + 1)
        rest = np.frombuffer(data, np.float64, offset=8 * (size + 1)).reshape(size + 1, size)
        return Spectrum(int(whole[0]), whole[1:].copy(), rest[0].copy(), rest[1:].copy())
