"""Exact characteristic polynomials of integer matrices, their real roots, and null vectors.

The polynomial of an integer matrix has whole coefficients. They are found modulo many primes, each on
its own, and put together by Chinese remaindering; no rounding takes place. All matrices here are
symmetric without negative eigenvalues, so every root is real and signs alone tell how many lie above
any number.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import comb

import numpy as np

#: Primes lie below this, so that products of two residues fit 64 bits.
PRIMES_BELOW = 1 << 31
#: Roots are found to this many binary places; null vectors are worked out with more.
PLACES = 64
WORKING_PLACES = 192


def primes(product_above: int) -> list[int]:
    """The largest primes below ``PRIMES_BELOW`` whose product exceeds a number."""
    sieve = np.ones(1 << 16, bool)
    sieve[:2] = False
    for i in range(2, 1 << 8):
        if sieve[i]:
            sieve[i * i::i] = False
    small, found, product, n = np.flatnonzero(sieve), [], 1, PRIMES_BELOW - 1
    while product <= product_above:
        if (n % small).all():
            found.append(n)
            product *= n
        n -= 2
    return found


def coefficient_bound(trace: int, size: int) -> int:
    """No coefficient is larger: symmetric functions of roots that aren't negative peak when all are equal."""
    return max(comb(size, k) * trace**k // size**k + 1 for k in range(size + 1))


def characteristic_residues(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo the prime p, constant first, of det(x - matrix), by way of Hessenberg form."""
    a, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(d - 2):
        pivots = np.flatnonzero(a[k + 1:, k])
        if not len(pivots):
            continue
        i, j = k + 1 + pivots[0], k + 1
        a[[i, j]] = a[[j, i]]
        a[:, [i, j]] = a[:, [j, i]]
        factors = a[k + 2:, k] * pow(int(a[j, k]), -1, p) % p
        a[k + 2:] = (a[k + 2:] - factors[:, None] * a[j] % p) % p
        a[:, j] = (a[:, j] + (a[:, k + 2:] * factors % p).sum(axis=1)) % p
    polynomials = np.zeros((d + 1, d + 1), np.int64)
    polynomials[0, 0] = 1
    for k in range(1, d + 1):
        weights, product = np.zeros(k, np.int64), 1
        weights[k - 1] = a[k - 1, k - 1]
        for i in range(k - 2, -1, -1):
            product = product * int(a[i + 1, i]) % p
            if not product:
                break
            weights[i] = product * int(a[i, k - 1]) % p
        polynomials[k, 1:] = polynomials[k - 1, :-1]
        polynomials[k] = (polynomials[k] - (weights[:, None] * polynomials[:k] % p).sum(axis=0)) % p
    return polynomials[d]


def from_residues(residues: Iterable[tuple[int, Iterable[int]]]) -> list[int]:
    """Whole numbers, negative ones too, from their residues modulo primes."""
    total, product = 0, 1
    for p, values in residues:
        values = np.array([int(v) for v in values], object)
        total = total + product * ((values - total) * pow(product, -1, p) % p)
        product *= p
    return [int(v) - product if 2 * v > product else int(v) for v in total]


class Roots:
    """Roots of a polynomial that has only real ones, none negative; ``scaled`` is in units of 2**-PLACES."""

    def __init__(self, coefficients: list[int]):
        self.degree = len(coefficients) - 1
        self.coefficients = [c << PLACES * (self.degree - k) for k, c in enumerate(coefficients)]
        # The root sum is an upper bound: (number, roots above it).
        self.known = {-1: self.degree, -self.coefficients[-2]: 0} if self.degree else {}

    def above(self, at: int) -> int:
        """How many roots, counted as often as they occur, are larger: sign changes of the shifted polynomial."""
        if at not in self.known:
            c = self.coefficients[:]
            for i in range(self.degree):
                for k in range(self.degree - 1, i - 1, -1):
                    c[k] += at * c[k + 1]
            signs = [x > 0 for x in c if x]
            self.known[at] = sum(x != y for x, y in zip(signs, signs[1:]))
        return self.known[at]

    def value(self, at: int) -> int:
        total = 0
        for c in reversed(self.coefficients):
            total = total * at + c
        return total

    def scaled(self, rank: int) -> int:
        """The root of a rank, 1 being the largest, rounded up."""
        low = max(at for at, n in self.known.items() if n >= rank)
        high = min(at for at, n in self.known.items() if n < rank)
        while high - low > 1:
            middle = (low + high) // 2
            if self.known[low] == self.known[high] + 1:  # a single root: its side shows in the sign
                value = self.value(middle)
                if not value:
                    return middle
                self.known[middle] = self.known[high] + ((value < 0) != self.known[high] % 2)
            if self.above(middle) >= rank:
                low = middle
            else:
                high = middle
        return high


def null_vector(matrix: np.ndarray, root: int, others: list[np.ndarray]) -> np.ndarray:
    """Unit eigenvector for a scaled root, at right angles to ``others``, by inverse iteration.

    The shifted matrix is factored in fixed-point numbers, so neighbouring roots stay apart.
    """
    d, one = len(matrix), 1 << WORKING_PLACES
    a = matrix.astype(object) * one
    a[np.arange(d), np.arange(d)] -= root << (WORKING_PLACES - PLACES)
    steps = []
    for k in range(d):
        i = max(range(k, d), key=lambda row: abs(a[row, k]))
        a[[i, k]] = a[[k, i]]
        if not a[k, k]:
            a[k, k] = 1
        factors = (a[k + 1:, k] << WORKING_PLACES) // a[k, k]
        a[k + 1:, k:] -= factors[:, None] * a[k, k:] >> WORKING_PLACES
        steps.append((i, factors))
    vector = np.random.default_rng(len(others)).normal(size=d)
    for _ in range(3):
        for other in others * 2:
            vector = vector - other * (other @ vector)
        x = np.array([int(v * (1 << 60)) for v in vector / np.abs(vector).max()], object) << (WORKING_PLACES - 60)
        for k, (i, factors) in enumerate(steps):
            x[[i, k]] = x[[k, i]]
            x[k + 1:] -= factors * x[k] >> WORKING_PLACES
        for k in range(d - 1, -1, -1):
            x[k] = ((x[k] - ((a[k, k + 1:] * x[k + 1:]).sum() >> WORKING_PLACES)) << WORKING_PLACES) // a[k, k]
        size = max(0, max(abs(int(v)).bit_length() for v in x) - 1000)
        vector = np.array([float(int(v) >> size) for v in x])
        vector /= np.abs(vector).max()
        vector /= np.linalg.norm(vector)
    for other in others * 2:
        vector = vector - other * (other @ vector)
    return vector / np.linalg.norm(vector)
