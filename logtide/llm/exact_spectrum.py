"""The largest eigenvalues and their eigenvectors of a symmetric integer matrix, without rounding on the way.

The characteristic polynomial is computed modulo many primes, by reduction to
Hessenberg form, and put together by the Chinese remainder theorem. All its
roots are real, so Descartes' rule of signs counts the roots above any point
exactly, and bisection finds each one to any precision. Eigenvectors then
follow by inverse iteration in long decimals.
"""

from __future__ import annotations

import math
import random
from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np

#: Bits after the leading one of the trace to which roots are found, and digits of the inverse iteration.
ROOT_BITS = 100
DIGITS = 80
#: Steps of inverse iteration; each one multiplies the error by about 2**-ROOT_BITS over the relative gap.
STEPS = 3


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit``."""
    width = 64 * count + 1024
    while True:
        start = max(2, limit - width)
        free = np.ones(limit - start, bool)
        for factor in range(2, math.isqrt(limit) + 1):
            free[max(factor * factor, -(-start // factor) * factor) - start :: factor] = False
        found = np.flatnonzero(free) + start
        if len(found) >= count or start == 2:
            return found[::-1][:count].tolist()
        width *= 2


def coefficient_bits(dimension: int, trace: int) -> int:
    """Bits that hold any coefficient, with its sign, of a positive semidefinite matrix with this trace.

    The k-th coefficient is largest when all eigenvalues are equal.
    """
    scale = math.log2(max(trace, 1)) - math.log2(dimension)
    return 4 + math.ceil(max(math.log2(math.comb(dimension, k)) + k * scale for k in range(dimension + 1)))


def hessenberg(a: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Reduce ``a[k]`` modulo ``primes[k]``, below 2**31, to a similar matrix with zeros below its subdiagonal."""
    size, p = a.shape[1], primes[:, None]
    for k in range(size - 2):
        for one in np.flatnonzero(a[:, k + 1, k] == 0):
            row = k + 1 + int(np.argmax(a[one, k + 1 :, k] != 0))
            a[one, [k + 1, row]] = a[one, [row, k + 1]]
            a[one][:, [k + 1, row]] = a[one][:, [row, k + 1]]
        inverse = np.array([pow(int(x), -1, int(q)) if x else 0 for x, q in zip(a[:, k + 1, k], primes)])
        factors = a[:, k + 2 :, k] * inverse[:, None] % p
        a[:, k + 2 :] = (a[:, k + 2 :] - factors[:, :, None] * a[:, k + 1, None] % p[:, None]) % p[:, None]
        a[:, :, k + 1] = (a[:, :, k + 1] + (a[:, :, k + 2 :] * factors[:, None] % p[:, None]).sum(2)) % p
    return a


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """The characteristic polynomial modulo each prime, constant term first."""
    size, p = len(matrix), primes[:, None]
    h = hessenberg(np.stack([(matrix % int(q)).astype(np.int64) for q in primes]), primes)
    found = np.zeros((len(primes), size + 1, size + 1), np.int64)  # of the leading blocks of each size
    found[:, 0, 0] = 1
    below = np.zeros((len(primes), 0), np.int64)  # products of subdiagonal entries up to the current row
    for k in range(size):
        if k:
            below = np.concatenate([below, np.ones((len(primes), 1), np.int64)], 1) * h[:, k, k - 1, None] % p
        weights = np.concatenate([h[:, :k, k] * below % p, h[:, k, k, None]], 1)
        found[:, k + 1, 1:] = found[:, k, :-1]
        found[:, k + 1] -= (weights[:, :, None] * found[:, : k + 1] % p[:, None]).sum(1)
        found[:, k + 1] %= p
    return found[:, size]


def combine_residues(residues: np.ndarray, primes: list[int]) -> list[int]:
    """The integers, nearest to zero, with these residues modulo each prime."""
    product = math.prod(primes)
    weights = [product // p * pow(product // p, -1, p) for p in primes]
    values = [sum(int(r) * w for r, w in zip(column, weights)) % product for column in residues.T]
    return [v - product if 2 * v > product else v for v in values]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``; exact where all roots are real."""
    shifted = polynomial[::-1]
    for end in range(len(shifted) - 1, 0, -1):
        for i in range(1, end + 1):
            shifted[i] += point * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, trace: int) -> list[Fraction]:
    """The ``count`` largest roots in falling order, repeated ones as often as they occur; none is negative.

    Each is at most 2**-ROOT_BITS of ``trace``, their sum, below the value returned.
    """
    places = max(0, ROOT_BITS + 1 - trace.bit_length())
    degree = len(polynomial) - 1
    scaled = [c << places * (degree - k) for k, c in enumerate(polynomial)]
    known: dict[int, int] = {}
    roots = []
    for number in range(1, count + 1):
        low, high = -1, trace << places
        for point, above in known.items():
            if above >= number:
                low = max(low, point)
            else:
                high = min(high, point)
        while high - low > 1:
            middle = (low + high) // 2
            known[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if known[middle] >= number else (low, middle)
        roots.append(Fraction(high, 1 << places))
    return roots


def eigenvectors(matrix: np.ndarray, roots: list[Fraction]) -> np.ndarray:
    """A unit eigenvector for each root, as rows; those of repeated roots are at right angles."""
    size, vectors, start = len(matrix), [], random.Random(0)
    with localcontext(prec=DIGITS):
        exact = np.vectorize(Decimal, otypes=[object])(matrix)
        tiny = Decimal(10) ** -DIGITS * max(1, *(abs(x) for x in exact.flat))
        for root in roots:
            a = exact - np.diag([Decimal(root.numerator) / root.denominator] * size)
            order = np.arange(size)
            for k in range(size):
                pivot = k + int(np.argmax(np.abs(a[k:, k])))
                a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
                a[k, k] = a[k, k] or tiny
                a[k + 1 :, k] /= a[k, k]
                a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
            vector = np.array([Decimal(start.randint(1, 1 << 30)) for _ in range(size)])
            for _ in range(STEPS):
                vector = vector[order]
                for k in range(1, size):
                    vector[k] -= a[k, :k] @ vector[:k]
                for k in reversed(range(size)):
                    vector[k] = (vector[k] - (a[k, k + 1 :] @ vector[k + 1 :] if k + 1 < size else 0)) / a[k, k]
                vector = vector / max(abs(x) for x in vector)
                for other in vectors:
                    vector = vector - (other @ vector) * other
                vector = vector / (vector @ vector).sqrt()
            vectors.append(vector)
    return np.array(vectors, float).reshape(-1, size)
