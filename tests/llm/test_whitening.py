"""Whitening against numpy on the exact integers, and the exact eigenvalues against known ones."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from logtide.llm import exact_spectrum, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, whitened string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)


def spread(seed: int, rows: int, widths: list[float]) -> list[list[float]]:
    pick = random.Random(seed)
    return [[pick.gauss(0.3, w) for w in widths] for _ in range(rows)]


def whole(vector) -> list[int]:
    return [math.floor(256 * float(np.float32(c))) for c in vector]


def expected(rows, count=4):
    """(vec_id, component) -> deviation, whitened up to its sign, explained; by numpy over the distinct vectors."""
    fit = np.array(sorted({tuple(whole(v)) for _, v in rows}))
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = Counter()
    for vec_id, vector in rows:
        x = np.array(whole(vector))
        for k in range(count):
            e, direction = values[-1 - k], directions[:, -1 - k]
            whitened = abs((x - sums / n) @ direction) / math.sqrt(e)
            found[vec_id, k + 1, n, int(((n * x - sums) ** 2).sum()), round(whitened, 6), round(e / values.sum(), 8)] += 1
    return found


def test_every_usable_row_matches_numpy(spark):
    rows = list(enumerate(spread(1, 200, [1.0, 0.7, 0.5, 0.3, 0.2, 0.1])))
    rows += [(500 + i, rows[0][1]) for i in range(300)] + [(3, rows[3][1]), (None, rows[5][1])]
    odd = [
        (900, None), (901, []), (902, [None] * 6), (903, [math.nan] + [0.0] * 5), (904, [math.inf] + [0.0] * 5), (905, [0.5] * 3),
    ]
    found = whitening.whiten(vectors(spark, rows + odd)).collect()
    assert Counter(
        (r.vec_id, r.component, r.n, int(r.deviation), round(abs(r.whitened), 6), round(r.explained, 8)) for r in found
    ) == expected(rows)
    assert {r.identity_error for r in found} == {found[0].identity_error} and found[0].identity_error < 1e-9


def test_signs_agree_between_rows(spark):
    rows = list(enumerate(spread(2, 50, [1.0, 0.5])))
    found = {(r.vec_id, r.component): r.whitened for r in whitening.whiten(vectors(spark, rows)).collect()}
    for component in (1, 2):
        assert abs(sum(found[i, component] for i in range(50))) < 1e-9


@pytest.mark.parametrize("rows, components", [
    ([], 0), ([(1, None)], 0), ([(1, [0.5, 0.5])] * 3, 0), ([(1, [0.0, 0.0]), (2, [1.0, 1.0])], 1), ([(1, [0.25]), (2, [-0.0])], 1),
])
def test_tables_with_little_variance(spark, rows, components):
    found = whitening.whiten(vectors(spark, rows)).collect()
    assert len(found) == components * len(rows)
    assert all(abs(abs(r.whitened) - 1) < 1e-12 and r.explained == 1 for r in found)


def test_entries_of_any_size_are_summed_exactly(spark):
    rows = [(1, [3e15, -1.0]), (2, [-2e15, 1e4]), (3, [1.0, 7.0])]
    exact = whitening.whole_entries(vectors(spark, rows))
    n, sums, squares = whitening.sums_of_products(exact.repartition(3), 2)
    x = np.array([whole(v) for _, v in rows], object)
    assert (n, sums, squares.tolist()) == (3, x.sum(0).tolist(), (x.T @ x).tolist())


def test_repeated_eigenvalues_are_found_as_often_as_they_occur():
    for matrix, roots in [
        ([[7, 0, 0], [0, 7, 0], [0, 0, 2]], [7, 7, 2]), ([[2, 1, 0], [1, 2, 0], [0, 0, 3]], [3, 3, 1]), ([[0] * 3] * 3, [0, 0, 0]),
    ]:
        matrix = np.array(matrix, object)
        trace = int(matrix.trace())
        primes = exact_spectrum.primes_below(1 << 31, 2)
        polynomial = exact_spectrum.combine_residues(exact_spectrum.polynomials_modulo(matrix, np.array(primes)), primes)
        found = exact_spectrum.largest_roots(polynomial, 3, trace)
        assert all(0 <= f - r <= Fraction(max(trace, 1), 1 << 99) for f, r in zip(found, roots))
        lines = exact_spectrum.eigenvectors(matrix, found)
        assert np.allclose(lines @ lines.T, np.eye(3)) and np.allclose(matrix.astype(float) @ lines.T, lines.T * roots)


def test_primes():
    slow = [p for p in range(2, 1000) if all(p % q for q in range(2, p))]
    assert exact_spectrum.primes_below(1000, 20) == slow[:-21:-1]
