"""Exact whitening against numpy on small tables. All vectors are made up for the tests."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from meridian.llm import whitening

VECTORS = "vec_id long, embedding array<double>, n int, component string"


def vectors(spark, rows):
    """Vectors with extra columns whose names clash with those of the result."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, "x") for i, v in rows], VECTORS)


def by_vector(found):
    out = {}
    for r in found:
        out.setdefault(r.vec_id, {})[r.component] = r.whitened
    return out


def test_coordinates_equal_those_of_numpy(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(400, 7)) * [9, 7, 5, 4, 3, 2, 1] @ rng.normal(size=(7, 7))
    found = whitening.whiten(vectors(spark, enumerate(data.tolist())), components=5).collect()
    grid = np.floor(data * 64)
    values, axes = np.linalg.eigh(np.cov(grid.T, bias=True))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    wanted = (grid - grid.mean(axis=0)) @ axes / np.sqrt(values)
    got = by_vector(found)
    got = np.array([[got[i][k] for k in range(1, 6)] for i in range(400)])
    assert np.abs(np.abs(got) - np.abs(wanted)).max() < 1e-9
    assert np.abs(got.T @ got / 400 - np.identity(5)).max() < 1e-9
    assert found[0].n == 400 and found[0].identity_error < 1e-9
    exact = [sum((400 * int(x) - int(s)) ** 2 for x, s in zip(row, grid.sum(axis=0))) for row in grid]
    assert all(int(r.deviation) == exact[r.vec_id] for r in found)


def test_equal_variances_and_missing_ones(spark):
    corners = [(i, [a, b, 3, a, 0]) for i, (a, b) in enumerate([(0, 0), (0, 1), (1, 0), (1, 1)])]
    found = whitening.whiten(vectors(spark, corners)).collect()
    assert {r.component for r in found} == {1, 2}  # the other three have no variance
    assert [round(r.explained, 9) for r in found if r.vec_id == 0] == [round(2 / 3, 9), round(1 / 3, 9)]
    square = [(i, [math.cos(i * math.pi / 2), math.sin(i * math.pi / 2) + 1e-9]) for i in range(4)]
    got = np.array([[w[1], w[2]] for w in by_vector(whitening.whiten(vectors(spark, square)).collect()).values()])
    assert np.abs(got.T @ got / 4 - np.identity(2)).max() < 1e-9


def test_unusable_vectors_are_left_out(spark):
    good = [(i, [i, i * i % 7, 2e12 * (i % 3)]) for i in range(12)]
    bad = [(100, None), (101, []), (102, [1, None, 2]), (103, [1, math.nan, 2]), (104, [1, math.inf, 2]), (105, [1, 2]), (106, [1, 2, 1e30])]
    found = whitening.whiten(vectors(spark, [*good, *bad, (3, good[3][1]), (None, good[4][1])])).collect()
    assert {r.vec_id for r in found} == {*range(12), None}
    assert found[0].n == 14
    assert len(found) == 14 * 3
    assert whitening.whiten(vectors(spark, [])).count() == 0
    assert whitening.whiten(vectors(spark, [(1, [1, 2]), (2, [1, 2])])).count() == 0


def test_polynomial_and_roots_are_exact(spark):
    matrix = np.array([[2, -1, 0, 0], [-1, 2, -1, 0], [0, -1, 2, 0], [0, 0, 0, 0]]).astype(object) * 10**12
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -4 * 10**36, 10 * 10**24, -6 * 10**12, 1]
    roots = whitening.largest_roots(polynomial, 3)
    assert [often for _, often in roots] == [1, 1, 1]
    for (root, _), wanted in zip(roots, (2 + 2**0.5, 2, 2 - 2**0.5)):
        assert abs(Fraction(root, 1 << whitening.ROOT_BITS) / 10**12 - Fraction(wanted)) < Fraction(1, 10**14)


def test_products_of_large_entries_are_exact():
    rows = np.random.default_rng(2).integers(-(1 << 61), 1 << 61, (50, 3))
    found = sum((part.astype(object) << shift for shift, part in whitening.exact_products(rows).items()), 0)
    assert (found == rows.astype(object).T @ rows.astype(object)).all()
