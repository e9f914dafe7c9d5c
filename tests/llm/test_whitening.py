"""Whitened embeddings, against numpy's eigenvectors, and the exact parts against small cases."""

import math

import numpy as np

from martwright.llm.whitening import (characteristic_polynomial, fit_whitening, identity_error, largest_roots, products,
                                      whiten)


def _frame(spark, vectors):
    rows = [(i, 5, None if v is None else list(map(lambda c: None if c is None else float(c), v))) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id bigint, deviation int, embedding array<double>")


def test_against_numpy(spark):
    rng = np.random.default_rng(3)
    good = rng.normal(0, 1, (200, 12)) @ np.diag(np.linspace(1, 3, 12))
    odd = [None, [], [None] * 12, [math.nan] * 12, [1.0] * 11 + [math.inf], [1.0] * 3]
    df = _frame(spark, [*good, *odd, good[0]]).repartition(5)
    model = fit_whitening(df, components=4)
    x = np.floor(1024 * np.vstack([good, good[:1]]))
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == 201
    assert np.allclose(model.values, values[::-1][:4], rtol=1e-12)
    assert np.isclose(model.trace, values.sum())
    assert np.allclose(np.abs((model.components * vectors[:, ::-1][:, :4].T).sum(axis=1)), 1, atol=1e-12)
    whitened = whiten(df, model)
    rows = sorted((r.vec_id, int(r.deviation), r.whitened) for r in whitened.collect())
    exact = ((201 * x.astype(int) - x.astype(int).sum(axis=0)) ** 2).sum(axis=1)
    assert [r[1] for r in rows] == exact.tolist()
    want = (x - x.mean(axis=0)) @ (model.components / np.sqrt(model.values)[:, None]).T
    assert np.allclose([r[2] for r in rows], want)
    assert identity_error(whitened, 4) < 1e-9


def test_equal_eigenvalues_and_flat_directions(spark):
    """Three directions of equal variance and one without any."""
    vectors = [[s if i == k else 0 for i in range(4)] for k in range(3) for s in (1, -1)]
    model = fit_whitening(_frame(spark, vectors))
    assert len(model.values) == 3 and len(set(model.values)) == 1
    assert np.allclose(model.components @ model.components.T, np.eye(3)) and np.allclose(model.components[:, 3], 0)
    assert identity_error(whiten(_frame(spark, vectors), model), 3) < 1e-12


def test_no_or_equal_vectors(spark):
    for vectors in ([], [None], [[1, 2], [1, 2]]):
        df = _frame(spark, vectors)
        model = fit_whitening(df)
        assert all(r.whitened == [] and r.deviation == 0 for r in whiten(df, model).collect())
        assert identity_error(whiten(df, model), 0) == 0


def test_products_of_large_numbers_are_exact():
    rows = np.array([[2**40 + 1, 3], [5, -2**50]])
    assert products(rows).tolist() == [[(2**40 + 1)**2 + 25, 3 * (2**40 + 1) - 5 * 2**50], [3 * (2**40 + 1) - 5 * 2**50, 9 + 2**100]]


def test_polynomial_and_roots(spark):
    matrix = np.array([[2, 0, 0, 0], [0, 5, 0, 0], [0, 0, 5, 0], [0, 0, 0, 0]], object)
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [1, -12, 45, -50, 0]
    assert largest_roots(polynomial, 9, 12) == [(5, 2), (2, 1)]
