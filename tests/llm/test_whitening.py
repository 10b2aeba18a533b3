"""Whitened vectors against an eigendecomposition of the covariance."""

import numpy as np
import pytest

from cinedex.llm.whitening import bidiagonal, fit_whitening, right_vectors, squared_singular_values

CHANCE = np.random.default_rng(5)
MATRICES = {
    "one": np.array([[2.5]]),
    "random": CHANCE.normal(size=(40, 40)),
    "equal values": np.diag([3.0, 3, 3, 1, 0, 0]),
    "nearly equal values": np.diag([5.0] * 3 + [4.999999999] * 3 + [1.0] * 24) @ np.linalg.qr(CHANCE.normal(size=(30, 30)))[0],
    "few rows": np.vstack([CHANCE.normal(size=(7, 20)), np.zeros((13, 20))]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_solver(name):
    r = MATRICES[name]
    diagonal, above, rotation = bidiagonal(r)
    values = squared_singular_values(diagonal, above)
    assert np.allclose(values, np.linalg.svd(r, compute_uv=False) ** 2, rtol=1e-12, atol=1e-12 * values[0])
    vectors = right_vectors(diagonal, above, values[:4]) @ rotation.T
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-12)
    assert np.allclose(vectors @ r.T @ r, values[:4, None] * vectors, atol=1e-12 * values[0])


def test_whitening(spark):
    x = (CHANCE.normal(size=(300, 6)) @ CHANCE.normal(size=(6, 6)) * 100).astype(int)
    rows = spark.createDataFrame([(r,) for r in x.tolist() + x[:50].tolist() * 20], "x array<long>").repartition(40)
    model = fit_whitening(rows)
    assert model.n == 300 and model.sums == x.sum(axis=0).tolist() and model.identity_error < 1e-12
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:4]) and np.isclose(model.total, values.sum())
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([r[0] for r in spark.createDataFrame([(r,) for r in x.tolist()], "x array<long>").select(model.whiten("x")).collect()])
    assert np.allclose(found * np.sign(found[0]), expected * np.sign(expected[0]))


def test_vectors_without_spread(spark):
    rows = spark.createDataFrame([([1, 2],)] * 3, "x array<long>")
    model = fit_whitening(rows)
    assert model.n == 1 and not len(model.variances) and rows.select(model.whiten("x")).first()[0] == []
    assert fit_whitening(rows.limit(0)) is None
