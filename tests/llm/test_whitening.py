"""Whitening, against plain linear algebra."""

import numpy as np
import pytest

from lexigraph.llm import whitening

ROWS = "vec_id long, embedding array<float>, id string"


def test_polynomial_and_roots(spark):
    rng = np.random.default_rng(0)
    a = rng.integers(-50, 50, (9, 6)).astype(object)
    a[:, 5] = a[:, 4]  # a direction without variance
    matrix = (a.T @ a).tolist()
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial[0] == 0 and polynomial[6] == 1 and -polynomial[5] == sum(matrix[i][i] for i in range(6))
    roots = [float(r) for r in whitening.largest_roots(polynomial, 16)]
    assert roots == pytest.approx(np.linalg.eigvalsh(np.array(matrix, float))[::-1][:5].tolist(), rel=1e-9)
    # (x - 3)^2 (x - 8) x
    assert [float(r) for r in whitening.largest_roots([0, -72, 57, -14, 1], 4)] == pytest.approx([8, 3, 3])


def test_products_are_exact():
    d = np.array([[3, -(1 << 45)], [-7, 12345678901234]])
    wide = d.astype(object)
    assert (whitening._products(d) == wide.T @ wide).all()


def test_whitened_rows(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 20)) * np.linspace(1, 3, 20)).astype(np.float32)
    rows = [(i, v.tolist(), "mine") for i, v in enumerate(vectors)] + [(i, vectors[7].tolist(), "copy") for i in range(300, 500)]
    odd = [(600, None, None), (601, [], None), (602, [float("nan")] * 20, None), (603, [None] * 20, None), (604, [1.0] * 3, None)]
    odd += [(605, [float("-inf")] * 20, None), (None, vectors[7].tolist(), None)]
    got = whitening.whiten(spark.createDataFrame(rows + odd, ROWS)).toPandas()
    x = np.floor(64 * vectors.astype(float)) + 1_000_000
    n = len(x)
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert len(got) == 501 * 16 and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for k in range(1, 17):
        own = got[(got.component == k) & (got.id < n)].sort_values("id")
        wanted = (x - x.mean(0)) @ axes[:, -k] / np.sqrt(values[-k])
        assert np.allclose(own.whitened * np.sign(own.whitened.iloc[0] * wanted[0]), wanted, atol=1e-8)
        assert own.explained.iloc[0] == pytest.approx(values[-k] / values.sum())
    exact = x.astype(int) * n - x.astype(int).sum(0)
    assert got[got.component == 1].sort_values("id").deviation[:n].tolist() == (exact**2).sum(1).tolist()


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], ROWS)
    assert whitening.whiten(same).count() == 0 == whitening.whiten(same.limit(0)).count()
    line = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [2.0, 2.0], "")], ROWS)
    assert sorted(abs(r.whitened) for r in whitening.whiten(line).collect()) == pytest.approx([1, 1])
