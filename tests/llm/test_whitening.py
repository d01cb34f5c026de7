"""Whitened components against dense decompositions of the covariance."""

import numpy as np
import pytest

from demandcast.llm import bidiagonal, whitening


@pytest.mark.parametrize("shape", [(40, 7), (5, 9), (30, 1), (300, 64)])
def test_singular_values_and_vectors_equal_dense_ones(shape):
    rng = np.random.default_rng(1)
    m = rng.normal(size=shape) * 10.0 ** rng.uniform(-4, 4, shape[1])
    r = np.linalg.qr(np.vstack([m, np.zeros((shape[1], shape[1]))]), mode="r")
    diagonal, upper, right = bidiagonal.bidiagonalise(r)
    exact = np.linalg.svd(m, compute_uv=False)
    exact = np.r_[exact, np.zeros(shape[1] - len(exact))]
    np.testing.assert_allclose(np.sqrt(bidiagonal.squared_singular_values(diagonal, upper)), exact, rtol=1e-9,
                               atol=1e-13 * exact[0])
    values, vectors = bidiagonal.leading_directions(r, 4)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-12)
    np.testing.assert_allclose((m.T @ m) @ vectors.T, vectors.T * values, atol=1e-12 * exact[0] ** 2)


def test_equal_singular_values_give_right_angles():
    for r in (np.eye(6), np.diag([3.0, 3.0, 3.0, 1.0, 0.0]), np.kron(np.eye(3), [[2.0, 1.0], [0.0, 2.0]])):
        values, vectors = bidiagonal.leading_directions(r, 4)
        np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
        np.testing.assert_allclose(r.T @ r @ vectors.T, vectors.T * values, atol=1e-12)


def test_components_whiten_the_distinct_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    bad = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, i) for i, v in enumerate(vectors.tolist() + [vectors[0].tolist()] * 300 + bad)]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<float>, n int").repartition(80)
    found = whitening.whitened_components(table).toPandas()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 4 * 500 and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for k in range(1, 5):
        own = found[found["component"] == k].set_index("vec_id").sort_index()
        z = (x - sums / n) @ directions[:, -k] / np.sqrt(values[-k])
        np.testing.assert_allclose(own["whitened"][:n] * np.sign(own["whitened"][0] * z[0]), z, atol=1e-9)
        np.testing.assert_allclose(own["explained"], values[-k] / values.sum(), rtol=1e-9)
        assert own["deviation"][:n].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert own["whitened"][n:].nunique() == 1


def test_tables_without_components(spark):
    schema = "vec_id int, embedding array<float>"
    assert whitening.whitened_components(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whitened_components(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whitening.whitened_components(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
