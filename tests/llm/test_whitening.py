"""Whitening against numpy's own eigenvectors, and on odd vectors."""

import numpy as np
import pytest

from spendlens.llm.whitening import cholesky, fixed_point, jacobi, whitened_components

SCHEMA = "vec_id long, embedding array<float>, component string"


def _whitened(spark, rows, components=32, shift=0):
    from pyspark.sql import functions as F

    vectors = fixed_point(spark.createDataFrame(rows, SCHEMA).repartition(3))
    return whitened_components(vectors.withColumn("embedding", F.transform("embedding", lambda x: x + shift)), components=components).toPandas()


def test_matches_numpy_far_from_the_origin(spark):
    rng = np.random.default_rng(3)
    raw = (rng.normal(size=(300, 8)) * [9, 7, 5, 4, 3, 2, 1, 0.5]).astype(np.float32)
    rows = [(i, [float(c) for c in v], "clash") for i, v in enumerate(raw)] + [(300, [float(c) for c in raw[0]], None)]
    out = _whitened(spark, rows, components=5, shift=1_000_000)
    x = np.floor(64 * np.vstack([raw, raw[:1]]).astype(float)) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    assert len(out) == 301 * 5
    got = out.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((got * want[:, :5]).sum(axis=0))
    np.testing.assert_allclose(got * signs, want[:, :5], atol=1e-9)
    first = out[out.component == 1].set_index("vec_id").sort_index()
    whole = x.astype(np.int64)
    assert first.deviation.tolist() == ((301 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()
    np.testing.assert_allclose(out.groupby("component").explained.first(), values[:5] / values.sum(), rtol=1e-12)
    assert out.identity_error.nunique() == 1 and out.identity_error[0] < 1e-9
    assert (out.n == 301).all()


def test_odd_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, None), (2, [1.0, None], None), (3, [nan, 1.0], None), (4, [inf, 1.0], None), (5, [], None), (6, [1e30, 0.0], None),
            (7, [1.0, 2.0], None), (8, [3.0, 6.0], None), (9, [1.0, 2.0], None)]
    out = _whitened(spark, rows)
    # the three vectors lie on one line, so there is one component
    assert sorted(zip(out.vec_id, out.component)) == [(7, 1), (8, 1), (9, 1)]
    assert out.explained.tolist() == pytest.approx([1.0] * 3)


def test_nothing_to_whiten(spark):
    assert len(_whitened(spark, [])) == 0
    assert len(_whitened(spark, [(1, [2.0, 2.0], None), (2, [2.0, 2.0], None)])) == 0


def test_factor_and_rotations_with_repeated_eigenvalues():
    rng = np.random.default_rng(1)
    q = np.linalg.qr(rng.normal(size=(6, 6)))[0]
    a = q @ np.diag([5.0, 5.0, 1.0, 1e-7, 0.0, 0.0]) @ q.T
    factor = cholesky((a + a.T) / 2)
    vectors, values = jacobi(factor)
    np.testing.assert_allclose(factor @ factor.T, a, atol=1e-14)
    np.testing.assert_allclose(values[:4], [5, 5, 1, 1e-7], rtol=1e-6)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-12)
