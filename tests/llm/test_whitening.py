"""Whitened vectors against a dense eigenvalue solver, and spectra that are hard to cut."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscriber_mart.llm import whitening


def vectors_of(spark, rows):
    return spark.createDataFrame([(i, [int(c) for c in r]) for i, r in enumerate(rows)], "id long, vector array<long>")


@pytest.mark.parametrize("far", [0, 10 ** 12])
def test_components_equal_a_dense_solver(spark, far):
    x = np.random.default_rng(1).normal(size=(400, 12)) @ np.diag(np.arange(3, 15)) * 8
    x = np.floor(np.concatenate([x, x[:50]])).astype(np.int64) + far
    vectors = vectors_of(spark, x)
    model = whitening.fit(vectors.select("vector"), most=5)
    away = (x.astype(object) * len(x) - x.astype(object).sum(axis=0))
    values, axes = np.linalg.eigh((away.T @ away / len(x) ** 3).astype(float))
    assert model.variances == pytest.approx(values[::-1][:5], rel=1e-12)
    assert model.total_variance == pytest.approx(values.sum())
    assert np.abs(np.abs((model.components * axes[:, ::-1][:, :5]).sum(axis=0)) - 1).max() < 1e-12
    got = whitening.whiten(vectors, model).orderBy("id").collect()
    want = (away / len(x)).astype(float) @ model.components / np.sqrt(model.variances)
    assert np.abs(np.array([r.whitened for r in got]) - want).max() < 1e-9
    assert [r.deviation for r in got] == (away ** 2).sum(axis=1).tolist()
    assert whitening.identity_error(vectors.select("vector"), model) < 1e-9


@pytest.mark.parametrize("values", [[5] * 30, [7, 7, 7, 3, 3, 0, 0, 0], [1e6, 1, 1, 1e-3], list(range(1, 60)), [2 + 1e-7 * i for i in range(20)]])
def test_no_eigenvalue_is_missed(values):
    axes, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))
    matrix = axes @ np.diag(np.array(values, float)) @ axes.T
    matrix = (matrix + matrix.T) / 2
    found = [np.diag(v.T @ matrix @ v) for v in (whitening.contour_vectors(matrix, *part) for part in whitening.cut_spectrum(matrix, len(values)))]
    assert np.sort(np.concatenate(found)) == pytest.approx(sorted(v for v in values if v > 0), rel=1e-6)


def test_inertia_of_matrices_without_a_diagonal():
    assert whitening.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    assert whitening.count_above(np.zeros((3, 3)), 0.0) == 0


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [[1, 2]], [[1, 2]] * 5):
        vectors = vectors_of(spark, rows)
        model = whitening.fit(vectors.select("vector"))
        assert len(model.variances) == 0 and whitening.identity_error(vectors.select("vector"), model) == 0
        assert [(r.whitened, r.deviation) for r in whitening.whiten(vectors, model).collect()] == [([], 0)] * len(rows)


def test_usable_vectors(spark):
    rows = [(0, [1.0, -0.26]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("-inf"), 1.0])]
    docs = spark.createDataFrame(rows, "id long, v array<float>").filter(whitening.usable(F.col("v")))
    assert [tuple(r) for r in docs.select("id", whitening.fixed_point(F.col("v"), 4)).collect()] == [(0, [4, -2])]
