"""Whitening against plain matrix algebra, also with close and equal eigenvalues."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.llm import whitening


@pytest.mark.parametrize("values", [
    np.linspace(1, 2, 24),
    np.r_[np.full(4, 7.0), 7 + np.arange(4) * 1e-9, np.arange(5.0)],  # equal and nearly equal ones
    np.r_[1e6, 1 + np.arange(12) * 1e-4],
    np.r_[np.zeros(6), 3.0],
    np.zeros(3),
    np.array([2.0]),
])
def test_eigenvectors_are_right_to_double_precision(values):
    basis = np.linalg.qr(np.random.default_rng(5).normal(size=(len(values), len(values))))[0]
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    size = max(values.max(), 1)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * size * len(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * size * len(values)


def whitened(rows, components):
    vectors = whitening.usable_vectors(rows, "vector")
    fit = whitening.fit_whitening(vectors, "vector", components)
    return fit, vectors.withColumn("whitened", fit.whiten(F.col("vector")))


def test_whitened_vectors_are_uncorrelated(spark):
    pick = np.random.default_rng(6)
    data = pick.normal(size=(500, 6)) @ pick.normal(size=(6, 6)) + 1e5  # far from zero
    odd = [(900, None), (901, [1.0, None] * 3), (902, [math.nan] * 6), (903, [math.inf] + [0.0] * 5), (904, [1.0, 2.0]), (905, [])]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(data.tolist())] + odd, "id long, vector array<double>").repartition(5)
    fit, result = whitened(rows, 4)
    found = {r.id: r.whitened for r in result.collect()}
    assert sorted(found) == list(range(500))
    centred = data - data.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 500)
    expected = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    assert np.abs(np.abs([found[i] for i in range(500)]) - np.abs(expected)).max() < 1e-7
    assert np.allclose(fit.explained, values[::-1][:4] / values.sum())
    assert whitening.identity_error(result, "whitened") < 1e-9


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 7, [None], [[]]])
def test_vectors_without_differences_have_no_components(spark, vectors):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, vector array<double>")
    fit, result = whitened(rows, 3)
    assert len(fit.eigenvalues) == 0
    assert all(r.whitened == [] for r in result.collect())
    assert whitening.identity_error(result, "whitened") == 0
