"""Whitening against numpy's eigendecomposition of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from starloom.llm import whitening


def rows_of(matrix: np.ndarray) -> list[tuple]:
    return [(i, [float(v) for v in x], "clash") for i, x in enumerate(matrix)]


@pytest.mark.parametrize("kind", ["full", "dependent", "constant", "repeated"])
def test_rank_one_updates_equal_a_direct_decomposition(kind):
    rng = np.random.default_rng(4)
    x = np.floor(64 * rng.normal(0, 0.2, (300, 12)))
    if kind == "dependent":
        x[:, 5], x[:, 7] = x[:, 2], x[:, 1] - x[:, 3]
    if kind == "constant":
        x[:, 3:] = 0
    if kind == "repeated":
        x = np.repeat(x[:6], 50, axis=0)
    halves = [whitening.Spectrum.empty(12), whitening.Spectrum.empty(12)]
    for i, row in enumerate(x):
        halves[i % 2].add(row)
    halves[0].merge(halves[1])
    s, whole = halves[0], x.T @ x
    assert np.allclose(s.vectors.T @ s.vectors, np.eye(12), atol=1e-12)
    assert np.allclose(s.vectors * s.values @ s.vectors.T, whole, atol=1e-11 * np.abs(whole).max())


def test_whitened_vectors_match_a_direct_computation(spark):
    """Random vectors with some null, short of a component, infinite and repeated ones."""
    rng = np.random.default_rng(9)
    matrix = rng.normal(0, 0.3, (500, 10)) @ rng.normal(0, 1, (10, 10))
    matrix[100:150] = matrix[0]
    odd = [(900, None, "x"), (901, [None] * 10, "x"), (902, [float("nan")] * 10, "x"), (903, [float("inf")] + [0.0] * 9, "x"), (904, [1.0], "x")]
    table = spark.createDataFrame(rows_of(matrix) + odd, "vec_id long, embedding array<double>, whitened string").repartition(20)
    vectors = whitening.whole_vectors(table)
    model = whitening.fit_whitening(vectors, most=6)
    x = np.floor(64 * matrix).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    assert np.allclose(model.values, values[::-1][:6], rtol=1e-11) and model.total_variance == pytest.approx(values.sum())
    signs = np.sign((model.vectors * basis[:, ::-1][:, :6]).sum(axis=0))
    want = centred @ basis[:, ::-1][:, :6] / np.sqrt(values[::-1][:6]) * signs
    found = {r["vec_id"]: r for r in whitening.whitened(vectors, model).collect()}
    assert len(found) == n
    for i in range(n):
        assert np.allclose(found[i]["whitened"], want[i], atol=1e-8)
        assert int(found[i]["deviation"]) == sum(int(v) ** 2 for v in n * x[i] - sums)
    assert whitening.identity_error(vectors, model) < 1e-9


def test_large_deviations_stay_exact(spark):
    vectors = spark.createDataFrame([(1, [4 * 10**9, 0]), (2, [-4 * 10**9, 1])], "vec_id long, vector array<long>")
    model = whitening.fit_whitening(vectors)
    assert {int(r["deviation"]) for r in whitening.whitened(vectors, model).collect()} == {(8 * 10**9) ** 2 + 1}


def test_tables_without_vectors_or_variance(spark):
    assert whitening.fit_whitening(spark.createDataFrame([], "vec_id long, vector array<long>")) is None
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert [r["whitened"] for r in whitening.whitened(same, whitening.fit_whitening(same)).collect()] == [[], []]
