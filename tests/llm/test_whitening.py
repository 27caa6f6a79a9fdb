"""Whitening against NumPy's eigenvectors, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm.singular import leading_directions
from rivulet.llm.whitening import fit_whitening, identity_error, squared_lengths, usable_vectors, whiten
from tests.conftest import spark


def vectors(spark, rows, kind="long"):
    data = [(k, None if row is None else list(row), "own", 1) for k, row in enumerate(rows)]
    return spark.createDataFrame(data, f"vec_id long, x array<{kind}>, n string, deviation int").repartition(5)


def test_whitened_rows_match_the_covariance_matrix(spark):
    rng = np.random.default_rng(1)
    rows = np.floor(rng.normal(size=(3000, 12)) @ rng.normal(size=(12, 12)) * 300).astype(np.int64) + 100_000
    rows[:1000] = rows[0]
    table = vectors(spark, rows.tolist())
    fit = fit_whitening(table, "x", 5)
    found = whiten(table, "x", fit)
    centred = rows - rows.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(rows))
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    want = centred @ directions / np.sqrt(values)
    got = {r.vec_id: r for r in found.collect()}
    whitened = np.array([got[k].whitened for k in range(len(rows))])
    assert np.allclose(np.abs(whitened), np.abs(want), atol=1e-8)
    assert np.allclose(fit.explained, values / np.sum(centred ** 2) * len(rows), rtol=1e-10)
    assert identity_error(found) < 1e-10
    sums = [sum(column) for column in zip(*rows.tolist())]
    for k in (0, 1, 2999):
        assert got[k].deviation == sum((len(rows) * x - s) ** 2 for x, s in zip(rows[k].tolist(), sums))
        assert got[k].n == "own"


def test_few_equal_and_missing_vectors(spark):
    assert whiten(vectors(spark, []), "x", fit_whitening(vectors(spark, []), "x")).count() == 0
    for rows, components in (([[1, 2, 3]], 0), ([[5, 5]] * 4, 0), ([[0, 0, 1], [0, 0, 3], [0, 0, 3]], 1),
                             ([[1, 0], [-1, 0], [0, 1], [0, -1]], 2)):
        table = vectors(spark, rows)
        found = whiten(table, "x", fit_whitening(table, "x"))
        assert [len(r.whitened) for r in found.collect()] == [components] * len(rows)
        assert identity_error(found) < 1e-12


def test_only_whole_vectors_are_used(spark):
    inf, nan = float("inf"), float("nan")
    rows = [[1.0, 2.0], None, [], [1.0, None], [nan, 1.0], [1.0, -inf], [1.0], [3.0, 4.0]]
    assert sorted(r.vec_id for r in usable_vectors(vectors(spark, rows, "double"), "x").collect()) == [0, 7]
    assert usable_vectors(vectors(spark, [None, []], "double"), "x").count() == 0


def test_squared_lengths_beyond_64_bits():
    assert [int(x) for x in squared_lengths(np.array([[4 * 10**9, 4 * 10**9]])).to_pylist()] == [32 * 10**18]


@pytest.mark.parametrize("values", [[3.0], [0.0, 0.0], [5.0, 5.0, 5.0, 1.0, 1.0], [1.0, 1.0000001, 0.0, 1e-3] * 5,
                                    list(np.geomspace(1, 1e-12, 30))])
def test_singular_values_and_vectors(values):
    rng = np.random.default_rng(len(values))
    left, right = [np.linalg.qr(rng.normal(size=(len(values),) * 2))[0] for _ in range(2)]
    matrix = left @ np.diag(values) @ right
    found, vectors = leading_directions(matrix, 8)
    want = sorted(values, reverse=True)[:8]
    assert np.allclose(found, want[:len(found)], rtol=1e-9, atol=1e-14) and not any(want[len(found):])
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * found ** 2, atol=1e-12)
