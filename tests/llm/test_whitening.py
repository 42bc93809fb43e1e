"""Exact whitening against floating-point linear algebra."""

from __future__ import annotations

import numpy as np
import pytest

from reelmart.llm.exact_spectrum import characteristic_polynomial, largest_roots
from reelmart.llm.whitening import whiten


def test_polynomial_and_roots_of_a_known_matrix(spark):
    # Similar to diag(5, 5, 2, 0): (x - 5)^2 (x - 2) x.
    polynomial = characteristic_polynomial(spark, [[5, 0, 0, 0], [0, 1, 0, 1], [0, 0, 5, 0], [0, 1, 0, 1]])
    assert polynomial == [0, -50, 45, -12, 1]
    assert [float(root) for root in largest_roots(polynomial, 4)] == [5.0, 5.0, 2.0]


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_equals_floating_point_components(spark, scale):
    vectors = np.random.default_rng(3).normal(size=(200, 6)) * [9, 5, 3, 2, 1, 0.5] * scale
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist(), 1)] * 50
    found = whiten(spark.createDataFrame(rows, "vec_id int, embedding array<double>, n int"), "vec_id", "embedding")
    got = found.toPandas().drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    assert found.count() == 4 * 250
    x = np.floor(256 * vectors)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 200)
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = got["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-9)
    assert np.allclose(got["explained"][:4], values[::-1][:4] / values.sum())
    assert got["identity_error"].max() < 1e-9 and set(got["n"]) == {200}
    exact = [[int(entry) for entry in row] for row in x]
    sums = [sum(column) for column in zip(*exact)]
    assert [int(v) for v in got["deviation"][::4]] == [sum((200 * e - s) ** 2 for e, s in zip(row, sums)) for row in exact]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [0.0]), (None, [0.0, 2.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 0.0]), (6, [None, 1.0]), (7, [])]
    frame = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    found = whiten(frame, "vec_id", "embedding").collect()
    assert sorted((row.vec_id or 0, row.component) for row in found) == [(i, c) for i in (0, 1, 2, 7) for c in (1, 2)]
    assert whiten(frame.where("vec_id = 1"), "vec_id", "embedding").count() == 0  # a single vector varies nowhere
    assert whiten(frame.limit(0), "vec_id", "embedding").count() == 0


def test_equal_variances_have_some_orthogonal_components(spark):
    rows = [(2 * i + s, [float((1 - 2 * s) * (i == j)) for j in range(5)]) for i in range(5) for s in (0, 1)]
    found = whiten(spark.createDataFrame(rows, "vec_id int, embedding array<float>"), "vec_id", "embedding")
    assert found.count() == 40 and found.first().identity_error < 1e-12
