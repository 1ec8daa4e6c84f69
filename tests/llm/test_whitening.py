"""Whitening against numpy's own covariance and eigenvalues."""

from __future__ import annotations

import numpy as np

from gridlens.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, deviation string"


def _result(spark, vectors):
    table = spark.createDataFrame([(i, v, "kept out") for i, v in enumerate(vectors)], SCHEMA)
    return whitened_components(table.repartition(3)).toPandas()


def test_equals_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)) * [1, 1, 20, 1, .2] + 3
    vectors = [list(map(float, np.float32(v))) for v in mixed]
    unusable = [None, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [], [1.0, 2.0]]
    found = _result(spark, vectors + unusable)
    grid = np.floor(np.array(vectors) * 64) + 1_000_000
    values, directions = np.linalg.eigh(np.cov(grid.T, bias=True))
    projected = (grid - grid.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(values[::-1])
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert got.shape == (400, 5)
    np.testing.assert_allclose(np.abs(got), np.abs(projected), atol=1e-8)
    np.testing.assert_allclose(found.groupby("component")["explained"].first(), values[::-1] / values.sum(), rtol=1e-9)
    totals = [int(t) for t in grid.sum(axis=0)]
    exact = [sum((400 * int(x) - t) ** 2 for x, t in zip(row, totals)) for row in grid]
    assert found[found.component == 1].sort_values("vec_id")["deviation"].tolist() == exact
    assert found["identity_error"].max() < 1e-9 and set(found["n"]) == {400}


def test_directions_without_variance_give_no_component(spark):
    rng = np.random.default_rng(4)
    flat = [[float(a), float(b), float(a + b), 7.0] for a, b in rng.integers(0, 9, size=(60, 2))]
    found = _result(spark, flat)
    assert set(found["component"]) == {1, 2} and found["identity_error"].max() < 1e-9


def test_tables_without_variance_or_rows(spark):
    assert _result(spark, []).empty
    assert _result(spark, [None, []]).empty
    assert _result(spark, [[1.0, 2.0]] * 3).empty
