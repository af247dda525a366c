"""Whitened vectors against numpy's own eigenvectors and exact integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quarry.llm import whitening

WIDTH = 12


def made_up_vectors():
    rng = np.random.default_rng(5)
    mixed = rng.standard_normal((400, WIDTH)) * np.linspace(0.02, 0.4, WIDTH) @ rng.standard_normal((WIDTH, WIDTH))
    return [[float(np.float32(v)) for v in row] for row in mixed]


def on_grid(vectors):
    return [[math.floor(1024 * v) + 100_000 for v in row] for row in vectors]


@pytest.mark.parametrize("values", [
    [5.0, 4.0, 3.0, 2.0, 1.0, 0.5], [9.0, 1.0, 1.0, 1.0, 1.0, 0.0], [3.0, 2.0, 1.0], [1e6, 1.0, 0.9999, 1e-3], [2.0, 2.0], [0.0, -1.0, -2.0, 7.0],
])
def test_eigenvectors(values):
    size = len(values)
    basis, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    matrix = basis * values @ basis.T
    found = whitening.leading_eigenvectors((matrix + matrix.T) / 2, size)
    assert np.allclose(found.T @ found, np.eye(size), atol=1e-13)
    assert np.allclose(found.T @ matrix @ found, np.diag(sorted(values, reverse=True)), atol=1e-13 * max(map(abs, values)))
    assert np.allclose(whitening.leading_eigenvectors(matrix, 1), found[:, :1])


def test_whole_table(spark, tmp_path):
    vectors = made_up_vectors()
    odd = [None, [], [1.0] * (WIDTH - 1), [None] + [0.5] * (WIDTH - 1), [math.nan] * WIDTH, [math.inf] + [0.0] * (WIDTH - 1)]
    rows = list(enumerate(vectors + vectors[:3])) + [(1000 + i, v) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitening.whitened_embeddings(spark, str(tmp_path)).collect()

    x = on_grid(vectors + vectors[:3])
    n, sums = len(x), [sum(column) for column in zip(*x)]
    assert len(found) == 8 * n and {r.vec_id for r in found} == set(range(n))
    assert all(r.deviation == r.exact_deviation == sum((n * v - s) ** 2 for v, s in zip(x[r.vec_id], sums)) for r in found)
    off = np.array(x, float) - np.array(sums) / n
    values, own = np.linalg.eigh(off.T @ off / n)
    order = np.argsort(-values)[:8]
    want = off @ own[:, order] / np.sqrt(values[order])
    got = np.zeros((n, 8))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and math.isclose(r.explained, values[order[r.component - 1]] / values.sum(), rel_tol=1e-9)
    signs = np.sign((got * want).sum(0))
    assert np.allclose(got, want * signs, atol=1e-9)
    assert np.allclose(got.T @ got / n, np.eye(8), atol=1e-9)
    assert {r.identity_error for r in found}.pop() < 1e-9


def test_other_columns_and_little_variance(spark):
    rows = [(7, "a", [1.0, 2.0]), (7, "a", [1.0, 2.0]), (8, None, [2.0, 3.0]), (9, "b", None)]
    df = spark.createDataFrame(rows, "whitened int, `a.b` string, v array<double>")
    fit = whitening.fit_whitening(df, "v")
    found = whitening.whiten(df, fit, "v", into="place")
    assert found.columns == ["whitened", "a.b", "v", "place", "deviation"]
    # The points lie on a line: the second component has no variance.
    assert sorted(round(abs(r.place[0]), 6) for r in found.collect()) == [0.707107, 0.707107, 1.414214]
    assert all(r.place[1] is None for r in found.collect())


def test_same_vectors_and_none(spark, tmp_path):
    same = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    same.write.parquet(str(tmp_path / "same" / "embeddings.parquet"))
    found = whitening.whitened_embeddings(spark, str(tmp_path / "same")).collect()
    assert len(found) == 4 and all(r.deviation == 0 and r.whitened is None and r.explained is None for r in found)
    same.where("vec_id > 5").write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert whitening.whitened_embeddings(spark, str(tmp_path / "none")).count() == 0
