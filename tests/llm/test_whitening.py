"""Whitening against numpy's eigenvectors, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from ordermart.llm import whitening as W

SCHEMA = "vec_id bigint, embedding array<float>, n int, steps int"


@pytest.fixture(scope="module")
def vectors() -> list[list[float]]:
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 9)) / 4 + rng.normal(size=(300, 9)) / 20
    mixed[:, 8] = 0.5  # one entry never varies
    found = mixed.astype(np.float32).tolist()
    return found + found[:40]


def _expected(vectors):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    off = len(fit) * x - fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    return len(fit), (off**2).sum(1), values[::-1], (off / len(fit)) @ directions[:, ::-1], directions


def test_components_match_numpy(spark, vectors):
    bad = [None, [], [None] * 9, [float("nan")] + [0.0] * 8, [float("inf")] * 9, [1.0, 2.0]]
    rows = [(i, v, 1, 1) for i, v in enumerate(vectors + bad)]
    found = {r.vec_id: r for r in W.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    size, deviation, values, projected, _ = _expected(vectors)
    assert sorted(found) == list(range(len(vectors)))
    ours = np.array([found[i].whitened for i in range(len(vectors))])
    assert ours.shape[1] == 8  # the constant entry has no variance of its own
    theirs = projected[:, :8] / np.sqrt(values[:8])
    theirs *= np.sign((ours * theirs).sum(0))
    assert np.allclose(ours, theirs, atol=1e-8)
    assert [found[i].deviation for i in range(len(vectors))] == deviation.tolist()
    assert {r.n for r in found.values()} == {size} and max(r.identity_error for r in found.values()) < 1e-10
    assert np.allclose(found[0].explained, values[:8] / values.sum())


def test_factor_and_rotation():
    rng = np.random.default_rng(2)
    a = rng.normal(size=(7, 4))
    factor = W.pivoted_cholesky(a @ a.T)
    assert factor.shape == (7, 4) and np.allclose(factor @ factor.T, a @ a.T)
    columns = W.orthogonal_columns(factor)
    assert np.allclose(columns @ columns.T, a @ a.T)
    assert np.allclose(columns.T @ columns, np.diag((columns**2).sum(0)), atol=1e-12)


def test_too_few_vectors_have_no_components(spark):
    rows = [(1, [1.0, 2.0], 0, 0), (2, [1.0, 2.0], 0, 0), (None, None, 0, 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert W.whiten(frame).count() == W.whiten(frame.limit(0)).count() == 0
    assert W.whiten(frame).columns == ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"]


def test_every_usable_embedding_gets_each_component_once(spark, odd_dir):
    found = W.run_embedding_whitening(spark, odd_dir).toPandas()
    assert len(found) == 492 * 16 and sorted(found.component.unique()) == list(range(1, 17))
    one = found[found.component == 1]
    assert found.identity_error.max() < 1e-4 and one.explained.iloc[0] == found.explained.max()
