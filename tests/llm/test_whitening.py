"""Whitened embeddings against a plain eigendecomposition, exact integers and awkward rows."""

import math

import numpy as np
import pytest

from sociolab.llm import whitening as w


def test_all_embeddings_match_numpy(spark, sf001):
    kept = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    ids = sorted(kept)
    x = np.array([[math.floor(1024 * float(c)) + 100_000 for c in kept[i]] for i in ids], dtype=np.int64)
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    rows = w.run_whitened_embeddings(spark, sf001).collect()
    assert len(rows) == 8 * n
    got = np.zeros((n, 8))
    for r in rows:
        i = np.searchsorted(ids, r["vec_id"])
        got[i, r["component"] - 1] = r["whitened"]
        assert r["deviation"] == int(((n * x[i] - total) ** 2).sum()) and r["n"] == n
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-10)
        assert r["identity_error"] < 1e-10
    for k in range(8):
        want = centred @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.abs(got[:, k] * np.sign(got[0, k] * want[0]) - want).max() < 1e-9


def test_factor_and_rotations_keep_small_and_equal_eigenvalues():
    rng = np.random.default_rng(5)
    q, _ = np.linalg.qr(rng.normal(size=(9, 9)))
    want = np.array([1e6, 1e6, 5.0, 1.0, 1e-2, 1e-4, 1e-6, 0.0, 0.0])
    matrix = (q * want) @ q.T
    factor = w.pivoted_cholesky(matrix)
    assert factor.shape[1] == 7 and np.abs(factor @ factor.T - matrix).max() < 1e-8
    columns = w.orthogonal_columns(factor)
    assert np.abs(columns @ columns.T - matrix).max() < 1e-8
    norms = np.sort((columns ** 2).sum(axis=0))[::-1]
    assert norms[:5] == pytest.approx(want[:5], rel=1e-6)
    units = columns / np.sqrt((columns ** 2).sum(axis=0))
    assert np.abs(units.T @ units - np.eye(7)).max() < 1e-12


def _frame(spark, rows):
    # a column named like one that is added
    return spark.createDataFrame([(i, v, "old") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, whitened string")


def test_incomplete_vectors_are_left_out_and_copies_count(spark):
    rows = [[1.0, 2.0], [1.0, 2.0], [3.0, -1.0], None, [1.0, None], [float("nan"), 1.0], [1.0, float("inf")], [0.5, 0.5], [1.0], []]
    steps = w.quantise(_frame(spark, rows))
    model = w.fit_whitening(steps)
    assert model.n == 4 and len(model.eigenvalues) == 2
    out = w.whiten(steps, model)
    assert out.columns == ["vec_id", "embedding", "steps", "whitened", "deviation"]
    got = {r["vec_id"]: r["whitened"] for r in out.collect()}
    assert sorted(got) == [0, 1, 2, 7] and got[0] == got[1]
    assert np.cov(np.array(list(got.values())).T, bias=True) == pytest.approx(np.eye(2), abs=1e-10)
    assert w.identity_error(out) < 1e-10


def test_huge_entries_stay_exact(spark):
    values = [[2.0 ** 41, 1.0], [-(2.0 ** 41), 3.0], [2.0 ** 40, 8.0]]
    steps = w.quantise(_frame(spark, values))
    x = [[int(1024 * c) + 100_000 for c in v] for v in values]
    totals = [sum(c) for c in zip(*x)]
    out = w.whiten(steps, w.fit_whitening(steps)).orderBy("vec_id").collect()
    assert [int(r["deviation"]) for r in out] == [sum((3 * c - t) ** 2 for c, t in zip(v, totals)) for v in x]


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [None], [[]]])
def test_without_variance_there_are_no_components(spark, rows):
    steps = w.quantise(_frame(spark, rows))
    model = w.fit_whitening(steps)
    assert len(model.eigenvalues) == 0 and model.variance == 0
