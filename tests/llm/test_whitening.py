"""Whitening and contour integration against NumPy's own solver. All vectors are made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from chronolake.llm.eigenpairs import count_above, largest
from chronolake.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x int, n long, key string"
NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("kind", ["random", "falling", "low rank", "equal", "zero", "single"])
def test_largest_eigenvalues_are_all_found(kind):
    random = np.random.default_rng(2)
    points = random.standard_normal((900, 1 if kind == "single" else 40))
    if kind == "falling":
        points *= 0.5 ** np.arange(40)
    if kind == "low rank":
        points[:, 3:] = points[:, :1]
    matrix = {"equal": np.eye(6), "zero": np.zeros((6, 6))}.get(kind, np.cov(points.T).reshape(points.shape[1], -1))
    for n in (1, 4, 25):
        values, vectors = largest(matrix, n)
        want = np.linalg.eigvalsh(matrix)[::-1][:n]
        want = want[want > 1e-12 * want[0]]  # zero but for rounding errors
        assert len(values) == len(want) and np.abs(values - want).max(initial=0) < 1e-13
        assert np.abs(matrix @ vectors - vectors * values).max(initial=0) < 1e-13
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max(initial=0) < 1e-12


def test_signs_of_pivots_count_eigenvalues():
    random = np.random.default_rng(5)
    for size in (1, 2, 7, 30):
        matrix = random.standard_normal((size, size))
        matrix = matrix + matrix.T
        np.fill_diagonal(matrix, 0)  # needs blocks of two
        for shift in (-1.5, 0.01, 2.0):
            assert count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitened_vectors_match_brute_force(spark):
    random = np.random.default_rng(8)
    good = (random.standard_normal((500, 9)) * np.linspace(2, 0.2, 9)).astype(np.float32)
    good = np.concatenate([good, np.repeat(good[:1], 300, 0)])  # a third are copies
    rows = [(i, v.tolist(), 1, 2, 3, "k") for i, v in enumerate(good)]
    odd = [None, [], [None] * 9, [1.0] * 8 + [NAN], [1.0] * 8 + [-INF], [1.0] * 4]
    rows += [(-i, v, None, None, None, None) for i, v in enumerate(odd, 1)] + [rows[3], (None, good[4].tolist(), 1, 1, 1, "k")]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()

    x = np.floor(256 * good.astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    cov = np.cov(fit.T.astype(float), bias=True)
    values, vectors = np.linalg.eigh(cov)
    values, vectors = values[::-1], vectors[:, ::-1]
    white = (x - sums / n) @ vectors / np.sqrt(values)
    assert len(found) == 4 * (len(good) + 2) and not any((r["vec_id"] or 0) < 0 for r in found)
    signs = {r["component"]: np.sign(r["whitened"] * white[0, r["component"] - 1]) for r in found if r["vec_id"] == 0}
    for r in found:
        i, k = 4 if r["vec_id"] is None else r["vec_id"], r["component"] - 1
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        assert abs(r["whitened"] - signs[k + 1] * white[i, k]) < 1e-9
        assert abs(r["explained"] - values[k] / values.sum()) < 1e-12 and r["identity_error"] < 1e-10


def test_few_or_equal_vectors_have_fewer_components(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [2.0, 2.0, 3.0]), (3, [1.0, 2.0, 3.0])]
    schema = "vec_id long, embedding array<float>"
    assert sorted((r["vec_id"], r["component"], round(abs(r["whitened"]), 9)) for r in whiten(spark.createDataFrame(rows, schema)).collect()) == [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0)]
    assert whiten(spark.createDataFrame(rows[::2], schema)).collect() == []
    assert whiten(spark.createDataFrame([], schema)).collect() == []
