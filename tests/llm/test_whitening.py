"""Whitening against numpy, with exact sums in Python integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from brewlake.llm import whitening

SCHEMA = "at string, embedding array<float>, values int, vec_id long"


def rows_of(vectors):
    return [("x", v, 0, i) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("size, components", [(12, 8), (3, 8), (5, 2)])
def test_equals_numpy(spark, monkeypatch, size, components):
    monkeypatch.setattr(whitening, "BLOCK", 64)
    r = np.random.default_rng(size)
    vectors = (r.normal(size=(300, size)) @ r.normal(size=(size, size))).astype("float32").tolist()
    bad = [None, [None] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1), [1.0], []]
    table = spark.createDataFrame(rows_of(vectors + [vectors[0]] + bad), SCHEMA)
    got = whitening.whiten(table, components).collect()

    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in vectors + [vectors[0]]]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = np.array([[(n * c - s) / n for c, s in zip(v, sums)] for v in x])
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variances)[:components]
    want = centred @ directions[:, order] / np.sqrt(variances[order])
    assert len(got) == n * len(order)
    found = np.zeros((n, len(order)))
    for row in got:
        assert row.n == n and row.identity_error < 1e-9
        assert row.deviation == sum((n * c - s) ** 2 for c, s in zip(x[row.vec_id], sums))
        assert row.explained == pytest.approx(variances[order[row.component - 1]] / variances.sum())
        found[row.vec_id, row.component - 1] = row.whitened
    signs = np.sign((found * want).sum(0))
    assert np.allclose(found, want * signs, atol=1e-8)


def test_no_variance_and_no_rows(spark):
    same = whitening.whiten(spark.createDataFrame(rows_of([[1.0, 2.0], [1.0, 3.0]]), SCHEMA)).collect()
    assert sorted((x.vec_id, x.component, x.whitened and round(abs(x.whitened), 6)) for x in same) == [
        (0, 1, 1.0), (0, 2, None), (1, 1, 1.0), (1, 2, None)
    ]
    assert [x.whitened for x in whitening.whiten(spark.createDataFrame(rows_of([[1.0, 2.0]]), SCHEMA)).collect()] == [None, None]
    assert whitening.whiten(spark.createDataFrame(rows_of([None, []]), SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
