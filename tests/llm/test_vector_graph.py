"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from brewlake.llm import jobs, vector_graph
from brewlake.llm.vector_graph import in_range, near_duplicates


def plain(rows, least):
    """Link counts and smallest linked ids of (id, vector, label) rows."""
    ok = [i for i, v, label in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, _ in rows if i in set(ok)}
    label = {i: k for i, _, k in rows}
    ids = sorted(ok)
    links = {i: {j for j in ids if i != j and label[i] == label[j] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least} for i in ids}
    name = {i: i for i, *_ in rows}
    for i in ids:
        todo = [i] if name[i] == i else []
        while todo:
            j = todo.pop()
            if name[j] >= i:
                name[j] = i
                todo += [k for k in links[j] if name[k] > i]
    return {i: (len(links.get(i, ())), name[i]) for i, *_ in rows}


def groups(rng, n, d=32):
    """Vectors around random centres, from close copies to loose ones."""
    centre = rng.normal(size=(n // 12, d))
    return centre[rng.integers(0, len(centre), n)] + rng.normal(size=(n, d)) * rng.choice([0.05, 0.2, 0.3, 1.0], size=(n, 1))


def test_search_finds_what_is_in_range():
    rng = np.random.default_rng(3)
    x = groups(rng, 2500)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    true = set(zip(*np.nonzero(x @ x.T >= 0.93)))
    inside = set(zip(*in_range(x, x, np.arange(len(x)), 0.93)))
    assert inside <= true and len(inside) > 0.99 * len(true)
    foreign = set(zip(*in_range(x[:1500], x, np.full(len(x), -1), 0.93)))
    true = {(q, v) for q, v in true if v < 1500}
    assert foreign <= true and len(foreign) > 0.9 * len(true)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (5, [1.0, 0.0], 1), (4, [2.0, 0.0], 1), (3, [1.0, 0.1], 1), (2, [1.0, 0.0], 2), (1, [1.0, 0.0], None), (6, None, 1), (7, [0.0, 0.0], 1), (8, [nan, 1.0], 1),
        (9, [inf, 1.0], 1), (10, [None, 1.0], 1), (11, [], 1), (12, [1e-200, 0.0], 1), (13, [1.0, 0.0, 0.0], 1), (14, [-1.0, 0.0], 1), (15, [1e200, 1e199], 1),
    ]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, label int, n_links int, first string")
    got = near_duplicates(table, 0.93).collect()
    want = plain([(i, [x * 1e150 if x == 1e-200 else x / 1e150 if abs(x) > 1e100 and x != inf else x for x in v] if v and None not in v else v, k) for i, v, k in rows], 0.93)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want and len(got) == len(rows)
    assert near_duplicates(table.limit(0), 0.93).count() == 0


def test_rows_without_an_id_link_others(spark):
    rows = [(None, [1.0, 0.1], 1), (7, [1.0, 0.0], 1), (8, [1.0, 0.2], 1), (None, [0.0, 1.0], 1), (None, [0.1, 1.0], 1), (9, [-1.0, 0.0], 1)]
    got = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in got) == [(0, 1, 0), (0, 1, 0), (0, 2, 7), (7, 2, 7), (8, 2, 7), (9, 0, 9)]


def test_shards_and_blocks(spark, monkeypatch):
    for name, value in (("SHARD", 60), ("BLOCK", 40)):
        monkeypatch.setattr(vector_graph, name, value)
    x = groups(np.random.default_rng(8), 900)
    x[100:300] = x[0] + np.random.default_rng(9).normal(size=(200, 32)) * 0.02  # a large dense group
    x[300:320] = x[1]
    rows = [(i, v, i % 2) for i, v in enumerate(x.tolist())]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93).collect()}
    want = plain(rows, 0.93)
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) > 0.95 * sum(n for n, _ in want.values())
    assert sum(got[i][1] == want[i][1] for i in want) > 0.97 * len(want)


@pytest.mark.parametrize("dense", [0, 300])
def test_lost_pairs_are_noticed(spark, monkeypatch, dense):
    """A search that loses all small groups fails, also where they are rare or beside a dense group."""
    tried, search = [], vector_graph._links

    def without_pairs(sharded, least):
        tried.append(1)
        return search(sharded, least).where("n > 2")

    monkeypatch.setattr(vector_graph, "SHARD", 20)
    monkeypatch.setattr(vector_graph, "_links", without_pairs)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1000, 32))
    x[:20] = x[20:40] + rng.normal(size=(20, 32)) * 0.02
    x[100 : 100 + dense] = x[99] + rng.normal(size=(dense, 32)) * 0.02
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>, label int")
    with pytest.raises(RuntimeError, match="of the links"):
        near_duplicates(table, 0.93)
    assert len(tried) == len(vector_graph.SHARDS_EACH)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_whole_table(spark, data_root, folder):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()]
    want = plain(rows, jobs.COSINE)
    got = {r.vec_id: (r.n_links, r.component_id) for r in jobs.near_duplicate_vectors(spark, f"{data_root}/{folder}").collect()}
    assert got.keys() == want.keys()
    assert sum(got[i] == want[i] for i in want) >= 0.99 * len(want)
