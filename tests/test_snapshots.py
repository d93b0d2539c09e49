"""Snapshot differences against comparing all rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from brewlake.operators import snapshots

SCHEMA = "value string, id long, other string"


@pytest.mark.parametrize("changes, ranges", [(0, 500), (3, 500), (60, 5), (900, 500)])
def test_equals_comparing_all_rows(spark, tmp_path, monkeypatch, changes, ranges):
    monkeypatch.setattr(snapshots, "RANGES", ranges)
    r = random.Random(changes)
    before = [(str(r.random()), r.randint(-5000, 90_000), None) for _ in range(3000)] + [("x", None, None), ("a", 7, None), ("a", 7, None), ("b", 7, None)]
    after = list(before)
    for _ in range(changes):
        at = r.randrange(len(after))
        value, key, other = after[at]
        after[at : at + 1] = r.choice([[], [(None, key, value)], [(value, key, other), (value, key, other)], [("new", r.randint(10**6, 10**7), None), after[at]]])
    r.shuffle(after)
    for name, rows in (("before", before), ("after", after)):
        snapshots.write_snapshot(spark.createDataFrame(rows, SCHEMA), "id", str(tmp_path / name))
    want = {}
    for key in {x[1] for x in before + after}:
        old, new = (Counter(x for x in rows if x[1] == key) for rows in (before, after))
        if old != new:
            want[key] = "changed" if old - new and new - old else "added" if new - old else "removed"
    got = snapshots.changed_rows(spark, str(tmp_path / "before"), str(tmp_path / "after"), "id").collect()
    assert {x.id: x.change for x in got} == want and len(got) == len(want)


def test_reads_only_ranges_that_differ(spark, tmp_path):
    rows = [("a", i, None) for i in range(100_000)]
    for name, changed in (("before", "a"), ("after", "b")):
        snapshots.write_snapshot(spark.createDataFrame([*rows[:-1], (changed, 99_999, None)], SCHEMA), "id", str(tmp_path / name))
    found = snapshots.changed_rows(spark, str(tmp_path / "before"), str(tmp_path / "after"), "id")
    assert "GreaterThanOrEqual(id,99840)" in found._jdf.queryExecution().toString()
    assert [tuple(x) for x in found.collect()] == [(99_999, "changed")]


def test_empty_tables(spark, tmp_path):
    for name in ("before", "after"):
        snapshots.write_snapshot(spark.createDataFrame([], SCHEMA), "id", str(tmp_path / name))
    assert snapshots.changed_rows(spark, str(tmp_path / "before"), str(tmp_path / "after"), "id").count() == 0
