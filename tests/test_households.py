"""Household clusters against a brute-force union-find over the same profiles."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from brewlake.operators.users import connected_components, household_clusters
from brewlake.sources.tables import read_table


def brute_force(profiles: pd.DataFrame) -> dict[int, tuple[int, int]]:
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners: dict[str, int] = {}
    for r in profiles.itertuples():
        if pd.isna(r.users_id):
            continue
        u = int(r.users_id)
        keys = []
        if isinstance(r.phone, str):
            d = re.sub(r"[^0-9]", "", r.phone)
            if len(d) >= 10:
                keys.append("p:" + d)
        if isinstance(r.address, str):
            a = " ".join(r.address.split()).lower()
            if a:
                keys.append("a:" + a)
        for k in keys:
            if k in owners:
                union(owners[k], u)
            else:
                owners[k] = u
            find(u)
    groups: dict[int, list[int]] = defaultdict(list)
    for u in list(parent):
        groups[find(u)].append(u)
    return {u: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for u in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_households_match_union_find(spark, data_root, folder):
    profile = read_table(spark, os.path.join(data_root, folder), "profile")
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in household_clusters(profile).collect()}
    want = brute_force(profile.toPandas())
    assert got == want


def test_components_follow_long_chains(spark):
    # A path 1-2-3-...-40 through shared keys needs many label rounds.
    edges = spark.createDataFrame(
        [(i, f"k{i}") for i in range(1, 41)] + [(i + 1, f"k{i}") for i in range(1, 40)], "user_id long, key string"
    )
    comps = {r.user_id: r.component for r in connected_components(edges).collect()}
    assert set(comps.values()) == {1}
    assert len(comps) == 40
