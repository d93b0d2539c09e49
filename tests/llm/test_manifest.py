"""The manifest against a plain-Python tree, and against changed rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from brewlake.llm import manifest

SCHEMA = "path string, text string, n_chars long, lang string, source string, doc_id long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    fields = [row[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes, fanout):
    """The root of a list of hashes, and the siblings of each, from below."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place - place % fanout
            siblings[i] += nodes[run:place] + nodes[place + 1 : run + fanout]
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
        at = [place // fanout for place in at]
    return nodes[0], siblings


def plain(rows, fanout):
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r["source"] == s), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))) for s in sources]
    trees = [tree([leaf(r) for r in g], fanout) for g in groups]
    root, above = tree([t[0] for t in trees], fanout)
    return sorted(
        (str(r["doc_id"]), leaf(r), subroot, root, sha("".join(own + over)))
        for g, (subroot, siblings), over in zip(groups, trees, above) for r, own in zip(g, siblings)
    )


@pytest.mark.parametrize("sizes, fanout", [([1], 3), ([4], 3), ([9, 1, 10, 28, 3], 3), ([1, 1, 1, 1], 3), ([5, 17], 2)])
def test_equals_a_plain_tree(spark, sizes, fanout):
    r = random.Random(len(sizes))
    names = [None, "", "é", "b", "a"]
    rows = [
        dict(path="x", text=r.choice([None, "", "a\nb", "ü" * 5000]), n_chars=r.choice([None, 7]), lang=None, source=names[s], doc_id=i * 7 + s)
        for s, n in enumerate(sizes) for i in range(n)
    ]
    rows += [dict(rows[-1]), dict(rows[-1], text="other"), dict(rows[0], doc_id=None)]
    r.shuffle(rows)
    found = manifest.manifest(spark.createDataFrame([tuple(x.values()) for x in rows], SCHEMA), fanout=fanout)
    found = found.withColumn("proof", manifest.proof(F.col("path"))).withColumn("folded", manifest.fold(F.col("leaf"), F.col("path")))
    got = found.collect()
    assert sorted((str(x.doc_id), x.leaf, x.subroot, x.root, x.proof) for x in got) == plain(rows, fanout)
    assert all(x.folded == x.root for x in got)


def test_only_changed_rows_fail(spark):
    table = spark.createDataFrame([("x", f"line\n{i}" if i % 3 else "line", i, "en", f"s{i % 4}", i) for i in range(50)], SCHEMA)
    found = manifest.manifest(table, F.replace("text", F.lit("\n"), F.lit("")))
    proved = found.select("doc_id", (manifest.fold(F.col("received"), F.col("path")) == F.col("root")).alias("same")).collect()
    assert {x.doc_id for x in proved if x.same} == set(range(0, 50, 3))


def test_no_rows(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
