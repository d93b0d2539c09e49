"""Repeated passages against a plain comparison of all windows."""

from __future__ import annotations

import hashlib
import random

import pytest

from brewlake.llm.repeated_passages import drop_repeated_passages


def plain(rows, window):
    """(doc_id, words, removed words, checksum) of every row, with every window in one dictionary."""
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first = {}
    for doc_id, words in split:
        if doc_id is not None:
            for i in range(len(words) - window + 1):
                key = tuple(words[i : i + window])
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if doc_id is not None and first[tuple(words[i : i + window])] < doc_id:
                gone |= set(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((str(doc_id), len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def found(table, window, crowded):
    rows = drop_repeated_passages(table, window, crowded).collect()
    return sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in rows)


@pytest.mark.parametrize("window, crowded", [(1, 100), (3, 100), (5, 100), (7, 100), (7, 3), (13, 1)])
def test_equals_comparing_all_windows(spark, window, crowded):
    r = random.Random(window)
    vocabulary = ["a", "b", "a b", "é", "　", "Word", "word"]
    passages = [" ".join(r.choices(vocabulary, k=r.randint(1, 30))) for _ in range(12)]
    rows = [(i, r.choice([" ", "\n", "\t \x0b"]).join(r.choices(passages, k=r.randint(1, 6)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n "), (103, "a " * 500), (104, "a " * 700), (105, rows[3][1]), (None, rows[4][1]), (5, rows[5][1])]
    r.shuffle(rows)
    table = spark.createDataFrame([(t, i, 0, "x") for i, t in rows], "text string, doc_id long, version long, words string")
    assert found(table.repartition(3), window, crowded) == plain(rows, window)


def test_no_rows(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
