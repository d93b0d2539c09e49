"""Decontamination: alignment against the textbook table, found items against planted copies."""

from __future__ import annotations

import random

import numpy as np
import pytest

from brewlake.llm import jobs
from brewlake.llm.decontaminate import align, drop_contaminated, find_test_items
from brewlake.llm.word_grams import words_of


def table_score(text, item):
    best, last = 0, [0] * (len(text) + 1)
    for w in item:
        row = [0]
        for j, x in enumerate(text):
            row.append(max(0, last[j] + (2 if w == x else -1), last[j + 1] - 1, row[j] - 1))
        best, last = max(best, *row), row
    return best / (2 * len(item))


def test_alignment():
    r = random.Random(4)
    pairs = [([r.randint(1, 4) for _ in range(r.randint(1, 30))], [r.randint(1, 5) for _ in range(r.randint(1, 12))]) for _ in range(200)]
    scores, _ = align([np.array(a) for a, _ in pairs], [np.array(b) for _, b in pairs])
    assert scores.tolist() == [table_score(a, b) for a, b in pairs]


def test_planted_copies_and_odd_rows(spark):
    r = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(r.choices(words, k=40))) for i in range(30)] + [(90, None), (91, "two words"), (92, ""), (3, None)]
    text = lambda n: r.choices(words, k=n)
    copy = lambda i: items[i][1].split()
    edited = [w if k % 6 else r.choice(words) for k, w in enumerate(copy(2))]
    longer = [x for k, w in enumerate(copy(3)) for x in ([w, "extra"] if k % 7 == 0 else [w])]
    docs = {
        1: " ".join(text(500) + copy(1) + text(9)), 2: " ".join(text(5) + edited + text(5)), 3: " ".join(longer), 4: items[4][1].upper().replace(" ", ", "),
        5: " ".join(text(300) + copy(5)[:12] + text(300)), 6: " ".join(text(20000)), 7: None, 8: "", 9: " ".join(copy(6) + copy(7) * 2),
        10: " ".join(w for w in copy(8) if r.random() > 0.1),
    }
    table = spark.createDataFrame([(t, i, 5, "x") for i, t in docs.items()] + [(docs[4], None, 5, "x"), (docs[4], 4, 5, "x")], "text string, doc_id long, version int, words string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = find_test_items(table, bench).collect()
    assert {(x.doc_id, x.item_id) for x in rows} == {(1, 1), (2, 2), (3, 3), (4, 4), (9, 6), (9, 7), (10, 8), (None, 4)}
    assert len(rows) == 8 and {x.score for x in rows if x.doc_id in (1, 4, 9)} == {1.0}
    assert next(x.last_word for x in rows if x.doc_id == 1) == 539
    clean = drop_contaminated(table, bench)
    assert clean.columns == table.columns and sorted(x.doc_id for x in clean.collect()) == [5, 6, 7, 8]
    assert find_test_items(table.limit(0), bench).count() == find_test_items(table, bench.limit(0)).count() == 0


def test_copy_with_a_single_common_seed(spark):
    """A copy with a new word after every second one, but for three words in a row, is found whatever else holds these."""
    item = [f"w{i}" for i in range(40)]
    copy = " ".join(f"{w} new" if k % 2 == (k > 9) else w for k, w in enumerate(item))
    docs = [(0, copy), *((i, f"{i} " + " ".join(item[9:12])) for i in range(1, 30))]
    found = find_test_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert [(x.doc_id, x.item_id) for x in found.collect()] == [(0, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table_finds_every_full_copy(spark, data_root, folder):
    read = lambda name, key: [(r[key], b" " + b" ".join(words_of(r.text)) + b" ") for r in spark.read.parquet(f"{data_root}/{folder}/{name}.parquet").collect() if r.text]
    items = [(i, t) for i, t in read("benchmark", "item_id") if len(t.split()) > 2]
    copies = {(d, i) for d, text in read("documents", "doc_id") for i, item in items if item in text}
    found = jobs.find_test_items(spark, f"{data_root}/{folder}").collect()
    assert copies and {(r.doc_id, r.item_id) for r in found if r.score == 1} == copies
    assert len(found) <= len(copies) + 3
