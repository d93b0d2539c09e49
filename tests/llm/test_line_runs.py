"""Line runs against a comparison of every run of lines with all earlier ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from brewlake.llm.line_runs import _word_count, drop_repeated_lines


def plain(docs, min_words):
    """Texts after deleting every run of at least min_words words that also starts earlier."""
    at, lines = [], []
    for doc_id, text in sorted(docs.items()):
        for pos, line in enumerate((text or "").split("\n")):
            if line.strip():
                at.append((doc_id, pos))
                lines.append(line.strip())
    gone = set()
    for i in range(len(lines)):
        for j in range(i):
            n = 0
            while i + n < len(lines) and at[i + n][0] == at[i][0] and at[j + n][0] == at[j][0] and lines[i + n] == lines[j + n]:
                n += 1
            if n and sum(len(x.split()) for x in lines[i : i + n]) >= min_words:
                end = at[i + n][1] if at[i + n : i + n + 1] and at[i + n][0] == at[i][0] else at[i + n - 1][1] + 1
                gone |= {(at[i][0], p) for p in range(at[i][1], end)}
    out = {}
    for doc_id, text in docs.items():
        if any(d == doc_id for d, _ in gone):
            text = "\n".join(x for p, x in enumerate(text.split("\n")) if (doc_id, p) not in gone)
            if not text.strip():
                continue
        out[doc_id] = text
    return out


@pytest.mark.parametrize("min_words", [1, 4, 7])
def test_equals_comparing_all_runs(spark, min_words):
    r = random.Random(min_words)
    pool = ["a", "b", "c d", "e f g", "", "h i j k l", " a "]
    docs = {i: "\n".join(r.choices(pool, k=r.randint(1, 9))) for i in range(40)}
    docs |= {100: None, 101: "", 102: "\n\n", 103: docs[3], 104: "only\nhere now and nowhere else at all"}
    table = spark.createDataFrame([(t, i, i, "x") for i, t in docs.items()], "text string, doc_id long, version long, lines string")
    got = drop_repeated_lines(table, min_words)
    assert got.columns == table.columns
    assert {x.doc_id: x.text for x in got.collect()} == plain(docs, min_words)


def test_repeated_rows_null_ids_and_no_rows(spark):
    passage = "one two three four five six seven eight nine"
    table = spark.createDataFrame([(1, passage), (1, passage), (2, passage + "\nand more"), (None, passage)], "doc_id long, text string")
    assert sorted((x.doc_id or 0, x.text) for x in drop_repeated_lines(table).collect()) == [(0, passage), (2, "and more")]
    assert drop_repeated_lines(table.limit(0)).count() == 0


@pytest.mark.parametrize(
    "line, words",
    [("我们今天在这里开会", 9), ("今日は会議です。", 7), ("ประชุมวันนี้", 8), ("我们 use Spark 4.1 here", 6), ("x我们", 2), ("été à  Noël", 3), ("“été” – à Noël", 4), ("우리는 오늘 만난다", 3)],
)
def test_words_of_scripts_without_spaces(spark, line, words):
    assert spark.createDataFrame([(line,)], "line string").select(_word_count(F.col("line"))).first()[0] == words


def test_one_repeated_line_without_spaces(spark):
    passage = "我们今天在这里开会讨论明年的计划"
    table = spark.createDataFrame([(1, passage), (2, f"第一\n{passage}"), (3, f"第一\n{passage}\n第二")], "doc_id long, text string")
    assert {x.doc_id: x.text for x in drop_repeated_lines(table).collect()} == {1: passage, 2: "第一", 3: "第二"}
