"""The corpus pipeline: what each stage drops and keeps."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from brewlake.llm.word_grams import words_of


def test_stages_on_few_rows(spark, tmp_path):
    line = "The committee met on the first day of the month and spoke for hours about {}."
    text = lambda *topics: "\n".join(line.format(" and ".join([t] * 4)) for t in topics)
    question = "Which of these four planets has the longest year, and how many moons does it have?"
    rows = [
        (1, text("rivers", "stones", "trees"), "en"), (2, text("rivers", "stones", "trees"), "en"), (3, "12 34 !!", "en"), (4, None, None),
        (5, text("trees", "winter", "summer"), "en"), (6, f"Before it. {question} After it.", "en"),
    ]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert [sorted(k) for k in kept] == [[1, 2, 5, 6], [1, 5, 6], [1, 5, 6], [1, 5]]
    assert kept[-1][5] == text("winter", "summer")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 5}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder, tmp_path):
    tables = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert 0.5 * before < len(kept) < before
    items = [b" " + b" ".join(words_of(r.text)) + b" " for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect() if r.text]
    assert not [i for i, t in kept.items() if any(x in b" " + b" ".join(words_of(t)) + b" " for x in items)]
    pieces = corpus_pipeline.pack_sequences(spark, docs, tables).collect()
    assert {r.doc_id for r in pieces} == kept.keys()
    assert sum(len(np.frombuffer(bytes(r.ids), "<u4")) for r in pieces) == sum(r.length for r in pieces)
