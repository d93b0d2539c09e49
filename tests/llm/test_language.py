"""Language identification: the forward sum against all segmentations, and held-out accuracy."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from brewlake.llm import jobs
from brewlake.llm.language import Model, Scorer, drop_unidentified, identify, train


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, "the cat and the dog sat on the mat", "en"), (2, "der hund und die katze saßen auf der matte", "de"), (3, None, "fr"), (4, "x", None)]
    return train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), jobs.VOCABULARY)


def test_forward_sums_all_segmentations(model):
    scorer = Scorer(model)

    def total(word, column):
        if not word:
            return 1.0
        out = 0.0
        for n in range(1, len(word) + 1):
            piece = scorer.pieces.get(word[:n], -1 if n == 1 else None)
            if piece is not None:
                out += scorer.chance[piece, column] * total(word[n:], column)
        return out

    words = ["▁the", "▁katze", "▁ß漢x", "▁", "o"]
    for word, logs in zip(words, scorer.forward(words)):
        for column in range(2):
            assert logs[column] == pytest.approx(math.log(total(word, column)))


def test_odd_rows(spark, model):
    texts = {1: "The dog and the cat", 2: "die katze und der hund", 3: None, 4: "", 5: "123 ½ -- !", 6: "the" * 30000, 7: "und " * 30000}
    table = spark.createDataFrame([(t, i, "xx", 1.0) for i, t in texts.items()], "text string, doc_id long, lang string, score double")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(table, model).collect()}
    assert [got[i][0] for i in texts] == ["en", "de", "und", "und", "und", "en", "de"]
    assert all(0 <= s <= 1 for _, s in got.values())
    assert {r.lang_pred for r in identify(table, Model(jobs.VOCABULARY, (), b"")).collect()} == {"und"}
    assert identify(table.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    assert train(spark.createDataFrame([], "doc_id long, text string, lang string"), jobs.VOCABULARY).languages == ()


def test_documents_stay_when_nothing_was_learnt(spark):
    docs = spark.createDataFrame([(1, "Good day", None), (2, "12 !", None), (3, None, None), (4, "", None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in drop_unidentified(docs, train(docs, jobs.VOCABULARY)).collect()] == [1]


def test_held_out_accuracy(spark, medium):
    truth = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    found = jobs.identify_languages(spark, medium).join(truth, "doc_id").where("held_out and lang is not null and lang_pred != 'und'")
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert rows > 250 and right > 0.97
