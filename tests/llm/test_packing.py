"""Packing: exact ids, exact cover of every document, gapless sequences and little padding."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brewlake.llm import jobs
from brewlake.llm.packing import pack, windows
from brewlake.llm.tokens import tokenizer_path, word_tokenizer

NAME = "word_bpe_49k.json"


def test_ids_equal_the_tokenizer():
    r = random.Random(3)
    letters = "abcdehilnorstu" * 4 + "ABÉüñß0123'.,-<|>*İΣσǅ漢字😀́ \n\t\x1c\x85 "
    texts = ["".join(r.choice(letters) for _ in range(r.randint(0, 60))) for _ in range(5000)]
    texts += ["", "a<|endoftext|>b <|startoftext|>", "o" * 500, "it's we'll THEY'RE", "ΟΔΟΣ Σ"]
    exact = Tokenizer.from_file(tokenizer_path(NAME))
    ours = word_tokenizer(NAME)
    for text in texts:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == exact.encode(text, add_special_tokens=False).ids, text


def test_windows_are_near_equal_and_never_over():
    r = random.Random(5)
    sizes = np.array([r.randint(1, 999) for _ in range(600)])
    sums = np.bincount(windows(sizes, 1000), weights=sizes)
    assert sums.max() <= 1000
    assert sums.sum() / (1000 * len(sums)) > 0.95
    assert windows(np.array([1000, 1000, 1]), 1000).tolist() in ([0, 1, 2], [1, 0, 2])


def check_layout(rows, texts, capacity):
    """Every id lies in exactly one piece and sequences are gapless."""
    exact = Tokenizer.from_file(tokenizer_path(NAME))
    got, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for row in rows:
        got[row.doc_id].append((row.start, row.ids, row.length, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    assert got.keys() == texts.keys()
    for doc_id, pieces in got.items():
        want = exact.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        at, ids = 0, []
        for start, binary, length, total in sorted(pieces):
            part = np.frombuffer(bytes(binary), "<u4").tolist()
            assert start == at and length == len(part) and total == len(want)
            at, ids = at + length, ids + part
        assert ids == want
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert 0 < at <= capacity


def test_layout_with_odd_rows(spark):
    texts = {1: None, 2: "", 3: "word " * 300, 4: "a b c", 5: "tie", 6: "tie", 7: "   \n "}
    docs = spark.createDataFrame([(i, t, -1, "x") for i, t in texts.items()], "doc_id long, text string, offset int, ids string")
    check_layout(pack(docs, NAME, 2, capacity=64, block=3).collect(), texts, 64)


def test_null_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (9, "a b"), (9, "a b")], "doc_id long, text string")
    rows = pack(docs, NAME, 2).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 3), (9, 3), (9, 3)]
    assert pack(docs.limit(0), NAME, 2).count() == 0


@pytest.fixture(scope="module")
def packed(spark, medium):
    return jobs.pack_documents(spark, medium).cache()


def test_whole_table_has_little_padding(spark, medium, packed):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    assert packed.select("doc_id").distinct().count() == docs.count()
    used, sequences = packed.agg(F.sum("length"), F.countDistinct("sequence_id")).first()
    assert used / (4096 * sequences) > 0.97
