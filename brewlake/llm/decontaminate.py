"""Find test items of benchmarks in training documents, also edited or paraphrased ones.

Every word 3-gram of the test items is a seed.  Documents are searched whole for
seeds, and the passages around them are joined to the items that hold them.  A
passage goes on if it has enough of the item's words, in any order, to reach the
least score.  Such a passage and its item are then aligned by Smith-Waterman, and
the score says how much of the item the document holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.storage import materialize
from brewlake.llm.word_grams import Vocabulary, words_of

SEED = 3
#: Scores of a word that is equal, replaced, or only on one side.
EQUAL, REPLACED, GAP = 2, -1, -1
#: Items are sent to the executors in blocks of at most about so many characters.
BLOCK = 16_000_000


@lru_cache(maxsize=1)
def _seeds(items: tuple[str, ...]) -> tuple[Vocabulary, np.ndarray, np.ndarray, np.ndarray]:
    """Vocabulary and sorted seeds, with the most words that an item has before and after each."""
    vocabulary = Vocabulary(items)
    seeds, before, after = [], [], []
    for text in items:
        own = vocabulary.grams(vocabulary.numbers(words_of(text)), SEED)
        seeds.append(own)
        before.append(np.arange(len(own)))
        after.append(np.arange(len(own))[::-1] + SEED)
    seeds, before, after = map(np.concatenate, (seeds, before, after))
    order = np.argsort(seeds, kind="stable")
    known, first = np.unique(seeds[order], return_index=True)
    return vocabulary, known, np.maximum.reduceat(before[order], first), np.maximum.reduceat(after[order], first)


def _places(spark: SparkSession, ids: list, items: tuple[str, ...]) -> DataFrame:
    """``(seed, item, item_id)`` of all seeds; ``item`` is the place in ``items``."""
    vocabulary = _seeds(items)[0]
    seeds = [set(vocabulary.grams(vocabulary.numbers(words_of(t)), SEED).tolist()) for t in items]
    rows = [(g, k, i) for k, (i, own) in enumerate(zip(ids, seeds)) for g in own]
    return spark.createDataFrame(rows, "seed long, item int, item_id long")


def _passages(documents: DataFrame, items: tuple[str, ...]) -> DataFrame:
    """``(doc_id, version, start, words, seeds)``: stretches of each document that an item could cover, as word numbers."""
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
    names = ["doc_id", "version", "start", "words", "seeds"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known, before, after = _seeds(items)
        for batch in batches:
            rows = []
            for doc_id, version, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                numbers = vocabulary.numbers(words_of(text.as_py()))
                own = vocabulary.grams(numbers, SEED)
                places = np.flatnonzero(own)
                near = np.minimum(np.searchsorted(known, own[places]), len(known) - 1)
                hit = known[near] == own[places]
                places, near = places[hit], near[hit]
                if not len(places):
                    continue
                # Room for as many more words as the item has lets gaps in.
                starts = np.maximum(0, places - before[near] - before[near] // 4 - 2)
                ends = np.minimum(len(numbers), places + after[near] + after[near] // 4 + 2)
                order = np.argsort(starts, kind="stable")
                starts, ends, found = starts[order], np.maximum.accumulate(ends[order]), own[places][order]
                cuts = np.flatnonzero(starts[1:] > ends[:-1]) + 1
                for part in np.split(np.arange(len(starts)), cuts):
                    a, b = int(starts[part[0]]), int(ends[part[-1]])
                    rows.append((doc_id, version, a, numbers[a:b].astype(np.int32), np.unique(found[part])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    return rows.mapInArrow(run, "doc_id long, version long, start long, words array<int>, seeds array<long>")


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of passages with their items, as shares of the best possible, and the last passage word of each."""
    n, m = max(map(len, passages)), max(map(len, items))
    text = np.zeros((len(passages), n), np.int32)
    test = np.full((len(items), m), -1, np.int32)
    for row, words in zip(text, passages):
        row[: len(words)] = words
    for row, words in zip(test, items):
        row[: len(words)] = words
    slope = -GAP * np.arange(n)
    last = np.zeros((len(passages), n + 1), np.int32)
    best, end = np.zeros(len(passages), np.int64), np.zeros(len(passages), np.int64)
    for i in range(m):
        step = np.maximum(last[:, :-1] + np.where(text == test[:, i, None], EQUAL, REPLACED), last[:, 1:] + GAP)
        # A gap along the passage costs as much for each word, so the best start of one is a running maximum.
        last[:, 1:] = np.maximum(0, np.maximum.accumulate(step + slope, axis=1) - slope)
        top = last[:, 1:].argmax(1)
        score = last[np.arange(len(top)), top + 1]
        end = np.where(score > best, top, end)
        best = np.maximum(best, score)
    return best / (EQUAL * np.array([len(x) for x in items])), end


def can_reach(passages: pa.ListArray, items: list[np.ndarray], least: float) -> np.ndarray:
    """Whether each passage has so many of its item's words that their alignment can score ``least``."""
    sizes = np.array([len(x) for x in items])
    rows = np.arange(len(items))
    words, wanted = passages.flatten().to_numpy().astype(np.int64), np.concatenate(items).astype(np.int64)
    # A row's words are told apart from those of other rows by their number.
    step = 1 + max(words.max(initial=0), wanted.max())
    present = np.isin(np.repeat(rows, sizes) * step + wanted, np.repeat(rows, passages.value_lengths().to_numpy()) * step + words)
    return np.add.reduceat(present.astype(np.int64), np.cumsum(sizes) - sizes) / sizes >= least


def _scored(candidates: DataFrame, items: tuple[str, ...], least: float) -> DataFrame:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64()]
    names = ["doc_id", "version", "item_id", "score", "last_word"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _seeds(items)[0]
        numbers = lru_cache(maxsize=100_000)(lambda item: vocabulary.numbers(words_of(items[item])))
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch.filter(pa.array(can_reach(batch["words"], [numbers(i) for i in batch["item"].to_pylist()], least)))
            rows = batch.to_pydict()
            # Alike lengths together waste little; long passages come in small groups.
            order = sorted(range(batch.num_rows), key=lambda i: len(rows["words"][i]))
            at = 0
            while at < len(order):
                part = order[at : at + max(1, min(256, 200_000 // len(rows["words"][order[min(at + 255, len(order) - 1)]])))]
                at += len(part)
                scores, ends = align([np.array(rows["words"][i], np.int32) for i in part], [numbers(rows["item"][i]) for i in part])
                kept = [(rows["doc_id"][i], rows["version"][i], rows["item_id"][i], s, rows["start"][i] + e) for i, s, e in zip(part, scores.tolist(), ends.tolist()) if s >= least]
                if kept:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept), types)], names=names)

    return candidates.select("doc_id", "version", "start", "words", "item", "item_id").mapInArrow(
        run, "doc_id long, version long, item_id long, score double, last_word long"
    )


def find_test_items(documents: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """``(doc_id, version, item_id, score, last_word)``: the test items that documents hold.

    ``score`` is 1 for a word-for-word copy and at least ``least``; ``last_word``
    is where the best copy ends in the document (words from 0).  ``version`` is
    the ``xxhash64`` of the document's text and tells rows with one ``doc_id``
    apart.  Items with fewer than three words and null texts are found nowhere.
    Repeated rows give one result, equal items one each; other columns are ignored.
    """
    spark = documents.sparkSession
    usable = benchmark.select(F.col("item_id").cast("long"), "text").where(F.col("text").isNotNull()).distinct()
    blocks = 1 + (usable.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK
    found = []
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows = sorted(((r.item_id, r.text) for r in rows if len(words_of(r.text)) >= SEED), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        if not rows:
            continue
        ids, items = [r[0] for r in rows], tuple(r[1] for r in rows)
        passages = materialize(_passages(documents, items)).withColumn("passage", F.monotonically_increasing_id())
        candidates = passages.select("passage", F.explode("seeds").alias("seed")).join(_places(spark, ids, items), "seed").select("passage", "item", "item_id").distinct()
        found.append(_scored(passages.join(candidates, "passage"), items, least))
    if not found:
        return spark.createDataFrame([], "doc_id long, version long, item_id long, score double, last_word long")
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("doc_id", "version", "item_id")
        .agg(F.max("score").alias("score"), F.max_by("last_word", "score").alias("last_word"))
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """``documents`` without those that hold a test item; all their columns stay."""
    held = find_test_items(documents, benchmark, least).select(F.col("doc_id").alias("id"), F.col("version").alias("hash")).distinct()
    rows = documents.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("hash"))
    return rows.join(held, same, "left_anti").select("row.*")
