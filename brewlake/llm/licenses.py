"""Find license notices in whole texts by diagonal voting.

All rolling word n-grams of a text are joined to the places where the license
templates have the same n-gram.  Each match votes for a diagonal, the offset
between text and template; a copy of a template gathers votes on one diagonal,
and an edited copy on neighbouring ones, which are merged around the one with the
most votes.  The merged span is verified by the share of the template's words
that its matches cover.

A phrase is a short template that must occur word for word: all its n-grams on
one diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.functions.storage import materialize
from brewlake.llm.word_grams import Vocabulary, words_of

#: Words in an n-gram, and the least share of a template's words that a notice must have.
GRAM, SIMILARITY = 5, 0.8


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    phrase: bool = False

    def gram(self) -> int:
        return min(GRAM, len(words_of(self.text)))


@lru_cache(maxsize=1)
def notices() -> tuple[Template, ...]:
    """Wording of common license notices, by label."""
    lines = resources.files(__package__).joinpath("license_notices.txt").read_text(encoding="utf-8").splitlines()
    return tuple(Template(*line.split(": ", 1)) for line in lines if line)


@lru_cache(maxsize=1)
def _grams(templates: tuple[Template, ...]) -> tuple[Vocabulary, dict[int, np.ndarray]]:
    """The templates' vocabulary, and their sorted n-grams by n."""
    vocabulary = Vocabulary(t.text for t in templates)
    sizes = {t.gram() for t in templates}
    return vocabulary, {n: np.unique(np.concatenate([vocabulary.grams(vocabulary.numbers(words_of(t.text)), n) for t in templates if t.gram() == n])) for n in sizes}


def _places(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """``(gram, template, at, size, n, phrase)``: every place of every n-gram in the templates."""
    vocabulary, _ = _grams(templates)
    rows = []
    for k, t in enumerate(templates):
        numbers, n = vocabulary.numbers(words_of(t.text)), t.gram()
        rows += [(g, k, i, len(numbers), n, t.phrase) for i, g in enumerate(vocabulary.grams(numbers, n).tolist())]
    return spark.createDataFrame(rows, "gram long, template int, at int, size int, n int, phrase boolean")


def scan(documents: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """``(doc_id, n_words, matches)`` of every row of ``documents``.

    A match has ``label``, ``phrase``, ``first_word`` (from 0), ``last_word``
    and ``cover``, the share of the template's words that it has.  ``matches``
    is null when there are none.  A null text counts as empty; repeated rows
    are scanned each by itself; other columns are ignored.
    """
    templates = tuple(templates)
    hit = pa.struct([("pos", pa.int64()), ("gram", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = _grams(templates)
        for batch in batches:
            sizes, hits = [], []
            for text in batch.column(1):
                numbers = vocabulary.numbers(words_of(text.as_py()))
                found = []
                for n, grams in known.items():
                    own = vocabulary.grams(numbers, n)
                    places = np.flatnonzero(own)
                    near = np.minimum(np.searchsorted(grams, own[places]), len(grams) - 1)
                    places = places[grams[near] == own[places]]
                    found += [{"pos": p, "gram": g} for p, g in zip(places.tolist(), own[places].tolist())]
                sizes.append(len(numbers))
                hits.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(hits, pa.list_(hit))], names=["doc_id", "n_words", "hits"])

    rows = documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, hits array<struct<pos: long, gram: long>>")
    rows = materialize(rows).withColumn("row", F.monotonically_increasing_id())
    votes = (
        rows.select("row", F.explode("hits").alias("hit"))
        .select("row", "hit.pos", "hit.gram")
        .join(_places(documents.sparkSession, templates), "gram")
        .withColumn("diagonal", F.col("pos") - F.col("at"))
    )
    exact = (
        votes.where("phrase")
        .groupBy("row", "template", "diagonal", "size", "n")
        .agg(F.count(F.lit(1)).alias("votes"))
        .where(F.col("votes") == F.col("size") - F.col("n") + 1)
        .select("row", "template", F.col("diagonal").alias("first_word"), (F.col("diagonal") + F.col("size") - 1).alias("last_word"), F.lit(1.0).alias("cover"))
    )
    # A copy has its peak on the diagonal with the most votes around, and its words no further off than edits can shift them.
    shift = F.greatest(F.lit(2), F.floor(F.col("size") * (1 - SIMILARITY) + 1e-9))
    # In this unit, shifts that count are less than 1 and others more, whatever the rounding.
    around = Window.partitionBy("row", "template").orderBy(F.col("diagonal") / (shift + 0.5)).rangeBetween(-1, 1)
    height = F.struct("votes", -F.col("diagonal"))
    words = lambda starts: F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.sequence(i, i + F.col("n") - 1)))))
    merged = (
        votes.where("not phrase")
        .groupBy("row", "template", "diagonal", "size", "n")
        .agg(F.count(F.lit(1)).alias("votes"), F.collect_list("at").alias("at"))
        .withColumn("pos", F.transform("at", lambda i: i + F.col("diagonal")))
        .select("*", (F.max(height).over(around) == height).alias("peak"), *(F.flatten(F.collect_list(c).over(around)).alias(f"all_{c}") for c in ("at", "pos")))
        .where("peak")
        # A phrase that stands once in the text can't stand for several of the template's places.
        .withColumn("cover", F.least(words(F.array_distinct("all_at")), words(F.array_distinct("all_pos")), "size") / F.col("size"))
        .where(F.col("cover") >= SIMILARITY)
        .select("row", "template", F.array_min("all_pos").alias("first_word"), (F.array_max("all_pos") + F.col("n") - 1).alias("last_word"), "cover")
    )
    labels = documents.sparkSession.createDataFrame([(k, t.label, t.phrase) for k, t in enumerate(templates)], "template int, label string, phrase boolean")
    matches = (
        exact.unionByName(merged)
        .join(labels, "template")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("first_word", "last_word", "label", "phrase", "cover"))).alias("matches"))
    )
    return rows.join(matches, "row", "left").select("doc_id", "n_words", "matches")
