"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked when few of them differ.
Linked pairs are found without comparing all fingerprints:

* Every fingerprint is cut into segments of two bits and mapped to the number
  of set bits in each, a point with small whole coordinates.  A differing bit
  moves a point by at most one, so the Manhattan distance of two points never
  exceeds the number of differing bits.
* The segments fall into groups.  Within ``max_bits`` in all, at least one group
  differs by no more than ``max_bits // groups``.  So each fingerprint visits
  the grid cells within that distance of its own, group by group, and meets
  every partner in one of them.
* Those that meet are compared bit by bit.

Equal fingerprints are one point, so copies are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.storage import materialize
from brewlake.operators.users import connected_components

BITS, SEGMENT = 64, 2
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit integer.

    Words are runs without ASCII white space, A-Z in lower case.  A text with
    fewer words than ``shingle`` is one shingle; one without words gives 0.  A
    bit is set when more than half of the shingles' hashes have it.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:n].tolist()
    stops = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, stops)], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):  # a very long text takes no more memory than this
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int, seed: int = 42) -> DataFrame:
    """``(doc_id, fp)`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle, seed) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(fps, pa.int64())], names=["doc_id", "fp"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, fp long")


def _cells(fp: Column, groups: int, radius: int) -> Column:
    """The grid cells within ``radius`` (0 or 1) of a fingerprint, for each group of segments."""
    base, count = SEGMENT + 1, BITS // SEGMENT
    cells = []
    for g in range(groups):
        segments = range(g * count // groups, (g + 1) * count // groups)
        ones = [F.bit_count(F.shiftrightunsigned(fp, SEGMENT * s).bitwiseAND(F.lit(2**SEGMENT - 1))).cast("long") for s in segments]
        # Cells of a group are numbered apart from those of the other groups.
        own = sum((n * base**i for i, n in enumerate(ones)), F.lit(g * base ** (count // groups + 1)).cast("long"))
        cells.append(own)
        if radius:
            for i, n in enumerate(ones):
                cells.append(F.when(n < SEGMENT, own + base**i))
                cells.append(F.when(n > 0, own - base**i))
    return F.filter(F.array(*cells), lambda c: c.isNotNull())


def close_pairs(points: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct fingerprints ``fp`` that differ in at most ``max_bits`` bits."""
    groups = max_bits // 2 + 1  # so that some group differs by one at most
    visits = points.select(F.col("fp").alias("a"), F.explode(_cells(F.col("fp"), groups, 1)).alias("cell"))
    homes = points.select(F.col("fp").alias("b"), F.explode(_cells(F.col("fp"), groups, 0)).alias("cell"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return visits.join(homes, (visits.cell == homes.cell) & close).select("a", "b").distinct()


def near_duplicates(documents: DataFrame, shingle: int, max_bits: int, seed: int = 42) -> DataFrame:
    """``(doc_id, fp, component_id)`` of every row of ``documents``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links reach, itself
    included.  Null and empty texts have fingerprint 0 and are linked like any
    other; repeated rows get the same result; a row without ``doc_id`` links
    others but names no component.  Other columns are ignored.
    """
    prints = materialize(fingerprints(documents, shingle, seed))
    points = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    pairs = close_pairs(points.select("fp"), max_bits)
    # A pair is a star around its smaller end, which also belongs to the star.
    stars = pairs.select(F.explode(F.array("a", "b")).alias("fp"), F.col("a").alias("star")).distinct()
    linked = connected_components(materialize(stars), "fp", "star")
    named = points.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = named.join(smallest, "component").select("fp", "component_id")
    return prints.join(names, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``documents`` with one document of each group, that with the smallest ``doc_id``; all their columns stay.

    Rows without ``doc_id`` stay, as do rows that repeat the ``doc_id`` that stays.
    """
    others = near_duplicates(documents, shingle, max_bits).where(F.col("doc_id") != F.col("component_id"))
    return documents.join(others.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
