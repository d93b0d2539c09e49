"""Delete passages that an earlier document already has, by super-k-mer partitioning.

A passage counts from ``window`` consecutive words.  The minimiser of a window
is the smallest hash among its short word groups; equal windows have equal
minimisers, and neighbouring windows mostly share one.  So the windows of a
document fall into runs with one minimiser each, and a run travels as one
packed string of its words, a super-k-mer, to the bucket of its minimiser.
There the windows are cut out again and sorted, which brings equal ones
together word for word.

* First only the minimisers are counted.  Text travels for those that more than
  one document has; most of a corpus stays where it is.
* A minimiser of very many documents would make one huge bucket.  Its windows
  travel one by one, each to the bucket of its own words.
* Copies that meet in one batch travel once: the others already have an earlier
  document beside them, whatever their buckets say.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words in a group that can be a minimiser.
GROUP = 4
#: Documents from which the windows of a minimiser travel one by one.
CROWDED = 10_000
#: Runs remembered at a time to find copies in a batch.
REMEMBERED = 100_000


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def minimisers(words: list[bytes], window: int) -> np.ndarray:
    """The smallest hash of a group of words in each window, as signed 64-bit integers."""
    if len(words) < window:
        return np.zeros(0, np.int64)
    group = min(GROUP, window)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    groups = np.zeros(len(words) - group + 1, np.uint64)
    for i in range(group):
        groups = groups * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(groups)]
    least, spanned = _mixed(groups), 1
    while spanned < window - group + 1:
        step = min(spanned, window - group + 1 - spanned)
        least, spanned = np.minimum(least[:-step], least[step:]), spanned + step
    return least.view(np.int64)


def runs(least: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of each run with one minimiser; longer ones are split."""
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]])) if len(least) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, len(least)))
    pieces = -(-sizes // longest)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(first, pieces) + nth * longest
    return starts, np.diff(np.append(starts, len(least)))


def _minimisers_of(documents: DataFrame, window: int) -> DataFrame:
    """``(doc_id, minimiser)``: the different minimisers of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [np.unique(minimisers((t.as_py() or "").encode().split(), window)) for t in part.column("text")]
                ids = np.repeat(part.column("doc_id").to_numpy(zero_copy_only=False), list(map(len, found)))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(np.concatenate(found))], names=["doc_id", "minimiser"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, minimiser long")


def _packed(words: list[bytes], first: int, n: int) -> bytes:
    return b" ".join(words[first : first + n])


def _travelling(text: str, wanted: np.ndarray, crowded: np.ndarray, window: int) -> Iterator[tuple[int, int, int, bytes]]:
    """``(bucket, first window, windows, words)`` of the runs of a text that others may have too."""
    words = text.encode().split()
    least = minimisers(words, window)
    starts, sizes = runs(least, window)
    for start, size, bucket in zip(starts.tolist(), sizes.tolist(), least[starts].tolist()):
        if bucket in crowded:
            for at in range(start, start + size):
                one = _packed(words, at, window)
                yield xxhash.xxh64_intdigest(one) - 2**63, at, 1, one
        elif bucket in wanted:
            yield bucket, start, size, _packed(words, start, size + window - 1)


def _super_kmers(documents: DataFrame, window: int) -> DataFrame:
    """The runs of documents with ``wanted`` and ``crowded`` minimisers, packed for their buckets.

    Runs without ``words`` have an earlier copy in their batch.
    """
    columns = {"bucket": pa.int64(), "doc_id": pa.int64(), "version": pa.int64(), "start": pa.int32(), "windows": pa.int32(), "words": pa.string()}

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        seen: dict[bytes, int] = {}
        for i in np.argsort(batch.column("doc_id").to_numpy(zero_copy_only=False), kind="stable").tolist():
            doc_id, version, text, wanted, crowded = (batch.column(c)[i].as_py() for c in ("doc_id", "version", "text", "wanted", "crowded"))
            if not text or not (wanted or crowded):
                continue
            if len(seen) > REMEMBERED:
                seen.clear()
            for bucket, start, size, words in _travelling(text, set(wanted), set(crowded), window):
                if seen.setdefault(words, doc_id) < doc_id:
                    yield doc_id, doc_id, version, start, size, None  # to any bucket
                else:
                    yield bucket, doc_id, version, start, size, words

    def in_batches(found: Iterable[tuple], size: int) -> Iterator[pa.RecordBatch]:
        part: list[tuple] = []
        for row in found:
            part.append(row)
            if len(part) == size:
                yield part
                part = []
        if part:
            yield part

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_batches(rows(batch), 20_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), columns.values())], names=list(columns))

    return documents.mapInArrow(run, "bucket long, doc_id long, version long, start int, windows int, words string")


def repeated_windows(documents: DataFrame, window: int, crowded: int = CROWDED) -> DataFrame:
    """``(doc_id, found)``: where windows start that a document with a smaller id has too.

    ``documents`` has ``doc_id, version, text``.  ``found`` holds the version
    of the document, a first word and a number of windows that start from there on.
    """
    places = _minimisers_of(documents.where(F.col("doc_id").isNotNull()), window)
    shared = (
        places.groupBy("minimiser")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("minimiser", (F.col("n") >= crowded).alias("crowd"))
    )
    # Collected per document, so as long as the document at most.
    of_document = places.join(shared, "minimiser").groupBy("doc_id").agg(
        F.collect_set(F.when(~F.col("crowd"), F.col("minimiser"))).alias("wanted"),
        F.collect_set(F.when(F.col("crowd"), F.col("minimiser"))).alias("crowded"),
    )
    # Outer, as in the last join: Spark then moves the texts once for both.
    listed = documents.join(of_document, "doc_id", "left")
    travelling = _super_kmers(listed.select("doc_id", "version", "text", "wanted", "crowded"), window)
    words = F.split("words", " ")
    cut = F.transform(
        F.sequence(F.lit(0), F.col("windows") - 1),
        lambda i: F.struct((F.col("start") + i).alias("start"), F.lit(1).alias("windows"), F.array_join(F.slice(words, i + 1, window), " ").alias("words")),
    )
    whole = F.array(F.struct("start", "windows", F.lit(None).cast("string").alias("words")))
    # The bucket is part of both keys below, so rows are sorted where they arrived.
    # A run that an earlier document has as a whole needs no comparing of its windows.
    earliest = lambda: F.min("doc_id").over(Window.partitionBy("bucket", "words"))
    arrived = travelling.repartition("bucket").withColumn("first", earliest())
    found = F.col("words").isNull() | (F.col("doc_id") > F.col("first"))
    windows = arrived.select("bucket", "doc_id", "version", F.inline(F.when(found, whole).otherwise(cut)))
    later = windows.withColumn("first", earliest()).where(F.col("words").isNull() | (F.col("doc_id") > F.col("first")))
    return later.groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "windows")).alias("found"))


def kept_words(words: list[bytes], starts: np.ndarray, windows: np.ndarray, window: int) -> list[bytes]:
    """The words outside all windows of the runs that begin at ``starts``."""
    if not len(starts):
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, starts + windows + window - 1, 1)
    gone = np.cumsum(edges[:-1]) > 0
    return [words[i] for i in np.flatnonzero(~gone).tolist()]


def drop_repeated_passages(documents: DataFrame, window: int = 13, crowded: int = CROWDED) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept, kept_sha256)`` of every row of ``documents``.

    Words are runs without ASCII white space, unchanged.  A word goes when it
    lies in ``window`` consecutive words of its document that also stand in a
    document with a smaller ``doc_id``; this is judged on the given texts, not
    on what is left of them.  ``kept`` joins the other words by one blank.

    Null and empty texts have no words.  Rows that share a ``doc_id`` are no
    earlier copies of each other; rows without one keep all words and are no
    copy for others.  Other columns are ignored.
    """
    rows = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    found = repeated_windows(rows, window, crowded)

    def one(text: str | None, version: int, found: pa.StructArray | None) -> tuple[int, int, bytes]:
        words = (text or "").encode().split()
        starts, windows = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if found is not None:
            own = found.field("version").to_numpy() == version
            starts, windows = found.field("start").to_numpy()[own], found.field("windows").to_numpy()[own]
        kept = kept_words(words, starts, windows, window)
        return len(words), len(words) - len(kept), b" ".join(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts, versions, runs_found = (part.column(c) for c in ("text", "version", "found"))
                totals, gone, kept = zip(*(one(t.as_py(), v.as_py(), f.values) for t, v, f in zip(texts, versions, runs_found)))
                columns = [
                    part.column("doc_id"),
                    pa.array(totals, pa.int64()),
                    pa.array(gone, pa.int64()),
                    pa.array([k.decode() for k in kept], pa.string()),
                    pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])

    joined = rows.join(found, "doc_id", "left").select("doc_id", "version", "text", "found")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")
