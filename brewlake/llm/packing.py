"""Pack tokenised documents into training sequences of a fixed length.

Each document becomes its token ids and an end id.  As long as it has at least
``capacity`` ids left it fills whole sequences by itself; its rest shares a
sequence with the rests of other documents.  Rests are dealt to sequences by
Karmarkar-Karp multiway differencing: every rest starts as a partition of its
own, and the two partitions whose sequences differ most are merged, the
fullest sequences of one with the emptiest of the other, until one partition
is left.  Its sequences are nearly equal.  When the fullest exceeds the
capacity, the rests are dealt anew to more sequences.

Rests are packed in blocks inside each input partition, so no row is shuffled
and memory is bounded by the block, whatever the size of the corpus.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from brewlake.llm.tokens import word_tokenizer

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                   ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
WIDTH = 4  # bytes of an id


def difference(sizes: np.ndarray, k: int) -> np.ndarray:
    """Deal ``sizes`` to ``k`` sequences with nearly equal sums; the sequence of each."""
    n = len(sizes)
    # A partition has k sequences, fullest first: their sums and the first and
    # last rest of each.  `after` chains the rests of a sequence.
    after = np.full(n, -1)
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums, first = np.zeros(k, np.int64), np.full(k, -1)
        sums[0], first[0] = size, i
        heap.append((-size, i, sums, first, first.copy()))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, sums, first, last = heapq.heappop(heap)
        _, _, other, other_first, other_last = heap[0]
        other, other_first, other_last = other[::-1], other_first[::-1], other_last[::-1]
        both = (first >= 0) & (other_first >= 0)
        after[last[both]] = other_first[both]
        sums = sums + other
        first, last = np.where(first >= 0, first, other_first), np.where(other_last >= 0, other_last, last)
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), i, sums, first[order], last[order]))
    out = np.empty(n, np.int64)
    for sequence, i in enumerate(heap[0][3].tolist()):
        while i >= 0:
            out[i] = sequence
            i = int(after[i])
    return out


def windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Deal ``sizes`` (each at most ``capacity``) to as few near-equal sequences as differencing allows."""
    k = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        dealt = difference(sizes, k)
        over = int(np.bincount(dealt, weights=sizes).max()) - capacity
        if over <= 0:
            return dealt
        k += max(1, over * k // capacity)


def pack(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, block: int = 768) -> DataFrame:
    """Pieces of all documents with their ids and their place in a sequence.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with
    the end id), ``sequence_id`` and ``offset`` in the sequence.  Sequences are
    gapless from offset 0 and never exceed ``capacity``.  ``block`` rests at
    least are packed together where a partition has as many.

    A null text counts as empty: its one piece is the end id.  Repeated rows
    are packed each by itself, a null ``doc_id`` stays null, other columns are
    ignored, and an empty table gives no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer).encode
        end = np.array([end_id], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        rests: list[tuple] = []
        full: list[tuple] = []

        def placed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), ARROW)], schema=ARROW)

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            nonlocal sequence
            dealt = windows(np.array([r[2] for r in rows], np.int64), capacity)
            offsets: dict[int, int] = {}
            out = []
            for row, k in zip(rows, dealt.tolist()):
                at = offsets.get(k, 0)
                offsets[k] = at + row[2]
                out.append((*row, sequence + k, at))
            sequence += int(dealt.max()) + 1
            return placed(out)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // WIDTH
                for start in range(0, total, capacity):
                    piece = ids[start * WIDTH : (start + capacity) * WIDTH]
                    row = (doc_id, start, len(piece) // WIDTH, piece, total)
                    if row[2] == capacity:
                        full.append((*row, sequence, 0))
                        sequence += 1
                    else:
                        rests.append(row)
                if len(full) >= block:
                    yield placed(full)
                    full = []
                if len(rests) >= 2 * block:
                    yield packed(rests[:block])
                    rests = rests[block:]
        if full:
            yield placed(full)
        if rests:
            yield packed(rests)

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)
