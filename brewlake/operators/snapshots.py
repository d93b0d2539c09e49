"""Find the rows in which two snapshots of a table differ, without reading what they share.

A snapshot is written in key order together with a hash tree: a leaf sums the
hashes of all rows in a short range of keys, and each node above sums its
children.  Two snapshots are compared from the top down, and only below nodes
that differ.  The ranges left over are read from both tables, where Parquet's
statistics skip the rest.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keys in a leaf's range, and children of a node.
LEAF, FANOUT = 256, 16
#: Ranges that one reading of a table may name.
RANGES = 500
NODE = ["level", "node"]


def _row_hashes(df: DataFrame) -> list[Column]:
    """Two hashes of a row, so that different rows never look equal in practice; NULLs count by their place."""
    cells = [F.struct(F.lit(i), F.col(c).isNull(), F.col(c)) for i, c in enumerate(df.columns)]
    return [F.xxhash64(*cells).alias("h1"), F.xxhash64(F.lit("second"), *cells).alias("h2")]


def _height(low: int, high: int) -> int:
    """Levels above the leaves until one node on each side of 0 spans all keys."""
    widest, levels = max(abs(low), abs(high)) // LEAF + 1, 0
    while widest > 1:
        widest, levels = -(-widest // FANOUT), levels + 1
    return levels


def write_snapshot(df: DataFrame, key: str, folder: str) -> None:
    """Write ``df`` in the order of its whole-number ``key``, with its hash tree, to a new folder."""
    rows = os.path.join(folder, "rows")
    df.repartitionByRange(F.col(key)).sortWithinPartitions(key).write.parquet(rows)
    written = df.sparkSession.read.parquet(rows)
    low, high = written.agg(F.min(key), F.max(key)).first()
    total = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    leaves = written.select(F.floor(F.col(key) / LEAF).alias("node"), *_row_hashes(written)).groupBy("node").agg(total("h1"), total("h2"))
    levels = F.array(*(
        F.struct(F.lit(i).alias("level"), F.floor(F.col("node") / FANOUT**i).alias("node")) for i in range(_height(low or 0, high or 0) + 1)
    ))
    tree = leaves.select(F.inline(levels), "h1", "h2").toDF(*NODE, "h1", "h2").groupBy(*NODE).agg(total("h1"), total("h2"))
    tree.repartitionByRange("level").sortWithinPartitions(*NODE).write.parquet(os.path.join(folder, "tree"))


def _differing(trees: list[DataFrame]) -> tuple[int, list[int | None]]:
    """The lowest level at which few enough nodes differ to name them, and these nodes."""
    level = max(t.agg(F.max("level")).first()[0] or 0 for t in trees)
    found: list[int | None] | None = None
    while True:
        nodes = [t.where(F.col("level") == level) for t in trees]
        if found is not None:
            # Rows without a key have a node without a number on every level.
            above = F.floor(F.col("node") / FANOUT)
            below = above.isin([n for n in found if n is not None]) | (F.col("node").isNull() & F.lit(None in found))
            nodes = [n.where(below) for n in nodes]
        once = nodes[0].unionByName(nodes[1]).groupBy("node", "h1", "h2").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 1)
        here = [r.node for r in once.select("node").distinct().limit(RANGES + 1).collect()]
        if found is not None and len(here) > RANGES:
            return level + 1, found
        found = here
        if level == 0 or not found:
            return level, found
        level -= 1


def changed_rows(spark: SparkSession, before: str, after: str, key: str) -> DataFrame:
    """``(key, change)`` of every key whose rows differ between two snapshot folders.

    ``change`` is ``added``, ``removed`` or ``changed``.  Snapshots need the same
    columns.  Keys may repeat or be NULL: their rows are then compared as a group.
    """
    level, nodes = _differing([spark.read.parquet(os.path.join(f, "tree")) for f in (before, after)])
    width = LEAF * FANOUT**level
    ranges = [F.col(key).isNull() if n is None else F.col(key).between(n * width, (n + 1) * width - 1) for n in nodes]
    inside = reduce(Column.__or__, ranges, F.lit(False))

    def rows(folder: str, sign: int) -> DataFrame:
        table = spark.read.parquet(os.path.join(folder, "rows")).where(inside)
        return table.select(key, *_row_hashes(table), F.lit(sign).alias("sign"))

    own = rows(before, -1).unionByName(rows(after, 1)).groupBy(key, "h1", "h2").agg(F.sum("sign").alias("more")).where(F.col("more") != 0)
    return own.groupBy(key).agg(F.min("more").alias("least"), F.max("more").alias("most")).select(
        key, F.when(F.col("least") > 0, "added").when(F.col("most") < 0, "removed").otherwise("changed").alias("change")
    )
