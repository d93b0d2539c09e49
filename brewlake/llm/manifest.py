"""A Merkle manifest of a document table: one hash for all, and a proof for each row.

Every row is a leaf.  The leaves of a source form a tree, and the sources'
roots form the tree above.  A tree is built level by level as a slot pivot: a
parent gathers its children by conditional aggregates, one column for each of
its ``fanout`` slots.  The columns joined and hashed give the parent; the
columns without a child's own are that child's siblings.

Going down again, each parent hands its children the siblings of all levels
above.  With them a single row proves that it belongs to the manifest.

Positions in a source come from a range-partitioned sort, so a source of any
size is spread over all tasks, as is each level of its tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.paging import global_position, spread_position
from brewlake.functions.storage import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Siblings of one level: the hashes before and after a node in its run.
SIBLINGS = "array<struct<before:string,after:string>>"


def leaf(*fields: Column) -> Column:
    """The hash of a row: each field as its byte count and value, ``-`` if null."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts), 256)


def _slot(i: int) -> Column:
    return F.coalesce(F.col(f"slot_{i}"), F.lit(""))


def _joined(slots: Sequence[int]) -> Column:
    return F.concat(F.lit(""), *map(_slot, slots))


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """The parents of ``(tree, at, width, hash)``, with one column for each child."""
    slots = [F.max(F.when(F.col("at") % fanout == i, F.col("hash"))).alias(f"slot_{i}") for i in range(fanout)]
    parents = nodes.groupBy("tree", F.floor(F.col("at") / fanout).alias("at")).agg(F.first("width").alias("width"), *slots)
    return parents.withColumn("width", F.ceil(F.col("width") / fanout)).withColumn("hash", F.sha2(_joined(range(fanout)), 256))


def build(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees over ``nodes``, lowest first, and ``(tree, hash)`` of their roots.

    ``nodes`` has ``tree, at, width, hash``: the tree, the place in it from 0,
    the number of nodes in it, and the node's hash.
    """
    levels: list[DataFrame] = []
    roots = nodes.where(F.col("width") == 1).select("tree", "hash")
    widest = nodes.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        nodes = materialize(_runs(nodes.where(F.col("width") > 1), fanout))
        levels.append(nodes)
        roots = roots.unionByName(nodes.where(F.col("width") == 1).select("tree", "hash"))
        widest = -(-widest // fanout)
    return levels, roots


def siblings(levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """``(tree, at, path)`` of every lowest node of trees with more than one.

    ``roots`` has ``tree, path``: the siblings that a tree's root has in a tree
    above.  ``path`` lists those of the node before them, from below.  Other
    columns of ``roots`` are handed down to all nodes of the tree.
    """
    handed = [c for c in roots.columns if c not in ("tree", "path")]
    columns = ["tree", "at", "path", *[f"slot_{i}" for i in range(fanout)], *handed]
    own = F.array(
        *(
            F.when(
                F.col(f"slot_{i}").isNotNull(),
                F.struct(
                    (F.col("at") * fanout + i).alias("at"),
                    F.concat(
                        F.array(F.struct(_joined(range(i)).alias("before"), _joined(range(i + 1, fanout)).alias("after"))), "path"
                    ).alias("path"),
                ),
            )
            for i in range(fanout)
        )
    )
    below = None
    for level in reversed(levels):
        parents = level.where(F.col("width") == 1).join(roots, "tree").select(columns)
        if below is not None:
            parents = parents.unionByName(level.where(F.col("width") > 1).join(below, ["tree", "at"]).select(columns))
        below = parents.select("tree", *handed, F.inline(F.filter(own, lambda child: child.isNotNull())))
    return below


def proof(path: Column) -> Column:
    """One hash over all siblings of a path, from below and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def fold(hash: Column, path: Column) -> Column:
    """The root that a leaf's hash and its siblings lead to."""
    return F.aggregate(path, hash, lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))


def manifest(documents: DataFrame, received: Column | None = None, fanout: int = 3) -> DataFrame:
    """``(doc_id, leaf, subroot, root, path, received)`` of every row of ``documents``.

    Rows are ordered by ``doc_id`` within their source (null first), sources by
    their UTF-8 bytes (null first); every ``fanout`` consecutive nodes get one
    parent until one node is left.  ``path`` holds the siblings from the leaf to
    the root.  ``received`` is the hash of the row with this text instead of its
    own, such as one that came over a network.

    Null fields, texts of any length and repeated rows are hashed like any
    other; rows equal in ``doc_id`` are ordered by their hash.  An empty table
    gives no rows.  Other columns are ignored.
    """
    fields = [F.col(c) for c in FIELDS]
    other = F.col("text") if received is None else received
    leaves = documents.select(
        "doc_id",
        F.col("source").isNotNull().alias("named"),
        F.coalesce("source", F.lit("")).alias("source_name"),
        leaf(*fields).alias("leaf"),
        leaf(*fields[:-1], other).alias("received"),
    )
    keys = ["named", "source_name"]
    placed = materialize(spread_position(leaves, keys, [F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("received")], "at"))
    sizes = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("width"))
    sources = materialize(global_position(sizes, [F.col(k) for k in keys], "tree"))
    total = sources.count()
    nodes = materialize(
        placed.join(sources, keys).select("tree", (F.col("at") - 1).alias("at"), "width", F.col("leaf").alias("hash"), "received", "doc_id")
    )

    levels, subroots = build(nodes.select("tree", "at", "width", "hash"), fanout)
    subroots = materialize(subroots)
    whole = subroots.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(total).alias("width"), "hash")
    above, roots = build(whole, fanout)
    top = roots.first()  # one row, or none for an empty table
    root = F.lit(top["hash"] if top else None).cast("string")

    nothing = F.array().cast(SIBLINGS)
    tops = subroots.select("tree", F.col("hash").alias("subroot"))
    if above:
        paths = siblings(above, roots.select("tree", nothing.alias("path")), fanout)
        tops = materialize(tops.join(paths.select((F.col("at") + 1).alias("tree"), "path"), "tree"))
    else:
        tops = tops.withColumn("path", nothing)

    columns = ["doc_id", F.col("hash").alias("leaf"), "subroot", root.alias("root"), "path", "received"]
    found = nodes.where(F.col("width") == 1).join(tops, "tree").select(columns)
    if levels:
        found = found.unionByName(nodes.where(F.col("width") > 1).join(siblings(levels, tops, fanout), ["tree", "at"]).select(columns))
    return found
