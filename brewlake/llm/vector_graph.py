"""Near-duplicate vectors by search in a pruned neighbour graph.

Vectors of one label are dealt to the shards of their nearest pivots, several
each, so that neighbours share a shard.  In a shard, each vector is tied to
diverse close neighbours: a candidate is pruned when a neighbour already taken
is much closer to it.  This is done cluster by cluster, the clusters overlap, and
the lists of a vector from all its clusters are united.  A search starts at the
clusters' medoids, and at the vector itself where the shard holds it, moves to
ever closer vectors, and spreads through all that lie in range.  What it finds is
checked by the exact cosine.

Pivots are sampled, so some neighbours may share no shard.  The share of links
found is measured against a comparison of sampled vectors with all others, in
which small groups count as much as large ones.  The search is repeated with more
shards a vector while the share is too low or the sample holds too few groups to
tell, and a result that still lacks too many links is an error.

Equal vectors are one point with a count.  A shard that is too large for one
task is cut into blocks, and each pair of blocks is searched by itself; what leaves
a task is a link count and one edge a vector, never the pairs.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.storage import materialize
from brewlake.operators.users import connected_components

#: Vectors a shard should hold, most pivots, and most vectors of a block.
SHARD, PIVOTS, BLOCK = 1000, 2048, 3000
#: Pivots of a label are less alike than this, so that a dense group is not torn apart.
SPREAD = 0.7
#: Vectors of a cluster, clusters a vector, candidates and neighbours a vector, and how much closer prunes.
CLUSTER, OVERLAP, CANDIDATES, NEIGHBOURS, ALPHA = 256, 2, 48, 20, 1.2
#: How far below the range, or below the best so far, a search still goes on.
SLACK, MARGIN = 0.05, 0.1
#: Sizes of the audit's sample, and how many linked vectors it needs to tell the recall.
AUDITED, LINKED = (1024, 4096, 16384), 300
#: The recall to reach, the shards a vector tried for it, and the recall below which there is no result.
RECALL, SHARDS_EACH, LEAST_RECALL = 0.97, (2, 4, 8, 16), 0.9


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, vector)`` of every row; ``vector`` has length 1 and is null if it can have no links."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    top = F.array_max(F.transform("v", F.abs))
    usable = F.col("label").isNotNull() & F.forall("v", finite) & (top > 0)
    scaled = rows.withColumn("v", F.when(usable, F.transform("v", lambda x: x / top)))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    return scaled.withColumn("n", length).select("vec_id", "label", F.transform("v", lambda x: x / F.col("n")).alias("vector"))


def _pivots(points: DataFrame, n: int) -> dict[tuple, np.ndarray]:
    """Spread-out sampled vectors by label and dimension."""
    wanted = min(PIVOTS, max(1, n // SHARD))
    sample = points.select("label", "vector", F.xxhash64("vector", "label").alias("h")).orderBy("h").limit(2 * wanted).collect()
    out: dict[tuple, list] = {}
    for row in sample:
        own = out.setdefault((row.label, len(row.vector)), [])
        if all(np.dot(row.vector, p) < SPREAD for p in own):
            own.append(np.array(row.vector))
    return {k: np.array(v) for k, v in out.items()}


def _sharded(points: DataFrame, pivots: dict[tuple, np.ndarray], each: int) -> DataFrame:
    """``points`` with ``shards``, the numbers of the nearest pivots of their label."""
    firsts = dict(zip(pivots, np.cumsum([0, *map(len, pivots.values())]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, shards = batch.column(0).to_pylist(), []
            for label, vector in zip(labels, batch.column(1)):
                vector = np.array(vector.values)
                own = pivots.get((label, len(vector)))
                # A label without a pivot is a shard of its own, numbered below zero.
                near = [-1] if own is None else sorted((firsts[label, len(vector)] + np.argsort(-(own @ vector), kind="stable")[:each]).tolist())
                shards.append(near + [-2] * (each - len(near)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.list_(pa.int32()))], names=[*batch.schema.names, "shards"])

    columns = points.select("label", "vector", "first", "copies")
    return columns.mapInArrow(run, f"label {points.schema['label'].dataType.simpleString()}, vector array<double>, first long, copies long, shards array<int>")


def neighbour_graph(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbour lists of unit vectors as (offsets, neighbours), and the clusters' medoids."""
    m = len(x)
    k = -(-m // CLUSTER)
    near = np.argsort(-(x @ x[np.linspace(0, m - 1, k).astype(int)].T), axis=1, kind="stable")[:, :OVERLAP]
    ties, medoids = [np.zeros(0, np.int64)], []
    for c in range(k):
        members = np.flatnonzero((near == c).any(1))
        for own in np.array_split(members, -(-len(members) // (4 * CLUSTER)) or 1):
            if not len(own):
                continue
            close = x[own] @ x[own].T
            medoids.append(own[close.sum(1).argmax()])
            np.fill_diagonal(close, -2)
            n = min(CANDIDATES, len(own) - 1)
            candidates = np.argsort(-close, axis=1, kind="stable")[:, :n]
            rows = np.arange(len(own))
            left = np.ones((len(own), n), bool)
            gap = 1 - np.take_along_axis(close, candidates, 1)
            for _ in range(min(NEIGHBOURS, n)):
                pick = left.argmax(1)  # the closest candidate that is left
                on = left[rows, pick]
                chosen = candidates[rows, pick]
                pair = own[rows[on]] * m + own[chosen[on]]
                ties += [pair, pair % m * m + pair // m]
                left &= ALPHA * (1 - close[chosen[:, None], candidates]) > gap
                left[rows, pick] = False
    pairs = np.unique(np.concatenate(ties))
    return np.searchsorted(pairs, np.arange(m + 1) * m), pairs % m, np.unique(medoids)


def in_range(x: np.ndarray, queries: np.ndarray, own: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a cosine of ``least`` or more that the search finds.

    ``own`` is each query's place in ``x``, or -1.
    """
    offsets, neighbours, medoids = neighbour_graph(x)
    found_q, found_v = [], []
    for at in range(0, len(queries), 512):
        q = queries[at : at + 512]
        seen = np.zeros((len(q), len(x)), bool)
        best = np.full(len(q), -1.0)
        self_ = np.flatnonzero(own[at : at + 512] >= 0)
        start = np.argsort(-(q @ x[medoids].T), axis=1, kind="stable")[:, :3]
        pairs = np.concatenate([(np.arange(len(q))[:, None] * len(x) + medoids[start]).ravel(), self_ * len(x) + own[at : at + 512][self_]])
        while len(pairs):
            pairs = np.unique(pairs)
            a, b = pairs // len(x), pairs % len(x)
            new = ~seen[a, b]
            a, b = a[new], b[new]
            seen[a, b] = True
            cosine = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", q[a[i : i + 65536]], x[b[i : i + 65536]]) for i in range(0, len(a), 65536))])
            hit = cosine >= least
            found_q.append(a[hit] + at)
            found_v.append(b[hit])
            np.maximum.at(best, a, cosine)
            go = cosine >= np.minimum(best[a] - MARGIN, least - SLACK)
            a, b = a[go], b[go]
            sizes = offsets[b + 1] - offsets[b]
            steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            pairs = np.repeat(a, sizes) * len(x) + neighbours[np.repeat(offsets[b], sizes) + steps]
    return np.concatenate([np.zeros(0, np.int64), *found_q]), np.concatenate([np.zeros(0, np.int64), *found_v])


def _links(sharded: DataFrame, least: float) -> DataFrame:
    """``(first, star, n)``: link counts, and edges to the smallest id linked in a task; both add up over the rows."""
    shards = sharded.select("label", F.size("vector").alias("d"), F.explode("shards").alias("shard"), "*").where("shard > -2")
    sizes = shards.groupBy("label", "d", "shard").agg(F.count(F.lit(1)).alias("size"))
    blocked = shards.join(sizes, ["label", "d", "shard"]).withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    blocked = blocked.withColumn("own", F.pmod(F.xxhash64("first"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ("label", "d", "shard", "first", "copies", "vector", "shards")
    # A vector is searched for in all blocks of its shard, and stands in its own for the queries of all.
    asked = blocked.select(*columns, F.col("other").alias("x"), F.col("own").alias("y"), (F.col("other") == F.col("own")).alias("stored"), F.lit(True).alias("asked"))
    stored = blocked.where("other != own").select(*columns, F.col("own").alias("x"), F.col("other").alias("y"), F.lit(True).alias("stored"), F.lit(False).alias("asked"))

    def run(table: pa.Table) -> pa.Table:
        flags = [table[c].to_numpy() for c in ("stored", "asked")]
        xs, qs = (np.flatnonzero(f) for f in flags)
        out = {"first": [], "star": [], "n": []}
        if len(xs) and len(qs):
            vectors, shards, ids = _matrix(table["vector"]), _matrix(table["shards"]), table["first"].to_numpy()
            copies, shard = table["copies"].to_numpy(), table["shard"][0].as_py()
            place = np.full(table.num_rows, -1)
            place[xs] = np.arange(len(xs))
            a, b = in_range(vectors[xs], vectors[qs], place[qs], least)
            a, b = qs[a], xs[b]
            a, b = a[a != b], b[a != b]
            # A pair that shares several shards counts in the first of them.
            common = np.full(len(a), np.iinfo(np.int32).max)
            for i in range(shards.shape[1]):
                for j in range(shards.shape[1]):
                    same = (shards[a, i] == shards[b, j]) & (shards[a, i] > -2)
                    common = np.where(same, np.minimum(common, shards[a, i]), common)
            counted = common == shard
            n = np.bincount(a[counted], weights=copies[b[counted]], minlength=table.num_rows).astype(np.int64)
            label = ids.copy()
            while True:  # the smallest id among those linked
                last = label.copy()
                np.minimum.at(label, a, last[b])
                np.minimum.at(label, b, last[a])
                if (last == label).all():
                    break
            linked = np.unique(np.concatenate([a, b]))
            out = {"first": ids[linked], "star": label[linked], "n": n[linked]}
        return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})

    return asked.unionByName(stored).groupBy("label", "d", "shard", "x", "y").applyInArrow(run, "first long, star long, n long")


def _true_links(points: DataFrame, size: int, least: float) -> DataFrame:
    """``(first, true, others)``: links and linked vectors of ``size`` sampled vectors that have any, by comparing these with all others."""
    sample = points.where(F.col("first").isNotNull()).select("label", "vector", "first", F.xxhash64("first", F.lit(1)).alias("h")).orderBy("h").limit(size).toArrow()
    groups: dict[tuple, tuple[list, list]] = {}
    for label, vector, first in zip(sample["label"].to_pylist(), sample["vector"], sample["first"].to_pylist()):
        ids, rows = groups.setdefault((label, len(vector)), ([], []))
        ids.append(first)
        rows.append(vector.values.to_numpy())
    sampled = {k: (np.array(ids), np.array(rows)) for k, (ids, rows) in groups.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {k: np.zeros((2, len(ids)), np.int64) for k, (ids, _) in sampled.items()}
        for batch in batches:
            places: dict[tuple, list[int]] = {}
            for i, key in enumerate(zip(batch.column(0).to_pylist(), map(len, batch.column(1)))):
                places.setdefault(key, []).append(i)
            for key in places.keys() & sampled.keys():
                ids, x = sampled[key]
                for at in range(0, len(places[key]), 512):
                    part = batch.take(pa.array(places[key][at : at + 512]))
                    hit = (x @ _matrix(part.column(1)).T >= least) & (ids[:, None] != part.column(2).fill_null(-1).to_numpy())
                    counts[key] += np.stack([hit @ part.column(3).to_numpy(), hit.sum(1)])
        for key, (true, others) in counts.items():
            on = others > 0
            yield pa.RecordBatch.from_arrays([pa.array(c[on], pa.int64()) for c in (sampled[key][0], true, others)], names=["first", "true", "others"])

    found = points.select("label", "vector", "first", "copies").mapInArrow(run, "first long, true long, others long")
    return found.groupBy("first").agg(F.sum("true").alias("true"), F.sum("others").alias("others"))


def _weight() -> Column:
    """Of a sampled vector, so that each group of linked vectors weighs about the same, whatever its size."""
    return 1 / (F.col("others") + 1)


def audit(points: DataFrame, n: int, least: float) -> tuple[DataFrame, bool]:
    """True links of a sample of the ``n`` points, and whether it holds enough linked vectors to tell the recall."""
    for size in AUDITED:
        true = materialize(_true_links(points, size, least))
        # As many equally heavy vectors would tell as much.
        worth = true.agg(F.sum(_weight()) ** 2 / F.sum(_weight() ** 2)).first()[0] or 0
        if size >= n or worth >= LINKED:
            return true, True
    return true, False


def recall(true: DataFrame, links: DataFrame) -> float:
    """Mean share of its links that ``links`` holds for a sampled vector."""
    got = links.groupBy("first").agg(F.sum("n").alias("n"))
    share = F.least(F.lit(1.0), F.coalesce("n", F.lit(0)) / F.col("true"))
    mean = true.join(got, "first", "left").agg(F.sum(_weight() * share) / F.sum(_weight())).first()[0]
    return 1.0 if mean is None else mean


def near_duplicates(vectors: DataFrame, least: float) -> DataFrame:
    """``(vec_id, n_links, component_id)`` of every row of ``vectors``.

    Vectors (``embedding``) of the same ``label`` are linked when their cosine in
    double precision is at least ``least``.  ``component_id`` is the smallest
    ``vec_id`` that links reach, itself included.  Vectors that are null, zero or
    hold a null or a number that is not finite, and those without a label or of
    another dimension, are linked with nothing.  Equal and repeated rows are
    linked with each other; other columns are ignored.  A row without ``vec_id``
    links others but names no component.  When the search still
    misses more than a tenth of the links at its widest, a RuntimeError says so.
    """
    rows = materialize(unit_vectors(vectors))
    linkable = rows.where(F.col("vector").isNotNull())
    # Points without an id get numbers above all ids, so that they can be told apart.
    highest = rows.agg(F.max("vec_id")).first()[0] or 0
    number = F.coalesce(F.min("vec_id"), F.lit(highest + 1) + F.min("place"))
    numbered = linkable.withColumn("place", F.when(F.col("vec_id").isNull(), F.monotonically_increasing_id()))
    points = materialize(numbered.groupBy("label", "vector").agg(number.alias("first"), F.count(F.lit(1)).alias("copies")))
    n = points.count()
    pivots = _pivots(points, n)
    true, enough = audit(points, n, least)
    for each in SHARDS_EACH:
        links = materialize(_links(_sharded(points, pivots, each), least))
        found = recall(true, links)
        if each >= max(map(len, pivots.values()), default=0) or (enough and found >= RECALL):
            break
    if found < LEAST_RECALL:
        lacking = f"the search found {found:.0%} of the links of sampled vectors with {each} shards a vector"
        if enough:
            raise RuntimeError(lacking)
        warnings.warn(f"{lacking}, but few of them have links")
    counts = links.groupBy("first").agg(F.sum("n").alias("n"))
    # The smallest id of a task's group is a member of its star too.
    components = connected_components(links.select("first", "star").distinct(), "first", "star")
    named = points.join(counts, "first", "left").join(components, "first", "left").select(
        "label",
        "vector",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    ).withColumn("component_id", F.when(F.col("component_id") <= highest, F.col("component_id")))
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
