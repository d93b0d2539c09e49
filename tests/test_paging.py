"""Distributed positions and page summaries against plain Python sorting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from brewlake.functions import paging


def test_global_position_is_the_sorted_order(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, 1, 2, 3, 4, 5])) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, v int").repartition(12)
    got = {r.id: r.position for r in paging.global_position(df, [F.col("v").desc_nulls_first(), F.col("id").asc()]).collect()}
    order = sorted(rows, key=lambda r: (0 if r[1] is None else 1, -(r[1] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}


def test_global_position_of_nothing(spark):
    df = spark.createDataFrame([], "id long")
    assert paging.global_position(df, [F.col("id")]).count() == 0


def test_pages_cover_the_rows_once(spark):
    df = spark.range(0, 23)
    summary = {r.page: r for r in paging.page_summary(df, 5).collect()}
    assert sorted(summary) == [1, 2, 3, 4, 5]
    assert sum(r.rows_on_page for r in summary.values()) == 23
    assert (summary[1].has_prev, summary[1].has_next, summary[5].has_next) == (False, True, False)
    counts = paging.count_summary(df, 5, with_next=True).first()
    assert (counts.total_items, counts.total_page, counts.has_next) == (23, 5, True)
