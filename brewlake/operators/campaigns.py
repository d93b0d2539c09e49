"""When discount campaigns are in force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.sources.tables import links

#: The resolution of the shop's times.
TICK = dt.timedelta(microseconds=1)


def _sweep(campaigns: Column) -> Column:
    """The periods between neighbouring starts and ends in which at least one campaign runs."""
    edges = F.array_sort(F.array_distinct(F.flatten(F.transform(campaigns, lambda d: F.array(d["start_at"], d["end_at"] + F.lit(TICK))))))
    running = lambda at: F.filter(campaigns, lambda d: (d["start_at"] <= at) & (d["end_at"] >= at))
    # Bound as elements of arrays, so that edges and running campaigns are worked out once.
    periods = F.flatten(F.transform(F.array(edges), lambda e: F.transform(
        F.sequence(F.lit(1), F.size(e) - 1), lambda i: F.struct(F.get(e, i - 1).alias("from_at"), (F.get(e, i) - F.lit(TICK)).alias("to_at"))
    )))
    with_running = F.transform(periods, lambda p: F.struct(p["from_at"].alias("from_at"), p["to_at"].alias("to_at"), running(p["from_at"]).alias("running")))
    return F.filter(with_running, lambda p: F.size(p["running"]) > 0)


def discount_calendar(products: DataFrame, product_links: DataFrame, promotions: DataFrame) -> DataFrame:
    """For every product the periods in which the same discounts are in force, both ends included.

    Columns: ``product_id, from_at, to_at, discounts, discount_ids,
    best_percent``.  Periods end whenever a discount starts or ends, so they
    never overlap.  Discounts without a start or an end, or that end before they
    start, are never in force; ``is_active`` is ignored, as at checkout.

    Many products share their discounts, so each set of discounts is worked out
    once.  A set is no larger than the list of campaigns.
    """
    campaigns = (
        promotions.where((F.col("kind") == "discount") & (F.col("start_at") <= F.col("end_at")))
        .select(F.col("id").alias("discount_id"), "start_at", "end_at", F.coalesce("percent_discount", F.lit(0.0)).alias("percent"))
        .dropDuplicates(["discount_id"])
    )
    linked = links(product_links, "discount").select("product_id", F.col("ref_id").alias("discount_id")).distinct()
    sets = (
        linked.join(campaigns, "discount_id")
        .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        .groupBy("product_id")
        .agg(F.array_sort(F.collect_list(F.struct("discount_id", "start_at", "end_at", "percent"))).alias("campaigns"))
    )
    periods = sets.select("campaigns").distinct().select("campaigns", F.inline(_sweep(F.col("campaigns"))))
    return sets.join(periods, "campaigns").select(
        "product_id",
        "from_at",
        "to_at",
        F.size("running").alias("discounts"),
        F.col("running.discount_id").alias("discount_ids"),
        F.array_max("running.percent").alias("best_percent"),
    )
