"""Approximate and top-k order statistics per month.

* Distinct buyers use HyperLogLog sketches that merge map-side and grow with
  what they hold: most products have few buyers a month, and a best-seller's
  month still costs one small sketch per task, never a set of its buyers.
* Order-value quantiles use the Greenwald-Khanna sketch behind
  ``percentile_approx``; every answer is a stored total.
* Heavy hitters count lines per (month, product) with a combinable count,
  which is exact and small, then keep the top ``k`` per month with a window
  group limit applied before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions import paging
from brewlake.operators.reports import month_text


def _dated_lines(order_items: DataFrame, shop_orders: DataFrame, need_user: bool) -> DataFrame:
    orders = shop_orders.where(F.col("order_date").isNotNull())
    if need_user:
        orders = orders.where(F.col("users_id").isNotNull())
    return order_items.where(F.col("product_id").isNotNull()).join(
        orders.select(F.col("id").alias("order_id"), "users_id", month_text(F.col("order_date")).alias("month")),
        "order_id",
    )


def approx_distinct_buyers(order_items: DataFrame, shop_orders: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct buyers per product and month (relative standard deviation ``rsd``)."""
    # 2^k registers estimate with a relative standard deviation of about 1.04 / sqrt(2^k).
    k = math.ceil(2 * math.log2(1.04 / rsd))
    return (
        _dated_lines(order_items, shop_orders, need_user=True)
        .groupBy("product_id", "month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("users_id", k)).alias("buyers"))
    )


def approx_order_value_quantiles(shop_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of stored order totals per month (rank error about 1/accuracy)."""
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (
        shop_orders.where(F.col("order_date").isNotNull() & F.col("total").isNotNull())
        .groupBy(month_text(F.col("order_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "month",
            "orders",
            F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
        )
    )


def heavy_hitter_products(order_items: DataFrame, shop_orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products on most order lines in each month."""
    counts = (
        _dated_lines(order_items, shop_orders, need_user=False)
        .groupBy("month", "product_id")
        .agg(F.count(F.lit(1)).alias("lines_estimate"))
    )
    top = paging.group_position(counts, ["month"], [F.col("lines_estimate").desc(), F.col("product_id").asc()], "_r")
    return top.where(F.col("_r") <= k).select("month", "product_id", "lines_estimate")
