"""Demand forecasts: how many units of each product the next month will need.

Sales are first reduced to one row per product holding its units of each past
month, so the regression learns from products, however many lines they sold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.storage import materialize
from brewlake.functions.timeutil import ntz

SPANS = (3, 6, 12)
LEARNT_MONTHS = 6


def monthly_units(products: DataFrame, order_items: DataFrame, shop_orders: DataFrame, month: dt.datetime) -> DataFrame:
    """``(product_id, stock, units)``: units sold in each month before ``month``, the latest month first.

    Every product has ``LEARNT_MONTHS + max(SPANS)`` months, 0 where it sold nothing.
    """
    months = LEARNT_MONTHS + max(SPANS)
    number = F.year("order_date") * 12 + F.month("order_date")
    orders = shop_orders.where(F.col("order_date") < ntz(month)).select(
        F.col("id").alias("order_id"), (F.lit(month.year * 12 + month.month) - number).alias("age")
    )
    sold = (
        order_items.where(F.col("product_id").isNotNull())
        .join(orders.where(F.col("age") <= months), "order_id")
        .groupBy("product_id")
        .agg(*[F.sum(F.when(F.col("age") == a, F.col("qty"))).alias(f"m{a}") for a in range(1, months + 1)])
    )
    units = F.array(*[F.coalesce(f"m{a}", F.lit(0)).cast("double") for a in range(1, months + 1)])
    return products.select(F.col("id").alias("product_id"), "stock").join(sold, "product_id", "left").select(
        "product_id", "stock", units.alias("units")
    )


def _means(units: Column, first: Column) -> list[Column]:
    """Mean monthly units over each span of months from place ``first`` (1 is the latest month)."""
    def mean(span: int) -> Column:
        return F.aggregate(F.slice(units, first, span), F.lit(0.0), lambda total, u: total + u) / span

    return [mean(span).alias(f"mean_{span}") for span in SPANS]


def demand_forecast(
    products: DataFrame, order_items: DataFrame, shop_orders: DataFrame, month: dt.datetime = dt.datetime(2025, 12, 1)
) -> DataFrame:
    """Units each product is expected to sell in ``month``, and how far its stock falls short.

    A linear regression learns from each of the last ``LEARNT_MONTHS`` months
    how a month's units follow from the mean units of the 3, 6 and 12 months
    before it.  Only orders before ``month`` are used.
    """
    history = materialize(monthly_units(products, order_items, shop_orders, month))
    places = F.sequence(F.lit(1), F.lit(LEARNT_MONTHS))
    learnt = history.select("units", F.explode(places).alias("place")).select(
        F.get("units", F.col("place") - 1).alias("label"), *_means(F.col("units"), F.col("place") + 1)
    )
    now = history.select("product_id", "stock", *_means(F.col("units"), F.lit(1)))
    if history.isEmpty():
        forecast = now.withColumn("prediction", F.lit(0.0))
    else:
        features = VectorAssembler(inputCols=[f"mean_{span}" for span in SPANS], outputCol="features")
        forecast = LinearRegression().fit(features.transform(learnt)).transform(features.transform(now))
    expected = F.greatest(F.col("prediction"), F.lit(0.0))
    short = F.greatest(expected - F.coalesce("stock", F.lit(0)), F.lit(0.0))
    return forecast.select("product_id", "stock", expected.alias("forecast_units"), short.alias("shortfall"))
