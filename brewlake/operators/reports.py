"""Sales, customer and load reports from stored orders and order lines.

All reports aggregate partially on the map side before any shuffle (Spark's
hash aggregation does this for sums, counts, min and max), so the
best-selling product or the busiest user costs no more than any other key.
Shares and rolling sums are computed on the already aggregated, small
tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions import paging
from brewlake.functions.timeutil import micros_between, ntz
from brewlake.operators.orders import method_fees, status_names
from brewlake.sources.tables import lookup


#: Order lines that one task counts, which bounds its memory however many there are.
TASK_LINES = 200_000


def month_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def dated_lines(order_items: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Order lines with a product whose order exists and is dated, with ``order_date`` and ``month``."""
    orders = shop_orders.where(F.col("order_date").isNotNull()).select(F.col("id").alias("order_id"), "order_date")
    return (
        order_items.where(F.col("product_id").isNotNull())
        .join(orders, "order_id")
        .withColumn("month", month_text(F.col("order_date")))
    )


def sales_by_product_month(order_items: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Units, lines, orders and revenue per product and calendar month.

    An order counts at its first line of each product.  These lines are found
    by sorting, which needs far less memory than a table of all orders of each
    product.
    """
    same = Window.partitionBy("order_id", "product_id", "month").orderBy("qty")
    lines = order_items.where(F.col("order_id").isNotNull()).select("order_id", "product_id", "qty", "subtotal", "base_price")
    spread = lines.repartition(order_items.count() // TASK_LINES + 1, "order_id")
    return (
        dated_lines(spread, shop_orders)
        .drop("order_date")
        .withColumn("first", F.row_number().over(same) == 1)
        .groupBy("product_id", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("first").alias("orders"),
            F.sum("qty").cast("long").alias("units"),
            F.sum("subtotal").cast("decimal(20,2)").alias("revenue"),
            F.sum(F.col("base_price") * F.col("qty")).cast("decimal(22,2)").alias("gross"),
        )
        .withColumn("discount", (F.col("gross") - F.col("revenue")).cast("decimal(23,2)"))
    )


def sales_by_category_month(
    order_items: DataFrame, shop_orders: DataFrame, products: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Revenue and units per category and month, with the category's share of the month."""
    per_product = (
        dated_lines(order_items, shop_orders)
        .groupBy("product_id", "month")
        .agg(F.sum("qty").alias("units"), F.sum("subtotal").alias("revenue"))
    )
    per_cat = (
        per_product.join(products.select(F.col("id").alias("product_id"), "category_id"), "product_id")
        .groupBy("category_id", "month")
        .agg(F.sum("units").cast("long").alias("units"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
        .join(lookup(lookups, "category", "category", "category_id"), "category_id", "left")
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    share = F.when(month_total != 0, F.col("revenue").cast("double") / month_total.cast("double"))
    return per_cat.select("category_id", "month", "category", "units", "revenue", share.alias("share"))


def discount_effectiveness(
    promotions: DataFrame, product_links: DataFrame, order_items: DataFrame, shop_orders: DataFrame
) -> DataFrame:
    """Per discount campaign: stored lines of linked products inside and outside its period."""
    campaigns = (
        promotions.where((F.col("kind") == "discount") & F.col("start_at").isNotNull() & F.col("end_at").isNotNull())
        .select(F.col("id").alias("discount_id"), "start_at", "end_at")
        .dropDuplicates(["discount_id"])
    )
    linked = (
        product_links.where(F.col("kind") == "discount")
        .select("product_id", F.col("ref_id").alias("discount_id"))
        .distinct()
        .join(campaigns, "discount_id")
    )
    orders = shop_orders.where(F.col("order_date").isNotNull()).select(F.col("id").alias("order_id"), "order_date")
    lines = order_items.join(orders, "order_id").join(linked, "product_id")
    return (
        lines.withColumn("in_period", (F.col("start_at") <= F.col("order_date")) & (F.col("order_date") <= F.col("end_at")))
        .groupBy("discount_id", "in_period")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("qty").cast("long").alias("units"),
            F.sum("subtotal").cast("decimal(20,2)").alias("revenue"),
            F.count(F.when(F.col("discount_percent") > 0, 1)).alias("discounted_lines"),
            F.sum((F.col("base_price") - F.col("discount_price")) * F.col("qty")).cast("decimal(24,2)").alias("given"),
        )
    )


def customer_value(users: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Lifetime order count, spend and activity dates for every user."""
    per_user = shop_orders.groupBy("users_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce("total", F.lit(0).cast("decimal(10,2)"))).alias("spend"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count(F.when(F.col("shipping_id") == 1, 1)).alias("done_orders"),
    )
    out = users.select(F.col("id").alias("user_id")).join(
        per_user.withColumnRenamed("users_id", "user_id"), "user_id", "left"
    )
    orders = F.coalesce("orders", F.lit(0)).cast("long")
    spend = F.coalesce("spend", F.lit(0)).cast("decimal(20,2)")
    return out.select(
        "user_id",
        orders.alias("orders"),
        spend.alias("spend"),
        "first_order",
        "last_order",
        F.coalesce("done_orders", F.lit(0)).cast("long").alias("done_orders"),
        F.when(orders > 0, spend.cast("double") / orders).alias("avg_spend"),
    )


def status_funnel_monthly(shop_orders: DataFrame, lookups: DataFrame) -> DataFrame:
    """Orders per status per month, with the status's share of the month."""
    per = (
        shop_orders.where(F.col("order_date").isNotNull())
        .groupBy(month_text(F.col("order_date")).alias("month"), "shipping_id")
        .agg(F.count(F.lit(1)).alias("orders"))
        .join(status_names(lookups), "shipping_id", "left")
    )
    share = F.col("orders") / F.sum("orders").over(Window.partitionBy("month"))
    return per.select("month", "shipping_id", "status", "orders", share.cast("double").alias("share"))


def payment_method_mix(shop_orders: DataFrame, lookups: DataFrame) -> DataFrame:
    """Orders, stored revenue and method fees per month, payment type and fulfilment method."""
    fees = method_fees(lookups)
    per = (
        shop_orders.where(F.col("order_date").isNotNull())
        .groupBy(month_text(F.col("order_date")).alias("month"), "payment_id", "method_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.coalesce("total", F.lit(0).cast("decimal(10,2)"))).cast("decimal(20,2)").alias("revenue"),
        )
    )
    return (
        per.join(fees, "method_id", "left")
        .join(lookup(lookups, "payment", "payment", "payment_id"), "payment_id", "left")
        .join(lookup(lookups, "method", "method", "method_id"), "method_id", "left")
        .select(
            "month", "payment_id", "method_id", "payment", "method", "orders", "revenue",
            (F.coalesce("fee", F.lit(0)) * F.col("orders")).cast("decimal(20,2)").alias("fees"),
        )
    )


def daily_revenue_rolling(shop_orders: DataFrame) -> DataFrame:
    """Daily orders and revenue with trailing 7- and 28-day sums over calendar days.

    The daily table has one row per calendar day, so its size follows the
    span of dates, not the number of orders; the gap-filling calendar and the
    range windows run on that small table.
    """
    daily = (
        shop_orders.where(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.coalesce("total", F.lit(0).cast("decimal(10,2)"))).cast("decimal(20,2)").alias("revenue"),
        )
    )
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    filled = calendar.join(daily, "day", "left").select(
        "day",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.unix_date("day").alias("_d"),
    )
    w7 = Window.orderBy("_d").rangeBetween(-6, 0)
    w28 = Window.orderBy("_d").rangeBetween(-27, 0)
    return filled.select(
        "day",
        "orders",
        "revenue",
        F.sum("orders").over(w7).cast("long").alias("orders_7d"),
        F.sum("revenue").over(w7).cast("decimal(22,2)").alias("revenue_7d"),
        F.sum("revenue").over(w28).cast("decimal(22,2)").alias("revenue_28d"),
    )


def hourly_order_load(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders, lines and units by weekday (1 = Monday) and hour of day."""
    per_order = order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("qty").alias("n_units"))
    return (
        shop_orders.where(F.col("order_date").isNotNull())
        .select(F.col("id").alias("order_id"), "order_date")
        .join(per_order, "order_id", "left")
        .groupBy(
            (F.weekday("order_date") + 1).cast("int").alias("weekday"),
            F.hour("order_date").cast("int").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("lines"),
            F.coalesce(F.sum("n_units"), F.lit(0)).cast("long").alias("units"),
        )
        .withColumn("avg_lines", F.col("lines") / F.col("orders"))
    )


def top_products_per_category(order_items: DataFrame, products: DataFrame, lookups: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by units in each category over all time.

    The ranking window keeps ``k`` rows per category with a map-side group
    limit, so a category holding a large share of products is cut down before
    its shuffle.
    """
    per_product = order_items.groupBy("product_id").agg(
        F.sum("qty").cast("long").alias("units"), F.sum("subtotal").cast("decimal(20,2)").alias("revenue")
    )
    rows = per_product.join(
        products.select(F.col("id").alias("product_id"), "name", "category_id"), "product_id"
    )
    ranked = paging.group_position(rows, ["category_id"], [F.col("units").desc(), F.col("product_id").asc()], "rank")
    return (
        ranked.where(F.col("rank") <= k)
        .join(lookup(lookups, "category", "category", "category_id"), "category_id", "left")
        .select("category_id", "category", F.col("rank").cast("int").alias("rank"), "product_id", "name", "units", "revenue")
    )


def cohort_retention(shop_orders: DataFrame) -> DataFrame:
    """Monthly cohorts by first order month and the users active in each later month."""
    active = (
        shop_orders.where(F.col("users_id").isNotNull() & F.col("order_date").isNotNull())
        .select("users_id", F.trunc(F.to_date("order_date"), "month").alias("m"))
        .distinct()
    )
    first = active.groupBy("users_id").agg(F.min("m").alias("c"))
    joined = active.join(first, "users_id")
    sizes = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        joined.groupBy("c", F.months_between("m", "c").cast("int").alias("age"))
        .agg(F.count(F.lit(1)).alias("active"))
        .join(sizes, "c")
        .select(
            month_text(F.col("c")).alias("cohort"),
            "age",
            "active",
            "cohort_size",
            (F.col("active") / F.col("cohort_size")).cast("double").alias("rate"),
        )
    )


def _score(rank: Column, n: Column) -> Column:
    return (F.lit(5) - F.floor((rank - 1) * 5 / n)).cast("int")


def rfm_segments(shop_orders: DataFrame, as_of: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Recency, frequency and spend scores 1-5 for every ordering user.

    Each measure is ranked over all users with a distributed global position
    (ties by user id), then cut into fifths by rank.
    """
    per_user = (
        shop_orders.where(F.col("users_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(F.col("users_id").alias("user_id"))
        .agg(
            F.max("order_date").alias("latest"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum(F.coalesce("total", F.lit(0).cast("decimal(10,2)"))).cast("decimal(20,2)").alias("monetary"),
        )
    )
    micros = micros_between(F.col("latest"), ntz(as_of))
    per_user = per_user.withColumn("recency_days", F.floor(micros / F.lit(86_400_000_000)).cast("int")).drop("latest")
    r = paging.global_position(per_user, [F.col("recency_days").asc(), F.col("user_id").asc()], "r_rank")
    f = paging.global_position(r.select("user_id", "frequency"), [F.col("frequency").desc(), F.col("user_id").asc()], "f_rank")
    m = paging.global_position(r.select("user_id", "monetary"), [F.col("monetary").desc(), F.col("user_id").asc()], "m_rank")
    # The user count is one number; it is taken to the driver and used as a literal.
    n = F.lit(r.count())
    scored = r.join(f.select("user_id", "f_rank"), "user_id").join(m.select("user_id", "m_rank"), "user_id")
    out = scored.select(
        "user_id",
        "recency_days",
        "frequency",
        "monetary",
        _score(F.col("r_rank"), n).alias("r_score"),
        _score(F.col("f_rank"), n).alias("f_score"),
        _score(F.col("m_rank"), n).alias("m_score"),
    )
    return out.withColumn("segment", F.concat_ws("", "r_score", "f_score", "m_score"))


def stock_demand_gap(
    products: DataFrame,
    order_items: DataFrame,
    shop_orders: DataFrame,
    start: dt.datetime = dt.datetime(2025, 12, 1),
    end: dt.datetime = dt.datetime(2026, 1, 1),
) -> DataFrame:
    """Products whose units ordered in ``[start, end)`` exceed their stock on hand."""
    orders = shop_orders.where(
        (F.col("order_date") >= F.lit(start).cast("timestamp_ntz")) & (F.col("order_date") < F.lit(end).cast("timestamp_ntz"))
    ).select(F.col("id").alias("order_id"))
    units = order_items.join(orders, "order_id").groupBy("product_id").agg(F.sum("qty").alias("u"))
    stock0 = F.coalesce(F.col("stock"), F.lit(0))
    return (
        products.select(F.col("id").alias("product_id"), "name", "stock")
        .join(units, "product_id", "left")
        .withColumn("units", F.coalesce("u", F.lit(0)).cast("long"))
        .where(F.col("units") > stock0)
        .select("product_id", "name", "stock", "units", (F.col("units") - stock0).cast("long").alias("gap"))
    )
