"""Order views and audits: history, header, detail, admin list, totals checks.

Order lines are the largest table and the best-selling product sits on about a
tenth of them.  Every view here therefore reduces lines to one row per order
(or per order and group) before joining them to anything keyed by user, and
joins lines to products only through per-product aggregates (one row per
product), which Spark broadcasts once they are measured small and otherwise
splits when one product's partition is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions import paging
from brewlake.sources.tables import lookup

IN_PROGRESS = 3


def status_names(lookups: DataFrame) -> DataFrame:
    return lookup(lookups, "status", "status", "shipping_id")


def smallest_image(product_img: DataFrame) -> DataFrame:
    """Smallest non-NULL image URL per product (code-point order)."""
    return product_img.where(F.col("image").isNotNull()).groupBy("product_id").agg(F.min("image").alias("image"))


def latest_month(shop_orders: DataFrame) -> DataFrame:
    """Per user: month number (1-12) of their latest dated order, any status."""
    return (
        shop_orders.where(F.col("users_id").isNotNull())
        .groupBy("users_id")
        .agg(F.month(F.max("order_date")).alias("m"))
    )


def _history_orders(shop_orders: DataFrame) -> DataFrame:
    """Orders the default history filter selects: in progress, in the month of the user's latest order."""
    return (
        shop_orders.where(F.col("shipping_id") == IN_PROGRESS)
        .join(latest_month(shop_orders), "users_id")
        .where(F.month("order_date") == F.col("m"))
    )


HISTORY = ["users_id", "order_id", "invoice", "order_date", "total", "status", "image", "position", "page"]


def _history_rows(
    chosen: DataFrame, order_items: DataFrame, products: DataFrame, product_img: DataFrame, lookups: DataFrame
) -> DataFrame:
    """The chosen orders that have a line whose product exists, as the history shows them.

    The image is the smallest image URL over those products.
    """
    chosen = chosen.select("id", "users_id", "shipping_id", F.month("order_date").alias("month"), "invoice", "order_date", "total")
    lines = (
        order_items.select("order_id", "product_id")
        .join(chosen.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        .join(smallest_image(product_img), "product_id", "left")
        .groupBy(F.col("order_id").alias("id"))
        .agg(F.coalesce(F.min("image"), F.lit("")).alias("image"))
    )
    return (
        chosen.join(lines, "id")
        .join(status_names(lookups), "shipping_id", "left")
        .withColumnRenamed("id", "order_id")
        .withColumn("total", F.coalesce("total", F.lit(0).cast("decimal(10,2)")))
    )


def _newest_first() -> list[Column]:
    return [F.desc_nulls_first("order_date"), F.asc("order_id")]


def order_history(
    shop_orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    product_img: DataFrame,
    lookups: DataFrame,
    page_size: int = 4,
) -> DataFrame:
    """Every user's default order-history page set, newest first."""
    rows = _history_rows(_history_orders(shop_orders), order_items, products, product_img, lookups)
    ranked = paging.spread_position(rows, ["users_id"], _newest_first())
    return paging.with_page(ranked, page_size).select(*HISTORY)


def order_history_views(
    shop_orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    product_img: DataFrame,
    lookups: DataFrame,
    page_size: int = 4,
) -> DataFrame:
    """Every order-history view a user can choose: one month number and one status, newest first.

    ``total_items`` counts all orders of the view, also those without a line
    to show, as the shop's page count does.
    """
    view = ["users_id", "month", "shipping_id"]
    dated = shop_orders.where(F.col("users_id").isNotNull() & F.col("order_date").isNotNull()).withColumn(
        "month", F.month("order_date")
    )
    chosen = dated.join(status_names(lookups).select("shipping_id"), "shipping_id", "left_semi")
    rows = _history_rows(chosen, order_items, products, product_img, lookups)
    ranked = paging.with_page(paging.spread_position(rows, view, _newest_first()), page_size)
    totals = chosen.groupBy(*view).agg(F.count(F.lit(1)).alias("total_items"))
    return ranked.join(totals, view).select(
        "order_id", "users_id", "month", "shipping_id", *HISTORY[2:], "total_items",
        paging.total_pages(F.col("total_items"), page_size).alias("total_page"),
    )


def fan_out_refunds(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders that charged one cart line more than once, and what their customers may be owed.

    A cart holds equal lines once, so further copies of a line in an order
    were charged by mistake, one per discount link of the product; their
    discounts may differ.  Of each set of copies the cheapest is due.  Orders
    that paid tax get it back on the overcharge.
    """
    def given(name: str) -> Column:
        return F.when(F.col(name) != 0, F.col(name)).alias(name)

    copies = (
        order_items.where(F.col("product_id").isNotNull() & F.col("subtotal").isNotNull())
        .groupBy("order_id", "product_id", given("variant_id"), given("size_id"), "qty", "base_price")
        .agg(F.count(F.lit(1)).alias("n"), (F.sum("subtotal") - F.min("subtotal")).alias("over"))
        .where(F.col("n") > 1)
        .groupBy("order_id")
        .agg(F.sum(F.col("n") - 1).alias("extra_lines"), F.sum("over").cast("decimal(20,2)").alias("overcharge"))
    )
    refund = F.when(F.col("tax") > 0, F.round(F.col("overcharge") * F.lit("1.10").cast("decimal(3,2)"), 2)).otherwise(
        F.col("overcharge")
    )
    orders = shop_orders.select(F.col("id").alias("order_id"), "users_id", "invoice", "tax")
    return orders.join(copies, "order_id").select(
        "order_id", "users_id", "invoice", "extra_lines", "overcharge", refund.cast("decimal(22,2)").alias("refund")
    )


def order_history_count(users: DataFrame, shop_orders: DataFrame, page_size: int = 4) -> DataFrame:
    """Per user: orders the default history filter selects, with or without lines."""
    counts = _history_orders(shop_orders).groupBy("users_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        users.select(F.col("id").alias("users_id"))
        .join(counts, "users_id", "left")
        .select("users_id", F.coalesce("n", F.lit(0)).cast("long").alias("total_items"))
        .withColumn("total_page", paging.total_pages(F.col("total_items"), page_size))
    )


def order_header(shop_orders: DataFrame, lookups: DataFrame) -> DataFrame:
    """Header of every order whose status, payment and method all exist."""
    return (
        shop_orders.join(status_names(lookups), "shipping_id")
        .join(lookup(lookups, "payment", "payment", "payment_id"), "payment_id")
        .join(lookup(lookups, "method", "method", "method_id"), "method_id")
        .select(
            "id", "invoice", "customer_name", "customer_phone", "customer_address", "order_date",
            "status", "payment", "method", "total",
        )
    )


def order_detail(order_items: DataFrame, products: DataFrame, product_img: DataFrame, lookups: DataFrame) -> DataFrame:
    """Item groups of every order as the detail page shows them.

    Lines merge when name, variant, size, qty, discount price and percent and
    today's price agree; quantities are not added.
    """
    dash = F.lit("-")
    lines = (
        order_items.join(products.select(F.col("id").alias("product_id"), "name", F.col("price").alias("today")), "product_id")
        .join(lookup(lookups, "variant", "variant_name", "variant_id"), "variant_id", "left")
        .join(lookup(lookups, "size", "size_name", "size_id"), "size_id", "left")
        .join(smallest_image(product_img), "product_id", "left")
    )
    return (
        lines.select(
            "order_id",
            "name",
            F.coalesce("variant_name", dash).alias("variant"),
            F.coalesce("size_name", dash).alias("size"),
            "qty",
            "discount_price",
            "discount_percent",
            F.coalesce("today", "discount_price").alias("price"),
            "image",
        )
        .groupBy("order_id", "name", "variant", "size", "qty", "discount_price", "discount_percent", "price")
        .agg(F.coalesce(F.min("image"), F.lit("")).alias("image"))
    )


def items_total(order_items: DataFrame) -> DataFrame:
    """Sum of line subtotals per order: ``(order_id, items_total)``."""
    return order_items.groupBy("order_id").agg(F.sum("subtotal").alias("items_total"))


def admin_orders(shop_orders: DataFrame, order_items: DataFrame, lookups: DataFrame, page_size: int = 10) -> DataFrame:
    """Every order for the admin list: date, status, item subtotal sum, invoice; newest first."""
    rows = (
        shop_orders.join(items_total(order_items).withColumnRenamed("order_id", "id"), "id", "left")
        .join(status_names(lookups), "shipping_id", "left")
        .select(
            "id",
            "order_date",
            "status",
            F.coalesce("items_total", F.lit(0)).cast("decimal(20,2)").alias("total"),
            "invoice",
        )
    )
    ranked = paging.global_position(rows, [F.col("order_date").desc_nulls_first(), F.col("id").asc()])
    return paging.with_page(ranked, page_size)


def admin_orders_count(shop_orders: DataFrame, page_size: int = 10) -> DataFrame:
    return paging.count_summary(shop_orders, page_size)


def order_page_summary(shop_orders: DataFrame, page_size: int = 10) -> DataFrame:
    """Paging summary of every page of the admin order list."""
    return paging.page_summary(shop_orders, page_size)


def method_fees(lookups: DataFrame) -> DataFrame:
    """``(method_id, fee)``: each fulfilment method's extra charge."""
    return (
        lookups.where(F.col("kind") == "method")
        .select(F.col("id").alias("method_id"), F.col("additional_price").alias("fee"))
        .dropDuplicates(["method_id"])
    )


def order_total_audit(shop_orders: DataFrame, order_items: DataFrame, lookups: DataFrame) -> DataFrame:
    """Orders whose stored total differs from item subtotals + stored tax + method fee."""
    zero = F.lit(0).cast("decimal(10,2)")
    checked = (
        shop_orders.where(F.col("total").isNotNull())
        .join(items_total(order_items).withColumnRenamed("order_id", "id"), "id", "left")
        .join(method_fees(lookups), "method_id", "left")
        .select(
            F.col("id").alias("order_id"),
            "total",
            F.coalesce("items_total", F.lit(0)).cast("decimal(20,2)").alias("items_total"),
            F.coalesce("tax", zero).alias("tax"),
            F.coalesce("fee", zero).alias("fee"),
        )
    )
    expected = F.col("items_total") + F.col("tax") + F.col("fee")
    return checked.where(F.col("total") != expected).withColumn(
        "difference", (F.col("total") - expected).cast("decimal(22,2)")
    )


def price_drift_audit(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: sizeless lines charged a base price other than today's price."""
    differs: Column = ~F.col("base_price").eqNullSafe(F.col("current_price")) | F.col("base_price").isNull() | F.col(
        "current_price"
    ).isNull()
    per_product = (
        order_items.where(F.col("size_id").isNull())
        .groupBy("product_id", "base_price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_product.join(products.select(F.col("id").alias("product_id"), F.col("price").alias("current_price")), "product_id")
        .groupBy("product_id", "current_price")
        .agg(
            F.sum("n").cast("long").alias("lines"),
            F.sum(F.when(differs, F.col("n")).otherwise(0)).cast("long").alias("differing"),
            F.min("base_price").alias("min_base"),
            F.max("base_price").alias("max_base"),
        )
    )


def duplicate_invoices(shop_orders: DataFrame) -> DataFrame:
    """Invoice numbers held by more than one order."""
    return (
        shop_orders.where(F.col("invoice").isNotNull())
        .groupBy("invoice")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sort_array(F.collect_list("id")).alias("order_ids"),
            F.count_distinct("users_id").alias("users"),
        )
        .where(F.col("orders") > 1)
    )
