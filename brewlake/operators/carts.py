"""Cart views: cart lines with names and prices, line counts, abandoned carts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.sources.tables import links, lookup


def size_prices(product_links: DataFrame) -> DataFrame:
    """Price of each ``(product_id, size_id)``: the lowest-id size link's price."""
    return (
        links(product_links, "size")
        .groupBy("product_id", F.col("ref_id").alias("size_id"))
        .agg(F.min_by("price", "id").alias("size_price"))
    )


def cart_view(
    cart: DataFrame,
    cart_items: DataFrame,
    products: DataFrame,
    product_links: DataFrame,
    product_img: DataFrame,
    lookups: DataFrame,
) -> DataFrame:
    """Every cart line with product, variant and size names, undiscounted unit price, one image and subtotal."""
    carts = cart.select(F.col("id").alias("cart_id"), "user_id").dropDuplicates(["cart_id"])
    prods = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), F.col("price").alias("base"))
    first_img = product_img.groupBy("product_id").agg(F.min_by("image", "id").alias("image"))
    rows = (
        cart_items.join(carts, "cart_id")
        .join(prods, "product_id")
        .join(lookup(lookups, "variant", "variant_name", "variant_id"), "variant_id", "left")
        .join(lookup(lookups, "size", "size_name", "size_id"), "size_id", "left")
        .join(size_prices(product_links), ["product_id", "size_id"], "left")
        .join(first_img, "product_id", "left")
    )
    price = F.coalesce("size_price", "base")
    return rows.select(
        F.col("id").alias("cart_item_id"),
        "user_id",
        "product_id",
        "product_name",
        F.coalesce("variant_name", F.lit("")).alias("variant"),
        F.coalesce("size_name", F.lit("")).alias("size"),
        price.alias("price"),
        "qty",
        "image",
        (price * F.col("qty")).cast("decimal(21,2)").alias("subtotal"),
    )


def cart_item_counts(cart: DataFrame, cart_items: DataFrame) -> DataFrame:
    """Cart lines per user who has a cart (0 when the carts are empty)."""
    per_cart = cart_items.groupBy("cart_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        cart.select(F.col("id").alias("cart_id"), "user_id")
        .dropDuplicates(["cart_id"])
        .join(per_cart, "cart_id", "left")
        .groupBy("user_id")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines"))
    )


def abandoned_carts(
    cart: DataFrame,
    cart_items: DataFrame,
    shop_orders: DataFrame,
    products: DataFrame,
    product_links: DataFrame,
    cutoff: dt.datetime = dt.datetime(2025, 12, 1),
) -> DataFrame:
    """Carts untouched since before ``cutoff`` whose owner ordered nothing after the last touch."""
    carts = cart.select(F.col("id").alias("cart_id"), "user_id").dropDuplicates(["cart_id"])
    # A line adds its cart-view subtotal only when its product exists.
    prods = products.select(F.col("id").alias("product_id"), F.col("price").alias("base"), F.lit(True).alias("_known"))
    priced = (
        cart_items.join(prods, "product_id", "left")
        .join(size_prices(product_links), ["product_id", "size_id"], "left")
        .withColumn("value", F.when(F.col("_known"), F.coalesce("size_price", "base") * F.col("qty")))
    )
    per_cart = priced.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("long").alias("units"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(30,2)").alias("value"),
        F.max("updated_at").alias("last_activity"),
    )
    last_order = shop_orders.where(F.col("users_id").isNotNull()).groupBy(F.col("users_id").alias("user_id")).agg(
        F.max("order_date").alias("last_order")
    )
    return (
        per_cart.join(carts, "cart_id")
        .where(F.col("last_activity") < F.lit(cutoff).cast("timestamp_ntz"))
        .join(last_order, "user_id", "left")
        .where(F.col("last_order").isNull() | (F.col("last_order") <= F.col("last_activity")))
        .select("cart_id", "user_id", "lines", "units", "value", "last_activity")
    )
