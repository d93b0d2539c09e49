"""Exports: the catalog as nested JSON cards, orders with nested items, the user directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.operators.catalog import product_cards
from brewlake.operators.orders import status_names
from brewlake.operators.users import user_directory
from brewlake.sources.sinks import write_json

ITEM_FIELDS = ["product_id", "variant_id", "size_id", "qty", "subtotal", "base_price", "discount_price", "discount_percent"]


def catalog_export(
    products: DataFrame, product_img: DataFrame, product_links: DataFrame, lookups: DataFrame, folder: str
) -> DataFrame:
    """Write every product card as JSON lines to ``folder``; return the written cards."""
    return write_json(product_cards(products, product_img, product_links, lookups), folder)


def orders_with_items(shop_orders: DataFrame, order_items: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every order with its lines nested (sorted by line id; [] without lines) and its month."""
    nested = order_items.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("id").alias("_id"), *ITEM_FIELDS))).alias("_items")
    )
    items = F.transform(F.col("_items"), lambda x: F.struct(*[x.getField(f).alias(f) for f in ITEM_FIELDS]))
    empty = F.array().cast(
        "array<struct<product_id:bigint,variant_id:bigint,size_id:bigint,qty:int,subtotal:decimal(10,2),"
        "base_price:decimal(10,2),discount_price:decimal(10,2),discount_percent:decimal(5,2)>>"
    )
    return (
        shop_orders.join(nested.withColumnRenamed("order_id", "id"), "id", "left")
        .join(status_names(lookups), "shipping_id", "left")
        .select(
            F.col("id").alias("order_id"),
            "users_id",
            "order_date",
            F.date_format("order_date", "yyyy-MM").alias("month"),
            "status",
            "total",
            "tax",
            "invoice",
            F.coalesce(items, empty).alias("items"),
        )
    )


def order_export(shop_orders: DataFrame, order_items: DataFrame, lookups: DataFrame, folder: str) -> DataFrame:
    """Write every order with nested items as JSON partitioned by order month; return the written rows."""
    return write_json(orders_with_items(shop_orders, order_items, lookups), folder, partition_by=["month"])


def user_export(users: DataFrame, profile: DataFrame, folder: str) -> DataFrame:
    """Write the user directory (no password) as JSON; return the written rows."""
    return write_json(user_directory(users, profile), folder)
