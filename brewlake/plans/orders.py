"""Ready-to-run order views and audits over a folder of shop extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.operators import orders
from brewlake.sources.tables import Shop


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return orders.order_history(s.shop_orders, s.order_items, s.products, s.product_img, s.lookups, page_size=4)


def order_history_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return orders.order_history_views(s.shop_orders, s.order_items, s.products, s.product_img, s.lookups, page_size=4)


def fan_out_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return orders.fan_out_refunds(s.shop_orders, s.order_items)


def order_history_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return orders.order_history_count(s.users, s.shop_orders, page_size=4)


def order_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return orders.order_header(s.shop_orders, s.lookups)


def order_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return orders.order_detail(s.order_items, s.products, s.product_img, s.lookups)


def admin_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return orders.admin_orders(s.shop_orders, s.order_items, s.lookups, page_size=10)


def admin_orders_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.admin_orders_count(Shop(spark, tables_dir).shop_orders, page_size=10)


def page_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_page_summary(Shop(spark, tables_dir).shop_orders, page_size=10)


def order_total_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return orders.order_total_audit(s.shop_orders, s.order_items, s.lookups)


def price_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return orders.price_drift_audit(s.order_items, s.products)


def duplicate_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.duplicate_invoices(Shop(spark, tables_dir).shop_orders)
