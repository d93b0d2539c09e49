"""Ready-to-run sales, customer and load reports over a folder of shop extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.operators import reports
from brewlake.sources.tables import Shop


def sales_by_product_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return reports.sales_by_product_month(s.order_items, s.shop_orders)


def sales_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return reports.sales_by_category_month(s.order_items, s.shop_orders, s.products, s.lookups)


def discount_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return reports.discount_effectiveness(s.promotions, s.product_links, s.order_items, s.shop_orders)


def customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return reports.customer_value(s.users, s.shop_orders)


def status_funnel_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return reports.status_funnel_monthly(s.shop_orders, s.lookups)


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return reports.payment_method_mix(s.shop_orders, s.lookups)


def daily_revenue_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_revenue_rolling(Shop(spark, tables_dir).shop_orders)


def hourly_order_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return reports.hourly_order_load(s.shop_orders, s.order_items)


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return reports.top_products_per_category(s.order_items, s.products, s.lookups, k=10)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cohort_retention(Shop(spark, tables_dir).shop_orders)


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rfm_segments(Shop(spark, tables_dir).shop_orders)


def stock_demand_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return reports.stock_demand_gap(s.products, s.order_items, s.shop_orders)
