"""Ready-to-run catalog jobs over a folder of shop extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.operators import campaigns, catalog
from brewlake.sources import requests as rq
from brewlake.sources.tables import Shop


def product_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return catalog.product_cards(s.products, s.product_img, s.product_links, s.lookups)


def product_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return catalog.product_search(s.products, s.product_links, s.lookups, text="latte", page_size=10)


def product_search_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return catalog.product_search_count(s.products, s.product_links, s.lookups, text="latte", page_size=10)


def product_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    views = rq.feed(s.api_requests, rq.PRODUCT_VIEW).select(F.col("path_id").alias("id"))
    return catalog.product_detail(views, s.products, s.product_img, s.product_links, s.lookups)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return catalog.product_recommendations(s.products, s.lookups, s.product_links, k=3)


def favorite_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return catalog.favorite_products(s.products, s.product_img, s.product_links, s.lookups, page_size=4)


def favorite_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.favorite_count(Shop(spark, tables_dir).products, page_size=4)


def admin_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return catalog.admin_products(s.products, s.product_img, s.product_links, s.lookups, page_size=5)


def admin_products_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.admin_products_count(Shop(spark, tables_dir).products, search="brew", page_size=5)


def category_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.category_list(Shop(spark, tables_dir).lookups)


def discount_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return campaigns.discount_calendar(s.products, s.product_links, s.promotions)
