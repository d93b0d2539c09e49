"""Small shop tables built row by row for rule tests (all names and values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from brewlake.sources.schema import SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def money(v) -> Decimal:
    return Decimal(str(v)).quantize(Decimal("0.01"))


T0 = dt.datetime(2025, 11, 5, 12, 0, 0)
D_START = dt.datetime(2025, 11, 1)
D_END = dt.datetime(2025, 11, 10)


def catalog(spark: SparkSession, percent: float | None = 10.0) -> dict[str, DataFrame]:
    """Four products: 1 and 2 in category 1, 11 in category 2, 50 in category 5; discount D links 2 (twice) and 11."""
    lookups = table(spark, "lookups", [
        {"kind": "category", "id": i, "name": n} for i, n in [(1, "Coffee"), (2, "Tea"), (5, "Snacks")]
    ] + [
        {"kind": "size", "id": i, "name": n} for i, n in [(1, "Regular"), (2, "Medium"), (3, "Large")]
    ] + [
        {"kind": "variant", "id": 1, "name": "Hot"},
        {"kind": "method", "id": 1, "name": "Dine In", "additional_price": money(0)},
        {"kind": "method", "id": 2, "name": "Delivery", "additional_price": money(5000)},
        {"kind": "payment", "id": 1, "name": "Cash"},
        {"kind": "status", "id": 1, "name": "Done"},
        {"kind": "status", "id": 3, "name": "On Progress"},
    ])
    products = table(spark, "products", [
        {"id": 1, "name": "Kopi Susu", "price": money(15000), "stock": 10, "category_id": 1, "is_favorite": False},
        {"id": 2, "name": "Es Kopi", "price": money(19000), "stock": 10, "category_id": 1, "is_favorite": False},
        {"id": 11, "name": "Teh Tarik", "price": money(24000), "stock": 10, "category_id": 2, "is_favorite": True},
        {"id": 50, "name": "Roti Bakar", "price": money(19000), "stock": 10, "category_id": 5, "is_favorite": True},
    ])
    links = []
    for pid, first_id, base in [(1, 1, 15000), (2, 4, 19000), (11, 31, 24000)]:
        for s in range(3):
            links.append({"kind": "size", "id": first_id + s, "product_id": pid, "ref_id": s + 1, "price": money(base + 2000 * s)})
    links += [
        {"kind": "discount", "id": 100, "product_id": 2, "ref_id": 1},
        {"kind": "discount", "id": 101, "product_id": 2, "ref_id": 1},
        {"kind": "discount", "id": 102, "product_id": 11, "ref_id": 1},
    ]
    promotions = table(spark, "promotions", [
        {"kind": "discount", "id": 1, "name": "D", "start_at": D_START, "end_at": D_END, "is_active": True, "percent_discount": percent},
    ])
    return {
        "lookups": lookups,
        "products": products,
        "product_links": table(spark, "product_links", links),
        "promotions": promotions,
        "product_img": table(spark, "product_img", [{"id": 1, "image": "a.jpg", "product_id": 1}]),
    }


def one_cart(spark: SparkSession, lines: list[dict], user_id: int = 1) -> tuple[DataFrame, DataFrame]:
    cart = table(spark, "cart", [{"id": 7, "user_id": user_id}])
    items = table(spark, "cart_items", [{"id": i + 1, "cart_id": 7, "qty": 1, **line} for i, line in enumerate(lines)])
    return cart, items
