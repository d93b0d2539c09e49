"""The shop's pricing, cart, cascade and history rules on small hand-built tables.

Expected values are worked out by hand from the shop's rules.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from brewlake.operators import catalog, orders
from tests.shop_rows import  catalog as shop_catalog, money, table


def test_search_filters_on_size_floor_but_shows_base(spark):
    c = shop_catalog(spark)
    hits = catalog.product_search(c["products"], c["product_links"], c["lookups"], text="roti")
    assert [(r.id, r.min_price) for r in hits.collect()] == [(50, money(19000))]
    favs = catalog.favorite_products(c["products"], c["product_img"], c["product_links"], c["lookups"])
    assert {r.id: r.min_price for r in favs.collect()} == {11: money(24000), 50: money(0)}


def test_admin_sizes_are_sorted_names(spark):
    c = shop_catalog(spark)
    rows = {r.id: r.sizes for r in catalog.admin_products(c["products"], c["product_img"], c["product_links"], c["lookups"]).collect()}
    assert rows[1] == "Large, Medium, Regular"
    assert rows[50] == ""


def test_history_month_ignores_the_year(spark):
    c = shop_catalog(spark)
    shop_orders = table(spark, "shop_orders", [
        {"id": 1, "users_id": 1, "shipping_id": 3, "order_date": dt.datetime(2024, 11, 3), "total": money(10)},
        {"id": 2, "users_id": 1, "shipping_id": 3, "order_date": dt.datetime(2025, 10, 3), "total": money(10)},
        {"id": 3, "users_id": 1, "shipping_id": 1, "order_date": dt.datetime(2025, 11, 3), "total": money(10)},
    ])
    items = table(spark, "order_items", [{"id": i, "order_id": i, "product_id": 1, "qty": 1} for i in (1, 2, 3)])
    got = orders.order_history(shop_orders, items, c["products"], c["product_img"], c["lookups"])
    assert [r.order_id for r in got.collect()] == [1]
    users = table(spark, "users", [{"id": 1, "email": "a@b.c"}])
    counts = orders.order_history_count(users, shop_orders).first()
    assert counts.total_items == 1


def test_search_sorts_and_filters(spark):
    c = shop_catalog(spark)

    def ids(**options):
        found = catalog.product_search(c["products"], c["product_links"], c["lookups"], **options)
        return [r.id for r in found.orderBy("position").collect()]

    assert ids(text="KOPI") == [2, 1]
    assert ids(text="", sort="name_asc") == [2, 1, 50, 11]
    assert ids(text="", sort="price_low") == [1, 2, 50, 11]
    assert ids(text="", sort="newest", categories=[1, 2]) == [1, 2, 11]
    assert ids(text="", lowest=19000) == [11, 2]
    # A product without sizes has no size price to exceed the bound.
    assert ids(text="", highest=15000) == [50, 1]


def test_search_count_keeps_the_filters_of_the_search(spark):
    c = shop_catalog(spark)
    for filters in ({}, {"categories": [1]}, {"lowest": 16000}, {"highest": 20000}, {"categories": [1, 5], "highest": 15000}, {"lowest": 90000}):
        hits = catalog.product_search(c["products"], c["product_links"], c["lookups"], text="k", page_size=1, **filters).count()
        found = catalog.product_search_count(c["products"], c["product_links"], c["lookups"], text="k", page_size=1, **filters).first()
        assert (found.total_items, found.total_page, found.has_next) == (hits, hits, hits > 1)
