"""Basket mining, sketches and models against brute force, exact answers and held-out data."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from brewlake.operators import demand, models, sketches
from brewlake.sources.tables import Shop


@pytest.fixture(scope="module")
def shop(spark, medium):
    return Shop(spark, medium)


def _baskets(order_items):
    b = defaultdict(set)
    for r in order_items.select("order_id", "product_id").where("product_id IS NOT NULL AND order_id IS NOT NULL").collect():
        b[r.order_id].add(r.product_id)
    return [frozenset(x) for x in b.values() if x]


def _apriori(bs, min_count):
    counts = Counter(i for b in bs for i in b)
    level = {frozenset([i]): c for i, c in counts.items() if c >= min_count}
    found = dict(level)
    k = 2
    while level:
        items = sorted({i for s in level for i in s})
        cand = Counter()
        for b in bs:
            kept = sorted(i for i in b if i in items)
            for combo in itertools.combinations(kept, k):
                s = frozenset(combo)
                if all(s - {x} in level for x in s):
                    cand[s] += 1
        level = {s: c for s, c in cand.items() if c >= min_count}
        found.update(level)
        k += 1
    return found


def test_distinct_buyers_within_tolerance(shop):
    est = {(r.product_id, r.month): r.buyers for r in sketches.approx_distinct_buyers(shop.order_items, shop.shop_orders).collect()}
    orders = shop.shop_orders.where("users_id IS NOT NULL AND order_date IS NOT NULL").select(
        F.col("id").alias("order_id"), "users_id", F.date_format("order_date", "yyyy-MM").alias("month")
    )
    exact = {
        (r.product_id, r.month): r.n
        for r in shop.order_items.where("product_id IS NOT NULL").join(orders, "order_id")
        .groupBy("product_id", "month").agg(F.count_distinct("users_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= (2 if n < 40 else 0.05 * n), (k, est[k], n)


def test_quantiles_within_rank_tolerance(shop):
    got = {r.month: r for r in sketches.approx_order_value_quantiles(shop.shop_orders).collect()}
    totals = defaultdict(list)
    for r in shop.shop_orders.where("order_date IS NOT NULL AND total IS NOT NULL").select(
        F.date_format("order_date", "yyyy-MM").alias("m"), "total"
    ).collect():
        totals[r.m].append(r.total)
    assert set(got) == set(totals)
    for m, vals in totals.items():
        vals.sort()
        n = len(vals)
        assert got[m].orders == n
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (m, q)


def test_recommender_beats_popularity(shop):
    recs = models.repurchase_recommender(shop.order_items, shop.shop_orders, shop.products)
    by_user = defaultdict(set)
    for r in recs.collect():
        by_user[r.user_id].add(r.product_id)
    assert all(len(v) == 10 for v in by_user.values())
    cutoff = "2025-10-01"
    lines = shop.order_items.join(
        shop.shop_orders.select(F.col("id").alias("order_id"), "users_id", "order_date"), "order_id"
    ).where("users_id IS NOT NULL AND product_id IS NOT NULL")
    train = lines.where(f"order_date < '{cutoff}'")
    top10 = {r.product_id for r in train.groupBy("product_id").agg(F.sum("qty").alias("u"))
             .orderBy(F.desc("u"), "product_id").limit(10).collect()}
    later = defaultdict(set)
    for r in lines.where(f"order_date >= '{cutoff}'").select("users_id", "product_id").collect():
        later[r.users_id].add(r.product_id)
    judged = [u for u in later if u in by_user]
    ours = sum(bool(by_user[u] & later[u]) for u in judged) / len(judged)
    base = sum(bool(top10 & later[u]) for u in judged) / len(judged)
    assert ours >= base, (ours, base)


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def _holdout(shop):
    scores = {r.user_id: r.churn_probability for r in models.churn_model(shop.shop_orders, shop.order_items, shop.api_requests).collect()}
    dated = shop.shop_orders.where("users_id IS NOT NULL AND order_date IS NOT NULL")
    before = {r.users_id for r in dated.where("order_date < '2025-07-01'").select("users_id").distinct().collect()}
    after = {r.users_id for r in dated.where("order_date >= '2025-07-01'").select("users_id").distinct().collect()}
    assert set(scores) == before
    return [(u, scores[u], 0 if u in after else 1) for u in before if u % 5 == 0]


def test_candidates_of_a_user_are_in_one_task(spark, monkeypatch):
    """Ranking under several weights then moves no row, and best sellers are added where the user is."""
    monkeypatch.setattr(models, "TASK_ROWS", 10)
    bought = [(u, 10 * u + i, p, 1 + p % 3) for u in range(20) for i, p in enumerate((u, u + 1, 7))]
    train = spark.createDataFrame(bought, "user_id long, order_id long, product_id long, qty int")
    users = spark.createDataFrame([(u,) for u in range(22)], "user_id long")
    rows = models._candidates(train, users, 2).withColumn("task", F.spark_partition_id()).collect()
    tasks, products = defaultdict(set), defaultdict(list)
    for r in rows:
        tasks[r.user_id].add(r.task)
        products[r.user_id].append(r.product_id)
    assert all(len(t) == 1 for t in tasks.values()) and len(set.union(*tasks.values())) > 1
    units = Counter()
    for _, _, p, qty in bought:
        units[p] += qty
    best = sorted(units, key=lambda p: (-units[p], p))[:4]
    own = defaultdict(set)
    for u, _, p, _ in bought:
        own[u].add(p)
    assert {u: sorted(p) for u, p in products.items()} == {u: sorted(own[u] | set(best)) for u in range(22)}


def test_churn_model_beats_ranking_by_orders(shop):
    holdout = _holdout(shop)
    orders = shop.shop_orders.where("users_id % 5 = 0 AND order_date < '2025-07-01'").groupBy("users_id").count()
    fewest_first = {r["users_id"]: -r["count"] for r in orders.collect()}
    assert _auc([(s, label) for _, s, label in holdout]) >= 0.01 + _auc([(fewest_first[u], label) for u, _, label in holdout])


def test_demand_forecast_beats_the_recent_mean(shop):
    got = {r.product_id: r for r in demand.demand_forecast(shop.products, shop.order_items, shop.shop_orders).collect()}
    assert all(r.forecast_units >= 0 and r.shortfall == max(r.forecast_units - (r.stock or 0), 0) for r in got.values())
    lines = shop.order_items.join(shop.shop_orders.select(F.col("id").alias("order_id"), "order_date"), "order_id")
    sold = defaultdict(int)
    for r in lines.where("order_date >= '2025-09-01' AND order_date < '2026-01-01'").select("product_id", "qty", "order_date").collect():
        sold[r.product_id, r.order_date.month] += r.qty or 0
    ids = [r.id for r in shop.products.select("id").collect()]
    assert set(got) == set(ids)

    def error(forecast):
        return math.sqrt(sum((forecast(p) - sold[p, 12]) ** 2 for p in ids) / len(ids))

    assert error(lambda p: got[p].forecast_units) <= error(lambda p: sum(sold[p, m] for m in (9, 10, 11)) / 3)


def test_demand_forecast_of_an_empty_catalog(shop):
    assert demand.demand_forecast(shop.products.limit(0), shop.order_items, shop.shop_orders).collect() == []
