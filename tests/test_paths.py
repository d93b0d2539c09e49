"""Checkout paths against counting every subsequence of every journey (all requests made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from brewlake.operators.paths import checkout_paths
from brewlake.sources import requests as rq
from tests.shop_rows import T0, table


@pytest.mark.parametrize("share", ["0.05", "0.3"])
def test_equals_counting_all_subsequences(spark, share):
    r = random.Random(3)
    routes = ["GET /cart", "GET /products", "POST /cart", "POST /user/order", "POST /user/order"]
    log = [(seq, T0 + dt.timedelta(minutes=r.randint(0, 200)), r.choice([None, 1, 1, 2, 3]), r.choice(routes)) for seq in range(300)]
    journeys = []
    for user in (1, 2, 3):
        steps = []
        for _, _, _, route in sorted((x for x in log if x[2] == user), key=lambda x: (x[1], x[0])):
            if route == rq.CHECKOUT:
                journeys.append(steps)
                steps = []
            else:
                steps.append(route)
    held = Counter(p for j in journeys for p in {c for n in range(1, len(j) + 1) for c in combinations(j, n)})
    want = {(p, len(p), n, n / len(journeys)) for p, n in held.items() if n >= float(share) * len(journeys)}
    rows = [{"seq": s, "ts": t, "user_id": u, "method": x.split(" ")[0], "path": x.split(" ")[1]} for s, t, u, x in log + log[:20]]
    found = checkout_paths(rq.classify(table(spark, "api_requests", rows)), share)
    assert {(tuple(x.path), x.steps, x.journeys, x.share) for x in found.collect()} == want and want


def test_no_checkouts(spark):
    assert checkout_paths(rq.classify(table(spark, "api_requests", []))).count() == 0
