"""The discount calendar against looking at every microsecond (all campaigns made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

from brewlake.operators.campaigns import discount_calendar
from tests.shop_rows import T0, table


def test_equals_looking_at_every_moment(spark):
    r = random.Random(2)
    at = lambda n: None if n is None else T0 + dt.timedelta(microseconds=n)
    campaigns = {i: (r.choice([None, *range(60)]), r.choice([None, *range(60)]), r.choice([None, 5.0, 20.0, 50.0])) for i in range(1, 16)}
    campaigns |= {20: (10, 20, 5.0), 21: (20, 30, 10.0), 22: (31, 31, None), 23: (32, 40, 7.5)}
    links = [(r.randint(1, 12), r.choice([*campaigns, 99])) for _ in range(50)] + [(13, d) for d in (20, 21, 22, 23, 20)] + [(77, 20)]
    promotions = [
        {"kind": "discount", "id": i, "start_at": at(a), "end_at": at(b), "percent_discount": p, "is_active": i % 2 == 0}
        for i, (a, b, p) in campaigns.items()
    ] + [{"kind": "promo", "id": 20, "start_at": at(0), "end_at": at(59)}]
    want = set()
    for product in range(1, 14):
        own = sorted({d for p, d in links if p == product and d in campaigns and None not in campaigns[d][:2]})
        for ids, moments in groupby(range(61), lambda t: tuple(d for d in own if campaigns[d][0] <= t <= campaigns[d][1])):
            moments = list(moments)
            if ids:
                want.add((product, at(moments[0]), at(moments[-1]), len(ids), ids, max(campaigns[d][2] or 0 for d in ids)))
    found = discount_calendar(
        table(spark, "products", [{"id": i} for i in range(1, 14)]),
        table(spark, "product_links", [{"kind": "discount", "id": i, "product_id": p, "ref_id": d} for i, (p, d) in enumerate(links)]),
        table(spark, "promotions", promotions),
    )
    got = [(x.product_id, x.from_at, x.to_at, x.discounts, tuple(x.discount_ids), x.best_percent) for x in found.collect()]
    assert len(got) == len(want) and set(got) == want
