"""Request-log parsing against a plain-Python reading of the same log.

The Python side routes each path with the shop's route table, decodes bodies
with the json module and applies the field rules one request at a time.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict

import pytest
from brewlake.sources import requests as rq
from brewlake.sources.tables import Shop
from tests.shop_rows import T0, table

INT_FIELDS = {"product_id", "variant_id", "size_id", "quantity", "payment_id", "shipping_id", "method_id", "stock",
              "category_id", "base_price", "status", "bytes", "user_id"}


def route_of(method: str, path: str) -> tuple[str, str | None]:
    p = path.split("?", 1)[0]
    best = None
    for m, pattern in rq.ROUTES:
        if m != method:
            continue
        segs, psegs = pattern.split("/"), p.split("/")
        if len(segs) != len(psegs):
            continue
        if all(a == b or (a == ":id" and b != "") for a, b in zip(segs, psegs)):
            ids = [b for a, b in zip(segs, psegs) if a == ":id"]
            key = (len(ids), -(segs.index(":id") if ids else 0))
            if best is None or key < best[0]:
                best = (key, f"{m} {pattern}", ids[0] if ids else None)
    return (best[1], best[2]) if best else (f"{method} {p}", None)


def body_ok(route: str, body):
    if route not in rq.BODY_SCHEMAS:
        return True, {}
    if body is None or body == "":
        return False, {}
    try:
        obj = json.loads(body)
    except ValueError:
        return False, {}
    if not isinstance(obj, dict):
        return False, {}
    return all(fits(f, obj.get(f)) for f in rq.body_fields(route)), obj


def fits(field: str, v) -> bool:
    if v is None:
        return True
    if field in INT_FIELDS:
        return isinstance(v, int) and not isinstance(v, bool) and abs(v) < 2**63
    if field in ("subtotal", "price"):
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if field == "images":
        return isinstance(v, list) and all(fits("image", x) for x in v)
    if field == "variants":
        return isinstance(v, list) and all(fits("variant_id", x) for x in v)
    if field == "sizes":
        return isinstance(v, list) and all(
            x is None or isinstance(x, dict) and all(fits(k, x.get(k)) for k in ("size_id", "size_name", "price")) for x in v
        )
    return isinstance(v, str)


def read_log(s: Shop):
    out = {}
    raw = Counter()
    for r in s.api_requests.collect():
        route, pid = route_of(r.method, r.path)
        raw[route] += 1
        if r.seq in out:
            continue
        ok_body, obj = body_ok(route, r.body) if r.method in ("POST", "PUT") else (True, {})
        id_ok = pid is None or re.fullmatch(r"[+-]?[0-9]+", pid) is not None and abs(int(pid)) < 2**63
        out[r.seq] = dict(row=r, route=route, obj=obj, malformed=not (ok_body and id_ok),
                          path_id=int(pid) if pid is not None and id_ok else None)
    return out, raw


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(request, spark, data_root):
    s = Shop(spark, os.path.join(data_root, request.param))
    reqs, raw = read_log(s)
    return s, reqs, raw


def _rules(route, o):
    def text(k):
        v = o.get(k)
        return v if isinstance(v, str) else ""

    def num(k):
        v = o.get(k)
        return v if isinstance(v, int) else 0

    out = []
    if route == rq.REGISTER:
        e = text("email")
        if not (re.fullmatch(r"[^@]+@[^@]*\.[^@]*", e, re.S) and not re.search(r"\s", e)):
            out.append("email")
        if text("username") == "":
            out.append("username")
    elif route in (rq.PROFILE_UPDATE, rq.ADMIN_USER_UPDATE):
        if not 3 <= len(text("username")) <= 20:
            out.append("username")
        if text("phone") != "" and not 10 <= len(text("phone")) <= 15:
            out.append("phone")
        if len(text("address")) > 100:
            out.append("address")
    elif route in (rq.PRODUCT_CREATE, rq.PRODUCT_UPDATE):
        if not 1 <= len(text("name")) <= 200:
            out.append("name")
        if num("stock") <= 0:
            out.append("stock")
    elif route in (rq.CATEGORY_CREATE, rq.CATEGORY_RENAME):
        if text("name") == "":
            out.append("name")
    elif route == rq.CART_ADD:
        if num("quantity") <= 0:
            out.append("quantity")
    elif route == rq.CHECKOUT:
        if num("payment_id") == 0:
            out.append("payment_id")
        if num("method_id") == 0:
            out.append("method_id")
    return out


# Made-up product bodies: (body, whether it is malformed).
PRODUCT_BODIES = [
    ('{"name":"Latte","stock":5,"images":["a.jpg"],"sizes":[{"size_id":1,"price":25000.5}]}', False),
    ('{"name":"Latte","stock":5,"sizes":[{"size_id":1,"price":"25000"}]}', True),
    ('{"name":"Latte","stock":5,"sizes":[{"size_id":1,"size_name":7}]}', True),
    ('{"name":"Latte","stock":5,"sizes":[{"size_id":"1"}]}', True),
    ('{"name":"Latte","stock":5,"images":["a.jpg",3]}', True),
    ('{"name":"Latte","stock":5,"images":"a.jpg"}', True),
    ('{"name":"Latte","stock":5,"images":null,"sizes":[null],"colour":3}', False),
    ('{"name":12,"stock":5}', True),
    ('{"name":"a \\"name\\": 3","stock":5}', False),
    ('{"name":"Latte","stock":5.5}', True),
    ('{"name":"Latte","stock":true}', True),
    ('["name"]', True),
    ('{"name":"Latte"', True),
    ('{}', False),
]


def product_log(spark, bodies):
    rows = [{"seq": i, "ts": T0, "method": "POST", "path": "/admin/product-create", "user_id": 1, "body": b}
            for i, b in enumerate(bodies)]
    return table(spark, "api_requests", rows)


def test_wrong_types_inside_lists_are_malformed(spark):
    log = product_log(spark, [b for b, _ in PRODUCT_BODIES])
    got = {r.seq: r.malformed for r in rq.classify(log).collect()}
    assert got == {i: bad for i, (_, bad) in enumerate(PRODUCT_BODIES)}
