"""Logged catalog searches against a brute-force scan of every search over every product."""

from __future__ import annotations

import datetime as dt
import os
import re
from urllib.parse import unquote_plus

import pytest

from brewlake.operators import searches
from brewlake.sources import requests as rq
from brewlake.sources.tables import Shop


def like_regex(q: str) -> re.Pattern:
    """The shop's '%q%' match: % and _ are wildcards, a backslash makes the next character literal."""
    out, i = [], 0
    while i < len(q):
        ch = q[i]
        if ch == "\\" and i + 1 < len(q):
            out.append(re.escape(q[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.compile(".*" + "".join(out) + ".*", re.S)


def parse_int(v):
    return int(v) if v is not None and re.fullmatch(r"[+-]?[0-9]+", v) else None


def searched_products(s: Shop) -> list[dict]:
    cats = {r.id: r.name for r in s.lookups.where("kind = 'category'").collect()}
    floors = {}
    for r in s.product_links.where("kind = 'size'").collect():
        if r.price is not None and (r.product_id not in floors or r.price < floors[r.product_id]):
            floors[r.product_id] = r.price
    return [
        {**p.asDict(), "category": cats.get(p.category_id) or "", "f": floors.get(p.id, 0), "min_price": floors.get(p.id, p.price)}
        for p in s.products.collect()
    ]


def logged_searches(s: Shop) -> list[tuple]:
    """Each search with its parameters, its text and a test of whether a product matches."""
    seen, out = set(), []
    for r in s.api_requests.where("method = 'GET'").collect():
        path, _, query = r.path.partition("?")
        if path != "/products" or "?" not in r.path or r.seq in seen:
            continue
        seen.add(r.seq)
        params: dict[str, list[str]] = {}
        for kv in query.split("&"):
            if not kv:
                continue
            k, eq, v = kv.partition("=")
            params.setdefault(unquote_plus(k), []).append(unquote_plus(v) if eq else "")
        q = params.get("q", [""])[0]
        lo = parse_int(params.get("min_price", [None])[0]) or 0
        hi = parse_int(params.get("max_price", [None])[0]) or 0
        wanted = {c for c in (parse_int(v) for v in params.get("category[]", [])) if c is not None}
        rx = like_regex(q.lower())

        def fits(p, rx=rx, wanted=wanted, lo=lo, hi=hi):
            return (
                (not wanted or p["category_id"] in wanted)
                and (lo <= 0 or p["f"] >= lo)
                and (hi <= 0 or p["f"] <= hi)
                and bool(rx.fullmatch((p["name"] or "").lower()) or rx.fullmatch(p["category"].lower()))
            )

        out.append((r, params, q, fits))
    return out


def brute_force(s: Shop):
    products = searched_products(s)
    return {r.seq: (q, sum(map(fits, products))) for r, _, q, fits in logged_searches(s)}


def brute_force_pages(s: Shop) -> dict:
    """Product ids and shown prices by (seq, position)."""
    products = sorted(searched_products(s), key=lambda p: p["id"])
    columns = {"oldest": "created_at", "price_low": "min_price", "price_high": "min_price", "name_asc": "name", "name_desc": "name"}
    out = {}
    for r, params, _, fits in logged_searches(s):
        sort = params.get("sort", [""])[0]
        column = columns.get(sort, "created_at")
        hits = [p for p in products if fits(p)]
        known = sorted((p for p in hits if p[column] is not None), key=lambda p: p[column], reverse=sort not in ("oldest", "price_low", "name_asc"))
        unknown = [p for p in hits if p[column] is None]  # counts as the largest value
        hits = known + unknown if sort in ("oldest", "price_low", "name_asc") else unknown + known
        page, limit = (parse_int(params.get(k, [None])[0]) for k in ("page", "limit"))
        page, limit = max(1, 1 if page is None else page), 10 if limit is None or limit <= 0 else limit
        for k, p in enumerate(hits[(page - 1) * limit : page * limit]):
            out[r.seq, (page - 1) * limit + k + 1] = (p["id"], p["name"], p["min_price"], p["category"])
    return out


def brute_force_conversion(s: Shop) -> dict:
    products = {p["id"]: p for p in searched_products(s)}
    searches = [x for x in logged_searches(s) if x[0].user_id is not None]
    out: dict = {}
    by_user: dict = {}
    for x in searches:
        out.setdefault(" ".join(x[2].lower().split()), [0, set(), 0, 0])[0] += 1
        by_user.setdefault(x[0].user_id, []).append(x)
    adds = rq.feed(s.api_requests, rq.CART_ADD).where("user_id is not null and quantity > 0").collect()
    for a in adds:
        product = products.get(a.product_id)
        found = [
            (r.ts, r.seq, q) for r, _, q, fits in by_user.get(a.user_id, ())
            if r.ts <= a.ts <= r.ts + dt.timedelta(days=7) and product and fits(product)
        ]
        if found:
            _, seq, q = max(found)
            row = out[" ".join(q.lower().split())]
            row[1].add(seq)
            row[2] += 1
            row[3] += a.quantity
    return {term: (n, len(sold), adds, units) for term, (n, sold, adds, units) in out.items()}


@pytest.mark.parametrize("folder, stretch", [("sf0.01", 1024), ("sf0.001", 7), ("odd", 7)])
def test_result_pages_match_brute_force(spark, data_root, monkeypatch, folder, stretch):
    """Short stretches make the small catalogs take several."""
    monkeypatch.setattr(searches, "STRETCH", stretch)
    s = Shop(spark, os.path.join(data_root, folder))
    rows = searches.search_result_pages(rq.classify(s.api_requests), s.products, s.product_links, s.lookups).collect()
    got = {(r.seq, r.position): (r.product_id, r.name, r.min_price, r.category) for r in rows}
    assert len(got) == len(rows)
    want = brute_force_pages(s)
    assert set(got) == set(want)
    diff = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not diff, list(diff.items())[:5]


def test_views_ask_few_stretches(spark, monkeypatch):
    """However much a view looks at, a few stretches hold all of it once."""
    monkeypatch.setattr(searches, "STRETCH", 4)
    sizes = [4 * searches.GROWTH**k for k in range(6)]
    looks = [(1, 2), (3, 4), (7, 40), (31, 64), (32, 63), (1, 100_000), (4_097, 99_999), (50_000, 50_300)]
    asked = spark.createDataFrame(looks, "`from` long, `to` long").select("from", "to", *[searches._stretches(n).alias(f"s{n}") for n in sizes])
    for r in asked.collect():
        held = sorted((k * n, (k + 1) * n) for n in sizes for k in r[f"s{n}"])
        assert all(end == start for (_, end), (start, _) in zip(held, held[1:]))
        assert r["from"] - 4 < held[0][0] <= r["from"] and r["to"] < held[-1][1] <= r["to"] + 4
        assert len(held) <= 2 * searches.GROWTH * len(sizes)


@pytest.mark.parametrize("folder, block", [("sf0.01", 64), ("sf0.01", 2), ("odd", 2)])
def test_conversion_matches_brute_force(spark, data_root, monkeypatch, folder, block):
    """Small blocks make purchases look back in several steps."""
    monkeypatch.setattr(searches, "BLOCK", block)
    s = Shop(spark, os.path.join(data_root, folder))
    rows = searches.search_conversion(rq.classify(s.api_requests), s.products, s.product_links, s.lookups).collect()
    want = brute_force_conversion(s)
    assert sum(adds for _, _, adds, _ in want.values()) > 0
    assert {r.term: (r.searches, r.converted, r.adds, r.units) for r in rows} == want
