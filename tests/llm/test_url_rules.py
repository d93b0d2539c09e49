"""Url rules against a plain reading of each rule for each url."""

from __future__ import annotations

import random

from brewlake.llm import jobs
from brewlake.llm.url_rules import judge


def plain(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, _, verdict, rule = max(fits, default=(0, 0, default, None))
    return host, path, rule, verdict


def test_nested_rules(spark):
    r = random.Random(11)
    labels, parts = ["a", "b", "co", "org"], ["/", "/x", "/x/", "/x/y", "/xy", "", "/x/y/z"]
    rules = {(".".join(r.choices(labels, k=r.randint(1, 3))), r.choice(parts)): r.choice(["allow", "block"]) for _ in range(60)}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = ["http://" + ".".join(r.choices(labels, k=r.randint(1, 5))) + r.choice(parts) + r.choice(["", "?q=/x", "#f", "/1"]) for _ in range(700)]
    urls += ["", "no url", "http://", "x://?", "HTTP://A.B.ORG/X", "http://org", "http://xorg/x", "http://a..org/x", "p://q://org/", "http://" + "a." * 300 + "org/x\ny"]
    got = judge(spark.createDataFrame([(u, 1) for u in urls * 2], "url string, key int"), spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {x.url: (x.rule, x.verdict) for x in got.collect()} == {u: plain(u, rules)[2:] for u in urls}


def test_no_rules_and_no_urls(spark):
    rules = spark.createDataFrame([("org", None, "block"), (None, "/", "block")], "host string, path string, verdict string")
    urls = spark.createDataFrame([("http://org/",), (None,)], "url string")
    assert [tuple(x) for x in judge(urls, rules).collect()] == [("http://org/", None, "allow")]
    assert judge(urls.limit(0), rules.limit(0)).count() == 0


def test_whole_table(spark, data_root):
    for folder in ("sf0.01", "odd"):
        urls = {x.page_id: x.url for x in spark.read.parquet(f"{data_root}/{folder}/pages.parquet").select("page_id", "url").collect()}
        rows = jobs.judge_page_urls(spark, f"{data_root}/{folder}").collect()
        assert {x.page_id: tuple(x)[1:] for x in rows} == {i: plain(u, jobs.URL_RULES) for i, u in urls.items()}
