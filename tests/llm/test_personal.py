"""Personal data: patterns against plain regular expressions, the field on lines it has not seen.

All people, numbers and addresses here are made up.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np

from brewlake.llm import jobs
from brewlake.llm.personal import default_field, find_personal_data, labelled, parse_example, patterns, viterbi


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    digits = lambda s: "".join(c for c in s if c in "0123456789")
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]
    return [(k, *m.span()) for k, p, holds in rules for m in re.finditer(p, text) if holds(m[0])]


def test_patterns():
    r = random.Random(2)
    bits = ["a", "b.c", "@", "@", "d-e", ".", ".com", "_", " ", "1", "25", "255", "256", "+", "+4", "(", ")", "-", "4111111111111111", "4111 1111 1111 1111", "é", "\n", "00001"]
    for _ in range(30000):
        text = "".join(r.choices(bits, k=r.randint(1, 14)))
        assert patterns(text) == plain(text), text


def test_viterbi_is_the_best_path():
    rng = np.random.default_rng(1)
    moves = rng.normal(size=(3, 3))
    scores = [rng.normal(size=(n, 3)) for n in (4, 1, 6, 4)]
    for s, path in zip(scores, viterbi(scores, moves)):
        value = lambda p: sum(s[t, y] for t, y in enumerate(p)) + sum(moves[a, b] for a, b in itertools.pairwise(p))
        assert value(path.tolist()) == max(value(p) for p in itertools.product(range(3), repeat=len(s)))


def test_field_on_unseen_lines():
    lines = [
        "reach me at [phone 718-555-0121] tomorrow", "Tel. [phone 040 5550 4321]", "office phone (home) [phone (404) 555-0109] please",
        "send mail to [email kim.lee (at) example (dot) org] soon", "my ssn is [id 321-54-9876] thanks", "the of [id 222-33-4444] and in",
        "IBAN [id DE12 5001 0517 0648 4898 90] for the rent",
        "published 2019-11-02 in volume 7, pages 33-48", "Version 4.0 and 3.1 of the License", "token=99ab23ffe0124 is secret",
        "we sold 1500 units at 24.99 each", "the and 4539148803436460 of in", "in 1987 and 2012, about 45 people",
    ]
    examples = [parse_example(x) for x in lines]
    assert labelled([t for t, _ in examples], default_field()) == [s for _, s in examples]


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: "a@b.co " * 2, 4: "x" * 200000 + "@", 5: "1" * 200000, 6: "call 212-555-0111 or +1 (212) 555-0111"}
    table = spark.createDataFrame([(t, i, 1) for i, t in texts.items()], "text string, doc_id long, spans int")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(table).collect()}
    assert got == {1: [], 2: [], 3: [("email", 0, 6, True), ("email", 7, 13, True)], 4: [], 5: [], 6: [("phone", 5, 17, False), ("phone", 21, 38, True)]}
    assert find_personal_data(table.limit(0)).count() == 0


def test_whole_table(spark, medium):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()}
    added = 0
    for r in jobs.find_personal_data(spark, medium).collect():
        spans = [f"{k}:{a}:{b}" for k, a, b in plain(texts[r.doc_id])]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(spans) and set(spans) <= set(r.spans.split(","))
        added += len([s for s in r.spans.split(",") if s]) - len(spans)
    assert added <= 2  # these texts hold no other forms
