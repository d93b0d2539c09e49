"""License scans: phrases against a plain word search, notices with edits."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from brewlake.llm import jobs
from brewlake.llm.licenses import Template, notices, scan

PHRASES = [Template(label, text, phrase=True) for label, text in jobs.LICENSE_PHRASES]


def plain(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = [(i, label) for label, phrase in jobs.LICENSE_PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def labels(spark, texts):
    table = spark.createDataFrame([(t, i, 1) for i, t in enumerate(texts)], "text string, doc_id long, matches int")
    rows = scan(table, [*PHRASES, *notices()]).collect()
    assert len(rows) == len(texts)
    return {r.doc_id: sorted({m.label for m in r.matches or []}) for r in rows}


def test_notices_with_edits(spark):
    notice = next(t.text for t in notices() if t.text.startswith("Permission is hereby"))
    words = notice.split()
    edited = " ".join([*words[:12], "certain", *words[12:30], *words[31:]])
    half = " ".join(words[: len(words) // 2])
    texts = [notice, f"x y\n{edited} z", half, "Under CC-BY, the cc by. CC by", None, "", "licensed under the the the", " ".join(words[::-1]), f"{notice} {notice}", "Licensed under CC BY-NC 4.0."]
    assert labels(spark, texts) == {0: ["mit"], 1: ["mit"], 2: [], 3: ["cc-by"], 4: [], 5: [], 6: [], 7: [], 8: ["mit"], 9: ["cc-by", "cc-by-nc"]}


def covers(text, template, n=5, least=0.8):
    """``(first word, cover)`` of the copies of a template, by a plain count of votes on every diagonal."""
    votes = defaultdict(list)
    for at in range(len(template) - n + 1):
        for pos in range(len(text) - n + 1):
            if text[pos : pos + n] == template[at : at + n]:
                votes[pos - at].append(at)
    shift, found = max(2, int(len(template) * (1 - least) + 1e-9)), []
    for d in votes:
        near = [e for e in votes if abs(e - d) <= shift]
        if d == max(near, key=lambda e: (len(votes[e]), -e)):
            own = {at + i for e in near for at in votes[e] for i in range(n)}
            there = {e + at + i for e in near for at in votes[e] for i in range(n)}
            cover = min(len(own), len(there), len(template)) / len(template)
            if cover >= least:
                found.append((min(there), round(cover, 9)))
    return sorted(found)


def test_notices_that_repeat_phrases(spark):
    """Made-up terms in which whole phrases return, as they do in the conditions of real licenses."""
    terms = (
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
        "in the documentation and neither the above copyright notice this list of conditions nor the names may be used"
    ).split()
    rng = random.Random(5)
    texts = [terms, terms + terms, terms[12:22] * 9, terms[: len(terms) // 2], [*"a b c".split(), *terms, "d"]]
    for edits in (1, 2, 3, 4, 6) * 4:
        words = list(terms)
        for _ in range(edits):
            i = rng.randrange(len(words))
            words[i : i + rng.randrange(3)] = ["new"] * rng.randrange(3)
        texts.append(words)
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: sorted((m.first_word, round(m.cover, 9)) for m in r.matches or []) for r in scan(table, [Template("terms", " ".join(terms))]).collect()}
    assert found == {i: covers(t, terms) for i, t in enumerate(texts)}
    assert found[0] == [(0, 1.0)] and len(found[1]) == 2 and found[2] == found[3] == [] and found[4] == [(3, 1.0)]
    assert sum(bool(v) for v in found.values()) > 10


def test_repeated_rows_and_no_rows(spark):
    table = spark.createDataFrame([(7, "MIT License"), (7, "MIT License"), (None, "x")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_words, len(r.matches or [])) for r in scan(table, PHRASES).collect()) == [(0, 1, 0), (7, 2, 1), (7, 2, 1)]
    assert scan(table.limit(0), PHRASES).count() == 0


def test_whole_table(spark, data_root):
    for folder in ("sf0.01", "odd"):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()}
        for r in jobs.scan_licenses(spark, f"{data_root}/{folder}").collect():
            assert tuple(r)[1:6] == plain(texts[r.doc_id])
            assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1
