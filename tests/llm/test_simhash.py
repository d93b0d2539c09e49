"""SimHash: fingerprints against a bit-by-bit count, links and components against all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from brewlake.llm import jobs
from brewlake.llm.simhash import close_pairs, fingerprint, near_duplicates


def plain_fingerprint(text):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            words += [word] if word else []
            word = ""
        else:
            word += c.lower() if "A" <= c <= "Z" else c
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fps):
    """Smallest linked id by comparing all pairs."""
    label = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for i in fps:
            for j in fps:
                if (fps[i] ^ fps[j]).bit_count() <= 4 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_pairs_equal_brute_force(spark):
    r = random.Random(7)
    values = {0, 1, 15, 31, 2**63, 2**64 - 1}
    for _ in range(120):
        v = r.getrandbits(64)
        values.add(v)
        for _ in range(4):
            for bit in r.sample(range(64), r.randint(1, 6)):
                v ^= 1 << bit
            values.add(v)
    signed = sorted(v - 2**64 if v >> 63 else v for v in values)
    got = {(p.a, p.b) for p in close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"), 4).collect()}
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    assert got == want and len(want) > 300


def test_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, None), (4, ""), (7, " \n"), (9, base), (8, base.upper()), (8, base.upper()), (10, base + " more"), (3, "one two"), (None, base)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, fp int, component string")
    got = near_duplicates(docs, 4, 4).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id) for r in got} == {(5, 4), (4, 4), (7, 4), (9, 8), (8, 8), (10, 8), (3, 3), (None, 8)}
    assert near_duplicates(docs.limit(0), 4, 4).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table_equals_all_pairs(spark, data_root, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()}
    rows = jobs.near_duplicate_documents(spark, f"{data_root}/{folder}").collect()
    fps = {i: plain_fingerprint(t) if len(t or "") < 3000 else fingerprint(t, 4) % 2**64 for i, t in texts.items()}
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == fps
    assert {r.doc_id: r.component_id for r in rows} == components(fps)
