"""Requests applied to small hand-built tables: what each request does, and what is written.

All requests, people and addresses are made up for the tests; expected values
are worked out by hand.
"""

from __future__ import annotations

import json
import os

from brewlake.operators import  user_changes
from brewlake.sources import requests as rq
from brewlake.sources.tables import read_table
from tests.shop_rows import T0, table

CONTACT = {"customer_name": "Ana", "customer_phone": "0812", "customer_address": "Jl. Satu"}


def requests(spark, route, bodies, path=None):
    """A feed of one request per ``(user_id, body)``, numbered from 1."""
    method, pattern = route.split(" ")
    rows = [
        {"seq": i, "ts": T0, "method": method, "path": path or pattern, "user_id": user,
         "body": body if isinstance(body, str) else json.dumps(body)}
        for i, (user, body) in enumerate(bodies, 1)
    ]
    return rq.feed(table(spark, "api_requests", rows), route, keep_malformed=True)


def test_first_registration_of_an_email_wins(spark, tmp_path):
    users = table(spark, "users", [{"id": 4, "email": "ana@example.org", "role": "user"}])
    new = {"email": "budi@example.org", "username": "Budi", "password": "hash"}
    log = requests(spark, rq.REGISTER, [
        (None, new), (None, new), (None, new | {"email": "ana@example.org"}), (None, new | {"email": "Ana@example.org"}),
        (None, new | {"email": "budi"}), (None, {"email": "c@example.org"}), (None, new | {"email": "x" * 95 + "@a.org"}),
    ])
    got = user_changes.user_register_apply(log, users, table(spark, "profile", []), str(tmp_path / "out"))
    assert {r.seq: r.reason for r in got.collect()} == {
        1: None, 2: "email_taken", 3: "email_taken", 4: None, 5: "email", 6: "username", 7: "email_too_long",
    }
    stored = spark.read.parquet(str(tmp_path / "out" / "users.parquet")).where("id > 4").collect()
    owners = {r.users_id: r for r in spark.read.parquet(str(tmp_path / "out" / "profile.parquet")).collect()}
    assert {(r.email, r.role, owners[r.id].username, owners[r.id].address) for r in stored} == {
        ("budi@example.org", "user", "Budi", ""), ("Ana@example.org", "user", "Budi", ""),
    }
