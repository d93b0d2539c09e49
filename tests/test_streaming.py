"""Streaming jobs, stopped half-way and resumed, end where the batch jobs end."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from brewlake.sources import requests as rq
from brewlake.sources.tables import Shop
from brewlake.streaming import stuck_orders


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def resumed(data_root):
    """Runs a stream over the first half of the small request log, then anew over both halves."""
    table = pq.read_table(os.path.join(data_root, "sf0.001", "api_requests.parquet")).sort_by("seq")
    half = table.num_rows // 2
    root = tempfile.mkdtemp(prefix="stream-run-", dir="/tmp")
    source, *work = (os.path.join(root, name) for name in ("log", "out", "checkpoint"))
    os.mkdir(source)

    def run(job):
        pq.write_table(table.slice(0, half), os.path.join(source, "part-0.parquet"))
        job(source, *work)
        pq.write_table(table.slice(half), os.path.join(source, "part-1.parquet"))
        return job(source, *work)

    return run


@pytest.fixture
def folder():
    return os.path.join(tempfile.mkdtemp(prefix="stream-batch-", dir="/tmp"), "whole")


def test_stuck_orders(spark, small, resumed):
    s = Shop(spark, small)
    got = resumed(lambda source, out, checkpoint: stuck_orders.stuck_order_stream(spark, source, s.shop_orders, s.lookups, out, checkpoint))

    statuses = {x.id for x in s.lookups.where("kind = 'status'").collect()}
    entered = {x.id: {x.order_date: (-1, x.shipping_id)} for x in s.shop_orders.where("order_date IS NOT NULL").collect()}
    placed = {order: min(times) for order, times in entered.items()}
    for x in rq.feed(s.api_requests, rq.ORDER_STATUS).collect():
        if x.status in statuses and x.path_id in entered and x.ts > placed[x.path_id]:
            times = entered[x.path_id]
            times[x.ts] = max(times.get(x.ts, (-1, None)), (x.seq, x.status))
    now, week = s.api_requests.agg(F.max("ts")).first()[0], dt.timedelta(days=7)
    want = Counter()
    for order, times in entered.items():
        for since, moved in zip(sorted(times), [*sorted(times)[1:], None]):
            status = times[since][1]
            if status not in (1, 5) and (moved or now) - since > week:
                want[order, since, status, since + week, moved] += 1
    assert len(want) > 20 and any(x[4] for x in want)
    assert _rows(got) == want
