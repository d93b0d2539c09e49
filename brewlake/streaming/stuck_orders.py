"""Alerts for open orders whose status does not change, raised while changes stream in.

A streaming aggregation keeps every order's status changes and the latest time
in the log, which is the clock.  Each batch looks anew at two kinds of orders
only: those that just changed, and those whose waiting time ran out since the
last batch, found by the range of times in which they must have begun to wait.
It commits all alerts that such an order has by now.  A request that was logged
late can thus take an alert back, and the newest commit of an order counts.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.timeutil import ntz
from brewlake.sources import requests as rq
from brewlake.sources.tables import lookup
from brewlake.streaming import jobs

#: Completed and cancelled orders wait for nothing.
CLOSED = (1, 5)
PATIENCE = dt.timedelta(hours=168)
CHANGES = "array<struct<ts:timestamp_ntz,seq:bigint,status:bigint>>"
HISTORY = f"id bigint, changes {CHANGES}, last_ts timestamp_ntz"
ALERTS = "id bigint, alerts array<struct<since:timestamp_ntz,shipping_id:bigint,moved_at:timestamp_ntz>>"
CLOCK = "latest timestamp_ntz"


def _alerts(clock: dt.datetime, patience: dt.timedelta) -> Column:
    """The times that an order spent too long in an open status, as of ``clock``."""
    placed = F.struct(F.col("order_date").alias("ts"), F.lit(-1).cast("long").alias("seq"), F.col("shipping_id").alias("status"))
    later = F.filter(F.coalesce("changes", F.array().cast(CHANGES)), lambda c: c["ts"] > F.col("order_date"))
    events = F.array_sort(F.concat(F.array(placed), later))
    stays = F.flatten(F.transform(F.array(events), lambda all: F.transform(all, lambda e, i: F.struct(
        e["ts"].alias("since"), e["status"].alias("shipping_id"), F.get(all, i + 1)["ts"].alias("moved_at")
    ))))
    # Of changes at the same time the last counts; the others stay for no time.
    waited = lambda s: s["since"] + F.lit(patience) < F.coalesce(s["moved_at"], ntz(clock))
    return F.filter(stays, lambda s: waited(s) & ~F.coalesce(s["shipping_id"].isin(*CLOSED), F.lit(False)))


def stuck_order_stream(
    spark: SparkSession,
    source: str,
    shop_orders: DataFrame,
    lookups: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    patience: dt.timedelta = PATIENCE,
) -> DataFrame:
    """``(order_id, since, shipping_id, alert_at, moved_at)``: open orders left alone for more than ``patience``.

    An order enters its stored status at its ``order_date`` and then the status
    of each valid change at that request's own time.  It is stuck if its next
    change, or the latest time in the log, comes more than ``patience`` later.
    Orders without a date, and changes of unknown orders, raise nothing.
    """
    statuses = lookup(lookups, "status", "_s", "status").select("status", F.lit(True).alias("_ok"))
    # One reading of the log: rows that change no order only move the clock.
    log = rq.classify(jobs.request_stream(spark, source, files_per_batch))
    body = F.from_json("body", rq.BODY_SCHEMAS[rq.ORDER_STATUS])
    changes = log.withColumn("status", F.when((F.col("route") == rq.ORDER_STATUS) & ~F.col("malformed"), body["status"]))
    history = (
        changes.join(statuses, "status", "left")
        .withColumn("_change", F.when(F.col("_ok"), F.struct("ts", "seq", "status")))
        .groupBy(F.when(F.col("_ok"), F.col("path_id")).alias("id"))
        .agg(F.collect_set("_change").alias("changes"), F.max("ts").alias("last_ts"))
    )
    root = os.path.join(out_dir, "stuck_orders")
    orders = shop_orders.where(F.col("order_date").isNotNull()).select("id", "order_date", "shipping_id")

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = F.col("batch_id") < batch_id
        previous = jobs.committed_table(spark, root, "clock", CLOCK).where(before).agg(F.max("latest")).first()[0]
        clock = max(filter(None, [previous, batch.agg(F.max("last_ts")).first()[0]]), default=None)
        if clock is not None:
            changed = batch.where(F.col("id").isNotNull())
            # Whoever began to wait in this range ran out of patience since the last batch.
            due = lambda c: (F.col(c) < ntz(clock - patience)) & (F.lit(True) if previous is None else F.col(c) >= ntz(previous - patience))
            known = jobs.committed_table(spark, root, "history", HISTORY).where(before)
            waiting = orders.where(due("order_date")).select("id").unionByName(known.where(due("last_ts")).select("id"))
            looked_at = changed.select("id").unionByName(waiting).distinct()
            newest = known.unionByName(changed.withColumn("batch_id", F.lit(batch_id).cast("long")))
            newest = newest.join(looked_at, "id", "left_semi").groupBy("id").agg(F.max_by("changes", "batch_id").alias("changes"))
            found = orders.join(looked_at, "id", "left_semi").join(newest, "id", "left").select("id", _alerts(clock, patience).alias("alerts"))
            jobs.write_batch(spark, root, batch_id, {
                "history": changed, "alerts": found, "clock": spark.range(1).select(ntz(clock).alias("latest")),
            })
        batch.unpersist()

    jobs.run_to_end(history, raise_alerts, checkpoint_dir, "update")
    final = jobs.committed_table(spark, root, "alerts", ALERTS).groupBy("id").agg(F.max_by("alerts", "batch_id").alias("alerts"))
    return final.select(F.col("id").alias("order_id"), F.inline("alerts")).select(
        "order_id", "since", "shipping_id", (F.col("since") + F.lit(patience)).alias("alert_at"), "moved_at"
    )
