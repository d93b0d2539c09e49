"""Sales reports on rows of their own."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from brewlake.operators import reports


def test_monthly_orders_are_counted_without_a_table_of_all_orders(spark, monkeypatch):
    """Repeated lines and repeated orders count as one order; no aggregate is keyed by order."""
    monkeypatch.setattr(reports, "TASK_LINES", 2)
    price = Decimal("2.50")
    lines = [(1, 5), (1, 5), (1, 6), (2, 5), (3, 5), (4, 5), (None, 5), (2, None), (9, 5)]
    items = spark.createDataFrame([(o, p, 2, price * 2, price) for o, p in lines], "order_id long, product_id long, qty int, subtotal decimal(10,2), base_price decimal(10,2)")
    may, june = dt.datetime(2025, 5, 31, 23), dt.datetime(2025, 6, 1)
    orders = spark.createDataFrame([(1, may), (2, may), (2, may), (3, june), (4, None)], "id long, order_date timestamp_ntz")
    sales = reports.sales_by_product_month(items, orders)
    assert {(r.product_id, r.month): (r.lines, r.orders, r.units, r.revenue) for r in sales.collect()} == {
        (5, "2025-05"): (4, 2, 8, Decimal(20)),
        (6, "2025-05"): (1, 1, 2, Decimal(5)),
        (5, "2025-06"): (1, 1, 2, Decimal(5)),
    }
    plan = sales._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("keys=[")[1].split("]")[0] for line in plan.splitlines() if "keys=[" in line]
    assert keys and not any("order_id" in k for k in keys)
