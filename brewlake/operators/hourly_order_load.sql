-- Orders, lines and units by weekday (1 = Monday) and hour of day.
WITH per AS (SELECT order_id, count(*) AS n, sum(qty) AS u FROM order_items GROUP BY order_id)
SELECT isodow(o.order_date)::INTEGER AS weekday, hour(o.order_date)::INTEGER AS hour, count(*) AS orders,
       coalesce(sum(per.n), 0)::BIGINT AS lines, coalesce(sum(per.u), 0)::BIGINT AS units,
       coalesce(sum(per.n), 0)::DOUBLE / count(*) AS avg_lines
FROM shop_orders o LEFT JOIN per ON per.order_id = o.id
WHERE o.order_date IS NOT NULL
GROUP BY ALL
