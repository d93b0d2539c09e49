-- Units, lines, orders and revenue per product and month from stored lines.
SELECT oi.product_id, strftime(o.order_date, '%Y-%m') AS month, count(*) AS lines, count(DISTINCT oi.order_id) AS orders,
       sum(oi.qty)::BIGINT AS units, sum(oi.subtotal)::DECIMAL(20,2) AS revenue,
       sum(oi.base_price * oi.qty)::DECIMAL(22,2) AS gross,
       (sum(oi.base_price * oi.qty) - sum(oi.subtotal))::DECIMAL(23,2) AS discount
FROM order_items oi JOIN shop_orders o ON o.id = oi.order_id
WHERE oi.product_id IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY ALL
