-- Products whose December 2025 units exceed their stock on hand.
WITH u AS (SELECT oi.product_id, sum(oi.qty) AS u FROM order_items oi JOIN shop_orders o ON o.id = oi.order_id
           WHERE o.order_date >= TIMESTAMP '2025-12-01' AND o.order_date < TIMESTAMP '2026-01-01' GROUP BY 1)
SELECT p.id AS product_id, p.name, p.stock, coalesce(u.u, 0)::BIGINT AS units,
       (coalesce(u.u, 0) - coalesce(p.stock, 0))::BIGINT AS gap
FROM products p LEFT JOIN u ON u.product_id = p.id
WHERE coalesce(u.u, 0) > coalesce(p.stock, 0)
