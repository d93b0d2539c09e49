-- Revenue and units per category and month, with the category's share of the month.
WITH lines AS (SELECT p.category_id, strftime(o.order_date, '%Y-%m') AS month, oi.qty, oi.subtotal
               FROM order_items oi JOIN shop_orders o ON o.id = oi.order_id JOIN products p ON p.id = oi.product_id
               WHERE oi.product_id IS NOT NULL AND o.order_date IS NOT NULL),
     g AS (SELECT category_id, month, sum(qty)::BIGINT AS units, sum(subtotal)::DECIMAL(20,2) AS revenue
           FROM lines GROUP BY ALL),
     mt AS (SELECT month, sum(subtotal) AS r FROM lines GROUP BY month)
SELECT g.category_id, g.month, c.name AS category, g.units, g.revenue,
       CASE WHEN mt.r <> 0 THEN g.revenue::DOUBLE / mt.r::DOUBLE END AS share
FROM g JOIN mt ON mt.month = g.month
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'category') c ON c.id = g.category_id
