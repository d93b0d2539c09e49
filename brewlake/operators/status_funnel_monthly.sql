-- Orders per status per month, with the status's share of the month.
WITH g AS (SELECT strftime(order_date, '%Y-%m') AS month, shipping_id, count(*) AS orders
           FROM shop_orders WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT g.month, g.shipping_id, s.name AS status, g.orders,
       g.orders::DOUBLE / sum(g.orders) OVER (PARTITION BY g.month) AS share
FROM g LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'status') s ON s.id = g.shipping_id
