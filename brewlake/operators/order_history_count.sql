-- Per user: orders the default history filter selects, with or without items.
WITH m AS (SELECT users_id, month(max(order_date)) AS m FROM shop_orders WHERE users_id IS NOT NULL GROUP BY users_id),
     n AS (SELECT o.users_id, count(*) AS n FROM shop_orders o JOIN m ON m.users_id = o.users_id
           WHERE o.shipping_id = 3 AND month(o.order_date) = m.m GROUP BY o.users_id)
SELECT u.id AS users_id, coalesce(n.n, 0)::BIGINT AS total_items, (coalesce(n.n, 0) + 3) // 4 AS total_page
FROM users u LEFT JOIN n ON n.users_id = u.id
