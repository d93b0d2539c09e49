-- Every order-history view: one user's orders of one month number and one status, newest first.
WITH st AS (SELECT DISTINCT id, name FROM lookups WHERE kind = 'status'),
     chosen AS (SELECT o.*, month(o.order_date) AS m, st.name AS status_name
                FROM shop_orders o JOIN st ON st.id = o.shipping_id
                WHERE o.users_id IS NOT NULL AND o.order_date IS NOT NULL),
     totals AS (SELECT users_id, m, shipping_id, count(*) AS total_items FROM chosen GROUP BY ALL),
     imgs AS (SELECT oi.order_id, min(pi.image) AS image
              FROM order_items oi JOIN products p ON p.id = oi.product_id
              LEFT JOIN product_img pi ON pi.product_id = oi.product_id
              GROUP BY oi.order_id),
     listed AS (SELECT c.*, coalesce(i.image, '') AS image,
                       row_number() OVER (PARTITION BY c.users_id, c.m, c.shipping_id ORDER BY c.order_date DESC, c.id) AS position
                FROM chosen c JOIN imgs i ON i.order_id = c.id)
SELECT l.id AS order_id, users_id, m AS month, shipping_id, invoice, order_date, coalesce(total, 0)::DECIMAL(10,2) AS total,
       status_name AS status, image, position, (position - 1) // 4 + 1 AS page, total_items, (total_items + 3) // 4 AS total_page
FROM listed l JOIN totals USING (users_id, m, shipping_id)
