-- Default order history: in-progress orders with an existing product, from the month of the user's latest order.
WITH m AS (SELECT users_id, month(max(order_date)) AS m FROM shop_orders WHERE users_id IS NOT NULL GROUP BY users_id),
     st AS (SELECT DISTINCT id, name FROM lookups WHERE kind = 'status'),
     chosen AS (SELECT o.* FROM shop_orders o JOIN m ON m.users_id = o.users_id
                WHERE o.shipping_id = 3 AND month(o.order_date) = m.m),
     imgs AS (SELECT oi.order_id, min(pi.image) AS image
              FROM order_items oi JOIN products p ON p.id = oi.product_id
              LEFT JOIN product_img pi ON pi.product_id = oi.product_id
              GROUP BY oi.order_id),
     rows_ AS (SELECT c.users_id, c.id AS order_id, c.invoice, c.order_date, coalesce(c.total, 0)::DECIMAL(10,2) AS total,
                      st.name AS status, coalesce(i.image, '') AS image,
                      row_number() OVER (PARTITION BY c.users_id ORDER BY c.order_date DESC NULLS FIRST, c.id) AS position
               FROM chosen c JOIN imgs i ON i.order_id = c.id LEFT JOIN st ON st.id = c.shipping_id)
SELECT *, (position - 1) // 4 + 1 AS page FROM rows_
