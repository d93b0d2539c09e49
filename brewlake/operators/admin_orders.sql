-- Every order for the admin list, newest first, pages of 10.
WITH tot AS (SELECT order_id, sum(subtotal) AS t FROM order_items GROUP BY order_id),
     rows_ AS (SELECT o.id, o.order_date, s.name AS status, coalesce(t.t, 0)::DECIMAL(20,2) AS total, o.invoice,
                      row_number() OVER (ORDER BY o.order_date DESC NULLS FIRST, o.id) AS position
               FROM shop_orders o
               LEFT JOIN tot t ON t.order_id = o.id
               LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'status') s ON s.id = o.shipping_id)
SELECT *, (position - 1) // 10 + 1 AS page FROM rows_
