-- Orders whose stored total differs from item subtotals + stored tax + method fee.
WITH tot AS (SELECT order_id, sum(subtotal) AS t FROM order_items GROUP BY order_id),
     fee AS (SELECT DISTINCT id, additional_price FROM lookups WHERE kind = 'method'),
     c AS (SELECT o.id AS order_id, o.total, coalesce(t.t, 0)::DECIMAL(20,2) AS items_total,
                  coalesce(o.tax, 0)::DECIMAL(10,2) AS tax, coalesce(f.additional_price, 0)::DECIMAL(10,2) AS fee
           FROM shop_orders o LEFT JOIN tot t ON t.order_id = o.id LEFT JOIN fee f ON f.id = o.method_id
           WHERE o.total IS NOT NULL)
SELECT *, (total - (items_total + tax + fee))::DECIMAL(22,2) AS difference FROM c
WHERE total <> items_total + tax + fee
