-- Carts untouched since before 2025-12-01 whose owner ordered nothing after the last touch.
WITH sp AS (SELECT product_id, ref_id AS size_id, arg_min_null(price, id) AS price FROM product_links WHERE kind = 'size' GROUP BY ALL),
     per AS (SELECT ci.cart_id, count(*) AS lines, sum(ci.qty)::BIGINT AS units,
                    coalesce(sum(CASE WHEN p.id IS NOT NULL THEN coalesce(sp.price, p.price) * ci.qty END), 0)::DECIMAL(30,2) AS value,
                    max(ci.updated_at) AS last_activity
             FROM cart_items ci LEFT JOIN products p ON p.id = ci.product_id
             LEFT JOIN sp ON sp.product_id = ci.product_id AND sp.size_id = ci.size_id
             GROUP BY ci.cart_id)
SELECT per.cart_id, c.user_id, per.lines, per.units, per.value, per.last_activity
FROM per JOIN (SELECT DISTINCT id, user_id FROM cart) c ON c.id = per.cart_id
WHERE per.last_activity < TIMESTAMP '2025-12-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.users_id = c.user_id AND o.order_date > per.last_activity)
