-- Cart lines priced as checkout would at 2025-12-31 12:00, one row per discount link.
WITH lines AS (
  SELECT c.user_id, ci.id AS cart_item_id, ci.product_id, ci.qty,
         CASE WHEN sl.id IS NOT NULL THEN sl.price ELSE p.price END AS base_price
  FROM cart_items ci
  JOIN (SELECT DISTINCT id, user_id FROM cart) c ON c.id = ci.cart_id
  JOIN products p ON p.id = ci.product_id
  LEFT JOIN (SELECT DISTINCT id, price FROM product_links WHERE kind = 'size') sl ON sl.id = ci.size_id),
 rows_ AS (
  SELECT l.*, dl.ref_id AS discount_id, d.percent_discount AS pct,
         coalesce(d.id IS NOT NULL AND d.start_at <= TIMESTAMP '2025-12-31 12:00:00'
                  AND TIMESTAMP '2025-12-31 12:00:00' <= d.end_at, false) AS applied
  FROM lines l
  LEFT JOIN (SELECT product_id, ref_id FROM product_links WHERE kind = 'discount') dl ON dl.product_id = l.product_id
  LEFT JOIN (SELECT DISTINCT id, start_at, end_at, percent_discount FROM promotions WHERE kind = 'discount') d ON d.id = dl.ref_id),
 priced AS (
  SELECT *, CASE WHEN applied THEN (base_price * (100 - coalesce(pct, 0)::DECIMAL(5,2)) * 0.01)::DECIMAL(24,6)
                 ELSE base_price::DECIMAL(24,6) END AS unit_price
  FROM rows_)
SELECT user_id, cart_item_id, product_id, discount_id, qty, base_price, coalesce(pct, 0)::DOUBLE AS discount_percent,
       applied, unit_price, round(unit_price * qty, 2)::DECIMAL(10,2) AS subtotal
FROM priced
