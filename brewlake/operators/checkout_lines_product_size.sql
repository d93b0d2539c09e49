-- Cart lines priced at 2025-12-31 12:00 by their own product's size price, beside the price checkout takes.
WITH own AS (
  SELECT product_id, ref_id, arg_min_null(price, id) AS price FROM product_links WHERE kind = 'size' GROUP BY product_id, ref_id),
 lines AS (
  SELECT c.user_id, ci.id AS cart_item_id, ci.product_id, ci.qty,
         CASE WHEN o.ref_id IS NOT NULL THEN o.price ELSE p.price END AS base_price,
         CASE WHEN sl.id IS NOT NULL THEN sl.price ELSE p.price END AS charged_price
  FROM cart_items ci
  JOIN (SELECT DISTINCT id, user_id FROM cart) c ON c.id = ci.cart_id
  JOIN products p ON p.id = ci.product_id
  LEFT JOIN own o ON o.product_id = ci.product_id AND o.ref_id = ci.size_id
  LEFT JOIN (SELECT DISTINCT id, price FROM product_links WHERE kind = 'size') sl ON sl.id = ci.size_id),
 rows_ AS (
  SELECT l.*, dl.ref_id AS discount_id, coalesce(d.percent_discount, 0) AS pct,
         coalesce(d.start_at <= TIMESTAMP '2025-12-31 12:00:00' AND TIMESTAMP '2025-12-31 12:00:00' <= d.end_at, false) AS applied
  FROM lines l
  LEFT JOIN (SELECT product_id, ref_id FROM product_links WHERE kind = 'discount') dl ON dl.product_id = l.product_id
  LEFT JOIN (SELECT DISTINCT id, start_at, end_at, percent_discount FROM promotions WHERE kind = 'discount') d ON d.id = dl.ref_id),
 priced AS (
  SELECT *, CASE WHEN applied THEN 100 - pct::DECIMAL(5,2) ELSE 100 END AS share FROM rows_)
SELECT user_id, cart_item_id, product_id, discount_id, qty, base_price, pct::DOUBLE AS discount_percent, applied,
       (base_price * share * 0.01)::DECIMAL(24,6) AS unit_price,
       round((base_price * share * 0.01)::DECIMAL(24,6) * qty, 2)::DECIMAL(10,2) AS subtotal,
       charged_price, round((charged_price * share * 0.01)::DECIMAL(24,6) * qty, 2)::DECIMAL(10,2) AS charged_subtotal,
       base_price IS DISTINCT FROM charged_price AS mispriced
FROM priced
