-- Every cart owner's checkout total at 2025-12-31 12:00 with discount fan-out.
WITH lines AS (
  SELECT c.user_id, ci.qty, CASE WHEN sl.id IS NOT NULL THEN sl.price ELSE p.price END AS base_price, ci.product_id
  FROM cart_items ci
  JOIN (SELECT DISTINCT id, user_id FROM cart) c ON c.id = ci.cart_id
  JOIN products p ON p.id = ci.product_id
  LEFT JOIN (SELECT DISTINCT id, price FROM product_links WHERE kind = 'size') sl ON sl.id = ci.size_id),
 rows_ AS (
  SELECT l.*, d.percent_discount AS pct,
         coalesce(d.id IS NOT NULL AND d.start_at <= TIMESTAMP '2025-12-31 12:00:00'
                  AND TIMESTAMP '2025-12-31 12:00:00' <= d.end_at, false) AS applied
  FROM lines l
  LEFT JOIN (SELECT product_id, ref_id FROM product_links WHERE kind = 'discount') dl ON dl.product_id = l.product_id
  LEFT JOIN (SELECT DISTINCT id, start_at, end_at, percent_discount FROM promotions WHERE kind = 'discount') d ON d.id = dl.ref_id),
 t AS (SELECT user_id,
              sum(CASE WHEN applied AND pct IS NULL THEN NULL
                       WHEN applied THEN base_price * (100 - pct::DECIMAL(5,2)) * 0.01 * qty
                       ELSE base_price * qty END) AS total
       FROM rows_ GROUP BY user_id)
SELECT o.user_id, coalesce(t.total, 0)::DECIMAL(30,6) AS cart_total
FROM (SELECT DISTINCT user_id FROM cart) o LEFT JOIN t ON t.user_id = o.user_id
