-- Orders holding copies of one cart line, with what was charged beyond the cheapest copy of each.
WITH sets AS (
  SELECT order_id, count(*) - 1 AS extra, sum(subtotal) - min(subtotal) AS over_
  FROM order_items
  WHERE product_id IS NOT NULL AND subtotal IS NOT NULL
  GROUP BY order_id, product_id, coalesce(variant_id, 0), coalesce(size_id, 0), qty, base_price
  HAVING count(*) > 1),
 per_order AS (SELECT order_id, sum(extra) AS extra_lines, sum(over_) AS overcharge FROM sets GROUP BY order_id)
SELECT o.id AS order_id, o.users_id, o.invoice, extra_lines::BIGINT AS extra_lines, overcharge,
       CASE WHEN o.tax > 0 THEN round(overcharge * 1.10, 2) ELSE overcharge END AS refund
FROM shop_orders o JOIN per_order p ON p.order_id = o.id
