-- Per product: sizeless lines charged a base price other than today's price.
SELECT oi.product_id, p.price AS current_price, count(*) AS lines,
       count(*) FILTER (WHERE oi.base_price IS DISTINCT FROM p.price OR oi.base_price IS NULL OR p.price IS NULL) AS differing,
       min(oi.base_price) AS min_base, max(oi.base_price) AS max_base
FROM order_items oi JOIN products p ON p.id = oi.product_id
WHERE oi.size_id IS NULL
GROUP BY oi.product_id, p.price
