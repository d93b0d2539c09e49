-- Per discount campaign: stored lines of linked products inside and outside its period.
WITH camp AS (SELECT DISTINCT id, start_at, end_at FROM promotions
              WHERE kind = 'discount' AND start_at IS NOT NULL AND end_at IS NOT NULL),
     lk AS (SELECT DISTINCT product_id, ref_id FROM product_links WHERE kind = 'discount')
SELECT c.id AS discount_id, (c.start_at <= o.order_date AND o.order_date <= c.end_at) AS in_period,
       count(*) AS lines, sum(oi.qty)::BIGINT AS units, sum(oi.subtotal)::DECIMAL(20,2) AS revenue,
       count(*) FILTER (WHERE oi.discount_percent > 0) AS discounted_lines,
       sum((oi.base_price - oi.discount_price) * oi.qty)::DECIMAL(24,2) AS given
FROM order_items oi JOIN shop_orders o ON o.id = oi.order_id
JOIN lk ON lk.product_id = oi.product_id JOIN camp c ON c.id = lk.ref_id
WHERE o.order_date IS NOT NULL
GROUP BY ALL
