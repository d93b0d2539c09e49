-- The twenty products on most order lines in each month (ties by product id).
WITH c AS (SELECT strftime(o.order_date, '%Y-%m') AS month, oi.product_id, count(*) AS lines_estimate
           FROM order_items oi JOIN shop_orders o ON o.id = oi.order_id
           WHERE oi.product_id IS NOT NULL AND o.order_date IS NOT NULL GROUP BY 1, 2)
SELECT month, product_id, lines_estimate FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY lines_estimate DESC, product_id) AS r FROM c) WHERE r <= 20
