-- The ten best-selling products by units in each category.
WITH u AS (SELECT oi.product_id, p.name, p.category_id, sum(oi.qty)::BIGINT AS units, sum(oi.subtotal)::DECIMAL(20,2) AS revenue
           FROM order_items oi JOIN products p ON p.id = oi.product_id GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY units DESC, product_id) AS rank FROM u)
SELECT r.category_id, c.name AS category, r.rank::INTEGER AS rank, r.product_id, r.name, r.units, r.revenue
FROM r LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'category') c ON c.id = r.category_id
WHERE r.rank <= 10
