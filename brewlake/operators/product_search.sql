-- Products whose name or category name contains 'latte' (case ignored), dearest first.
WITH cat AS (SELECT DISTINCT id, name FROM lookups WHERE kind = 'category'),
     floor_price AS (SELECT product_id, min(price) AS size_min FROM product_links WHERE kind = 'size' GROUP BY product_id),
     hits AS (
       SELECT p.id, p.name, coalesce(f.size_min, p.price) AS min_price, coalesce(c.name, '') AS category
       FROM products p
       LEFT JOIN cat c ON c.id = p.category_id
       LEFT JOIN floor_price f ON f.product_id = p.id
       WHERE contains(lower(p.name), 'latte') OR contains(lower(coalesce(c.name, '')), 'latte'))
SELECT id, name, min_price, category,
       row_number() OVER (ORDER BY min_price DESC NULLS FIRST, id) AS position,
       (row_number() OVER (ORDER BY min_price DESC NULLS FIRST, id) - 1) // 10 + 1 AS page
FROM hits
