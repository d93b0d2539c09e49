-- For each product, the three newest other products whose category name is the same.
WITH cat AS (SELECT DISTINCT id, name FROM lookups WHERE kind = 'category'),
     floor_price AS (SELECT product_id, min(price) AS size_min FROM product_links WHERE kind = 'size' GROUP BY product_id),
     named AS (SELECT p.id, p.name, p.created_at, c.name AS category FROM products p JOIN cat c ON c.id = p.category_id
               WHERE c.name <> ''),
     pairs AS (SELECT a.id AS anchor_id, b.id AS product_id, b.name, b.category, b.created_at
               FROM named a JOIN named b ON a.category = b.category AND a.id <> b.id),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY anchor_id ORDER BY created_at DESC NULLS FIRST, product_id) AS rank
                FROM pairs)
SELECT r.anchor_id, CAST(r.rank AS INTEGER) AS rank, r.product_id, r.name, r.category,
       coalesce(f.size_min, 0)::DECIMAL(10,2) AS min_price
FROM ranked r LEFT JOIN floor_price f ON f.product_id = r.product_id
WHERE r.rank <= 3
