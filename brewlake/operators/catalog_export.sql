-- The written catalog equals the product cards.
WITH cat AS (SELECT DISTINCT id, name FROM lookups WHERE kind = 'category'),
     var AS (SELECT DISTINCT id, name FROM lookups WHERE kind = 'variant'),
     siz AS (SELECT DISTINCT id, name FROM lookups WHERE kind = 'size'),
     floor_price AS (SELECT product_id, min(price) AS size_min FROM product_links WHERE kind = 'size' GROUP BY product_id),
     imgs AS (SELECT product_id, list_sort(list_distinct(list(image))) AS images
              FROM product_img WHERE image IS NOT NULL GROUP BY product_id),
     vnames AS (SELECT l.product_id, list_sort(list_distinct(list(v.name))) AS variants
                FROM product_links l JOIN var v ON v.id = l.ref_id WHERE l.kind = 'variant' GROUP BY l.product_id),
     snames AS (SELECT l.product_id, list_sort(list_distinct(list(s.name))) AS sizes
                FROM product_links l JOIN siz s ON s.id = l.ref_id WHERE l.kind = 'size' GROUP BY l.product_id)
SELECT p.id, p.name, p.description, coalesce(f.size_min, p.price) AS min_price, p.stock,
       coalesce(c.name, '') AS category,
       coalesce(i.images, []::VARCHAR[]) AS images,
       coalesce(v.variants, []::VARCHAR[]) AS variants,
       coalesce(s.sizes, []::VARCHAR[]) AS sizes,
       p.created_at, p.updated_at
FROM products p
LEFT JOIN cat c ON c.id = p.category_id
LEFT JOIN floor_price f ON f.product_id = p.id
LEFT JOIN imgs i ON i.product_id = p.id
LEFT JOIN vnames v ON v.product_id = p.id
LEFT JOIN snames s ON s.product_id = p.id
