-- Favourite products, newest first, pages of 4, priced at the size-price floor or 0.
WITH cat AS (SELECT DISTINCT id, name FROM lookups WHERE kind = 'category'),
     floor_price AS (SELECT product_id, min(price) AS size_min FROM product_links WHERE kind = 'size' GROUP BY product_id),
     imgs AS (SELECT product_id, list_sort(list_distinct(list(image))) AS images
              FROM product_img WHERE image IS NOT NULL GROUP BY product_id),
     fav AS (SELECT p.id, p.name, p.description, coalesce(c.name, '') AS category,
                    coalesce(i.images, []::VARCHAR[]) AS images,
                    coalesce(f.size_min, 0)::DECIMAL(10,2) AS min_price,
                    row_number() OVER (ORDER BY p.created_at DESC NULLS FIRST, p.id) AS position
             FROM products p
             LEFT JOIN cat c ON c.id = p.category_id
             LEFT JOIN floor_price f ON f.product_id = p.id
             LEFT JOIN imgs i ON i.product_id = p.id
             WHERE p.is_favorite)
SELECT id, name, description, category, images, min_price, position, (position - 1) // 4 + 1 AS page FROM fav
