-- Detail view of every product requested through GET /products/:id, with views counted per request.
WITH req AS (SELECT DISTINCT seq, path FROM api_requests WHERE method = 'GET'),
     views AS (SELECT try_cast(regexp_extract(split_part(path, '?', 1), '^/products/([+-]?[0-9]+)$', 1) AS BIGINT) AS id,
                      count(*) AS views
               FROM req WHERE regexp_matches(split_part(path, '?', 1), '^/products/[+-]?[0-9]+$') GROUP BY 1),
     cat AS (SELECT DISTINCT id, name FROM lookups WHERE kind = 'category'),
     var AS (SELECT DISTINCT id, name FROM lookups WHERE kind = 'variant'),
     siz AS (SELECT DISTINCT id, name FROM lookups WHERE kind = 'size'),
     floor_price AS (SELECT product_id, min(price) AS size_min FROM product_links WHERE kind = 'size' GROUP BY product_id),
     imgs AS (SELECT product_id, list_sort(list_distinct(list(image))) AS images
              FROM product_img WHERE image IS NOT NULL GROUP BY product_id),
     vstructs AS (SELECT product_id, list_sort(list(DISTINCT {'variant_id': variant_id, 'name': name})) AS variants
                  FROM (SELECT l.product_id, l.ref_id AS variant_id, v.name
                        FROM product_links l JOIN var v ON v.id = l.ref_id WHERE l.kind = 'variant')
                  GROUP BY product_id),
     snames AS (SELECT l.product_id, list_sort(list_distinct(list(s.name))) AS sizes
                FROM product_links l JOIN siz s ON s.id = l.ref_id WHERE l.kind = 'size' GROUP BY l.product_id)
SELECT p.id, p.name, p.description, coalesce(f.size_min, p.price) AS min_price, p.stock,
       coalesce(c.name, '') AS category, coalesce(i.images, []::VARCHAR[]) AS images,
       coalesce(s.sizes, []::VARCHAR[]) AS sizes,
       coalesce(vs.variants, []::STRUCT(variant_id BIGINT, name VARCHAR)[]) AS variants,
       w.views
FROM views w
JOIN products p ON p.id = w.id
LEFT JOIN cat c ON c.id = p.category_id
LEFT JOIN floor_price f ON f.product_id = p.id
LEFT JOIN imgs i ON i.product_id = p.id
LEFT JOIN vstructs vs ON vs.product_id = p.id
LEFT JOIN snames s ON s.product_id = p.id
