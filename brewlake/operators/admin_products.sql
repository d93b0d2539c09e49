-- Admin product table: first image, base price, size and method names, newest first, pages of 5.
WITH siz AS (SELECT DISTINCT id, name FROM lookups WHERE kind = 'size'),
     met AS (SELECT DISTINCT id, name FROM lookups WHERE kind = 'method'),
     first_img AS (SELECT product_id, arg_min_null(image, id) AS image FROM product_img GROUP BY product_id),
     snames AS (SELECT l.product_id, array_to_string(list_sort(list_distinct(list(s.name))), ', ') AS sizes
                FROM product_links l JOIN siz s ON s.id = l.ref_id WHERE l.kind = 'size' GROUP BY l.product_id),
     mnames AS (SELECT l.product_id, array_to_string(list_sort(list_distinct(list(m.name))), ', ') AS methods
                FROM product_links l JOIN met m ON m.id = l.ref_id WHERE l.kind = 'method' GROUP BY l.product_id),
     rows_ AS (SELECT p.id, coalesce(fi.image, '') AS image, p.name, p.description,
                      coalesce(p.price, 0)::DECIMAL(10,2) AS price,
                      coalesce(s.sizes, '') AS sizes, coalesce(m.methods, '') AS methods, p.stock,
                      row_number() OVER (ORDER BY p.created_at DESC NULLS FIRST, p.id) AS position
               FROM products p
               LEFT JOIN first_img fi ON fi.product_id = p.id
               LEFT JOIN snames s ON s.product_id = p.id
               LEFT JOIN mnames m ON m.product_id = p.id)
SELECT *, (position - 1) // 5 + 1 AS page FROM rows_
