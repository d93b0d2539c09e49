-- Per product with accepted picture uploads: its image rows before and the rows added.
WITH r AS (SELECT DISTINCT seq, method, split_part(path, '?', 1) AS p, body FROM api_requests WHERE method = 'POST'),
     u AS (SELECT seq, regexp_extract(p, '^/admin/product/([^/]+)/pictures$', 1) AS raw_id, body
           FROM r WHERE regexp_matches(p, '^/admin/product/[^/]+/pictures$')),
     ok AS (SELECT seq, try_cast(raw_id AS BIGINT) AS target_id, json_extract_string(body, '$.filename') AS filename
            FROM u
            WHERE regexp_matches(raw_id, '^[+-]?[0-9]+$')
              AND body IS NOT NULL AND body <> '' AND json_valid(body) AND json_type(body) = 'OBJECT'
              AND coalesce(json_type(body, '$.filename'), 'NULL') IN ('VARCHAR', 'NULL')
              AND coalesce(json_type(body, '$.bytes'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')),
     acc AS (SELECT * FROM ok
             WHERE filename IS NOT NULL AND lower(regexp_extract(filename, '(\.[^.]*)$', 1)) IN ('.jpg', '.jpeg', '.png')
               AND target_id IN (SELECT id FROM products WHERE id IS NOT NULL)),
     before AS (SELECT product_id, count(*) AS n FROM product_img GROUP BY product_id)
SELECT a.target_id AS product_id, coalesce(b.n, 0)::BIGINT AS images_before, count(*) AS added
FROM acc a LEFT JOIN before b ON b.product_id = a.target_id
GROUP BY a.target_id, b.n
