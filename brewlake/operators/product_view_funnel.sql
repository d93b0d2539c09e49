-- Per viewed product: views, viewers, cart adds, and viewers who added it at or after their first view.
WITH r AS (SELECT DISTINCT seq, ts, method, split_part(path, '?', 1) AS p, user_id, body FROM api_requests),
     v AS (SELECT seq, ts, user_id, try_cast(regexp_extract(p, '^/products/([+-]?[0-9]+)$', 1) AS BIGINT) AS product_id
           FROM r WHERE method = 'GET' AND regexp_matches(p, '^/products/[+-]?[0-9]+$')),
     a0 AS (SELECT seq, ts, user_id, body FROM r
            WHERE method = 'POST' AND p = '/cart' AND body IS NOT NULL AND body <> ''
              AND json_valid(body) AND json_type(body) = 'OBJECT'),
     a AS (SELECT seq, ts, user_id, try_cast(json_extract_string(body, '$.product_id') AS BIGINT) AS product_id,
                  try_cast(json_extract_string(body, '$.quantity') AS BIGINT) AS quantity
           FROM a0
           WHERE coalesce(json_type(body, '$.user_id'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
             AND coalesce(json_type(body, '$.product_id'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
             AND coalesce(json_type(body, '$.variant_id'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
             AND coalesce(json_type(body, '$.size_id'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
             AND coalesce(json_type(body, '$.quantity'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
             AND coalesce(json_type(body, '$.subtotal'), 'NULL') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')),
     adds AS (SELECT * FROM a WHERE coalesce(quantity, 0) > 0),
     pv AS (SELECT product_id, count(*) AS views, count(DISTINCT user_id) AS viewers FROM v GROUP BY product_id),
     pa AS (SELECT product_id, count(*) AS adds FROM adds GROUP BY product_id),
     fv AS (SELECT user_id, product_id, min(ts) AS first_view FROM v WHERE user_id IS NOT NULL GROUP BY ALL),
     cv AS (SELECT fv.product_id, count(*) AS converted FROM fv
            WHERE EXISTS (SELECT 1 FROM adds d WHERE d.user_id = fv.user_id AND d.product_id = fv.product_id AND d.ts >= fv.first_view)
            GROUP BY fv.product_id)
SELECT pv.product_id, pv.views, pv.viewers, coalesce(pa.adds, 0) AS adds, coalesce(cv.converted, 0) AS converted,
       CASE WHEN pv.viewers > 0 THEN coalesce(cv.converted, 0)::DOUBLE / pv.viewers END AS conversion
FROM pv LEFT JOIN pa ON pa.product_id = pv.product_id LEFT JOIN cv ON cv.product_id = pv.product_id
