-- Every order's status after the last valid logged status change per order.
WITH r AS (SELECT DISTINCT seq, method, split_part(path, '?', 1) AS p, body FROM api_requests),
     c AS (SELECT seq, try_cast(regexp_extract(p, '^/admin/orders/([+-]?[0-9]+)/status$', 1) AS BIGINT) AS oid,
                  try_cast(json_extract_string(body, '$.status') AS BIGINT) AS status
           FROM r
           WHERE method = 'PUT' AND regexp_matches(p, '^/admin/orders/[+-]?[0-9]+/status$')
             AND body IS NOT NULL AND body <> '' AND json_valid(body) AND json_type(body) = 'OBJECT'
             AND coalesce(json_type(body, '$.status'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')),
     w AS (SELECT oid, arg_max(status, seq) AS status FROM c
           WHERE status IN (SELECT id FROM lookups WHERE kind = 'status') GROUP BY oid)
SELECT o.id, coalesce(w.status, o.shipping_id) AS shipping_id FROM shop_orders o LEFT JOIN w ON w.oid = o.id
