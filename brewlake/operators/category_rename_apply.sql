-- Every category after the last valid logged rename per category.
WITH r AS (SELECT DISTINCT seq, ts, method, split_part(path, '?', 1) AS p, body FROM api_requests WHERE method = 'PUT'),
     c AS (SELECT seq, ts, try_cast(regexp_extract(p, '^/admin/category/([+-]?[0-9]+)$', 1) AS BIGINT) AS cid,
                  json_extract_string(body, '$.name') AS name
           FROM r
           WHERE regexp_matches(p, '^/admin/category/[+-]?[0-9]+$')
             AND body IS NOT NULL AND body <> '' AND json_valid(body) AND json_type(body) = 'OBJECT'
             AND coalesce(json_type(body, '$.name'), 'NULL') IN ('VARCHAR', 'NULL')),
     v AS (SELECT * FROM c WHERE coalesce(name, '') <> '' AND length(name) <= 100
                             AND cid IN (SELECT id FROM lookups WHERE kind = 'category')),
     w AS (SELECT cid, arg_max(name, seq) AS name, arg_max(ts, seq) AS ts FROM v GROUP BY cid)
SELECT l.id, CASE WHEN w.cid IS NOT NULL THEN w.name ELSE l.name END AS name, coalesce(w.ts, l.updated_at) AS updated_at
FROM lookups l LEFT JOIN w ON w.cid = l.id WHERE l.kind = 'category'
