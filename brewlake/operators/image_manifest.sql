-- Every logged image upload classified by file extension; accepted admin profile uploads get a stored name.
WITH r AS (SELECT DISTINCT seq, ts, method, split_part(path, '?', 1) AS p, user_id, body FROM api_requests WHERE method = 'POST'),
     u AS (SELECT seq, ts, 'POST /admin/product/:id/pictures' AS route,
                  regexp_extract(p, '^/admin/product/([^/]+)/pictures$', 1) AS raw_id, NULL::BIGINT AS uid, body
           FROM r WHERE regexp_matches(p, '^/admin/product/[^/]+/pictures$')
           UNION ALL
           SELECT seq, ts, 'POST /user/profile/upload', NULL, user_id, body FROM r WHERE p = '/user/profile/upload'
           UNION ALL
           SELECT seq, ts, 'POST /admin/user/:id/profile/upload',
                  regexp_extract(p, '^/admin/user/([^/]+)/profile/upload$', 1), NULL, body
           FROM r WHERE regexp_matches(p, '^/admin/user/[^/]+/profile/upload$')),
     ok AS (SELECT *, CASE WHEN route = 'POST /user/profile/upload' THEN uid ELSE try_cast(raw_id AS BIGINT) END AS target_id,
                   json_extract_string(body, '$.filename') AS filename
            FROM u
            WHERE (route = 'POST /user/profile/upload' OR regexp_matches(raw_id, '^[+-]?[0-9]+$'))
              AND body IS NOT NULL AND body <> '' AND json_valid(body) AND json_type(body) = 'OBJECT'
              AND coalesce(json_type(body, '$.filename'), 'NULL') IN ('VARCHAR', 'NULL')
              AND coalesce(json_type(body, '$.bytes'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')),
     f AS (SELECT *, lower(regexp_extract(filename, '(\.[^.]*)$', 1)) AS ext FROM ok WHERE filename IS NOT NULL)
SELECT seq, route, target_id, filename, ext, ext IN ('.jpg', '.jpeg', '.png') AS accepted,
       CASE WHEN ext IN ('.jpg', '.jpeg', '.png') AND route = 'POST /admin/user/:id/profile/upload'
            THEN target_id::VARCHAR || '-' || floor(epoch_us(ts) / 1000000)::BIGINT::VARCHAR || ext END AS stored_name
FROM f
