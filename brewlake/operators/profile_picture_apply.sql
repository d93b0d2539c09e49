-- Per user with accepted profile uploads and a profile: the winning upload, its time and the profiles it sets.
WITH r AS (SELECT DISTINCT seq, ts, method, split_part(path, '?', 1) AS p, user_id, body FROM api_requests WHERE method = 'POST'),
     u AS (SELECT seq, ts, 'user' AS source, user_id AS target_id, body FROM r WHERE p = '/user/profile/upload'
           UNION ALL
           SELECT seq, ts, 'admin', try_cast(regexp_extract(p, '^/admin/user/([+-]?[0-9]+)/profile/upload$', 1) AS BIGINT), body
           FROM r WHERE regexp_matches(p, '^/admin/user/[+-]?[0-9]+/profile/upload$')),
     ok AS (SELECT seq, ts, source, target_id, json_extract_string(body, '$.filename') AS filename FROM u
            WHERE body IS NOT NULL AND body <> '' AND json_valid(body) AND json_type(body) = 'OBJECT'
              AND coalesce(json_type(body, '$.filename'), 'NULL') IN ('VARCHAR', 'NULL')
              AND coalesce(json_type(body, '$.bytes'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')),
     acc AS (SELECT * FROM ok
             WHERE filename IS NOT NULL AND lower(regexp_extract(filename, '(\.[^.]*)$', 1)) IN ('.jpg', '.jpeg', '.png')
               AND target_id IS NOT NULL AND NOT (source = 'admin' AND target_id <= 0)),
     w AS (SELECT target_id, max(seq) AS seq, arg_max(ts, seq) AS updated_at FROM acc GROUP BY target_id),
     pc AS (SELECT users_id, count(*) AS profiles FROM profile WHERE users_id IS NOT NULL GROUP BY users_id)
SELECT w.target_id AS user_id, w.seq, w.updated_at, pc.profiles FROM w JOIN pc ON pc.users_id = w.target_id
