-- Per user changed by a valid profile update: contacts from the last valid request, password and role when sent.
WITH r AS (SELECT DISTINCT seq, method, split_part(path, '?', 1) AS p, user_id, body FROM api_requests WHERE method = 'PUT'),
     u AS (SELECT seq, 'user' AS source, user_id AS target, body FROM r WHERE p = '/user/profile/update'
           UNION ALL
           SELECT seq, 'admin', try_cast(regexp_extract(p, '^/admin/([+-]?[0-9]+)/update$', 1) AS BIGINT), body
           FROM r WHERE regexp_matches(p, '^/admin/[+-]?[0-9]+/update$')),
     v0 AS (SELECT seq, source, target,
                   coalesce(json_extract_string(body, '$.username'), '') AS username,
                   coalesce(json_extract_string(body, '$.phone'), '') AS phone,
                   coalesce(json_extract_string(body, '$.address'), '') AS address,
                   coalesce(json_extract_string(body, '$.password'), '') AS password,
                   CASE WHEN source = 'admin' THEN coalesce(json_extract_string(body, '$.role'), '') ELSE '' END AS role
            FROM u
            WHERE body IS NOT NULL AND body <> '' AND json_valid(body) AND json_type(body) = 'OBJECT'
              AND coalesce(json_type(body, '$.username'), 'NULL') IN ('VARCHAR', 'NULL')
              AND coalesce(json_type(body, '$.phone'), 'NULL') IN ('VARCHAR', 'NULL')
              AND coalesce(json_type(body, '$.address'), 'NULL') IN ('VARCHAR', 'NULL')
              AND coalesce(json_type(body, '$.password'), 'NULL') IN ('VARCHAR', 'NULL')
              AND (source = 'user' OR coalesce(json_type(body, '$.role'), 'NULL') IN ('VARCHAR', 'NULL'))),
     v AS (SELECT * FROM v0
           WHERE length(username) BETWEEN 3 AND 20 AND (phone = '' OR length(phone) BETWEEN 10 AND 15)
             AND length(address) <= 100 AND target IN (SELECT id FROM users WHERE id IS NOT NULL)),
     l AS (SELECT target, arg_max(username, seq) AS username, arg_max(phone, seq) AS phone, arg_max(address, seq) AS address
           FROM v GROUP BY target),
     pw AS (SELECT target, arg_max(password, seq) AS password FROM v WHERE password <> '' GROUP BY target),
     rl AS (SELECT target, arg_max(role, seq) AS role FROM v WHERE role <> '' GROUP BY target),
     hp AS (SELECT DISTINCT users_id FROM profile WHERE users_id IS NOT NULL)
SELECT l.target AS user_id,
       CASE WHEN hp.users_id IS NOT NULL THEN l.username END AS username,
       CASE WHEN hp.users_id IS NOT NULL THEN l.phone END AS phone,
       CASE WHEN hp.users_id IS NOT NULL THEN l.address END AS address,
       coalesce(pw.password, x.password) AS password, coalesce(rl.role, x.role) AS role
FROM l JOIN users x ON x.id = l.target
LEFT JOIN pw ON pw.target = l.target LEFT JOIN rl ON rl.target = l.target LEFT JOIN hp ON hp.users_id = l.target
