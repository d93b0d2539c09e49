-- Each well-formed login, forgot-password or reset request with the user whose email matches exactly.
WITH r AS (SELECT DISTINCT seq, method, split_part(path, '?', 1) AS p, body FROM api_requests),
     l AS (SELECT seq, json_extract_string(body, '$.email') AS email FROM r
           WHERE method = 'POST' AND p IN ('/auth/login', '/auth/forgot-password', '/auth/reset-password')
             AND body IS NOT NULL AND body <> '' AND json_valid(body) AND json_type(body) = 'OBJECT'
             AND coalesce(json_type(body, '$.email'), 'NULL') IN ('VARCHAR', 'NULL')
             AND coalesce(json_type(body, '$.password'), 'NULL') IN ('VARCHAR', 'NULL'))
SELECT l.seq, l.email, u.id AS user_id, u.role FROM l LEFT JOIN users u ON u.email = l.email
