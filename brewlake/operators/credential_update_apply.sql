-- Users whose stored hash a logged password reset replaces; the last reset per user wins.
WITH r AS (SELECT DISTINCT seq, method, split_part(path, '?', 1) AS p, body FROM api_requests),
     c AS (SELECT seq, json_extract_string(body, '$.email') AS email, json_extract_string(body, '$.password') AS pw FROM r
           WHERE method = 'POST' AND p = '/auth/reset-password'
             AND body IS NOT NULL AND body <> '' AND json_valid(body) AND json_type(body) = 'OBJECT'
             AND coalesce(json_type(body, '$.email'), 'NULL') IN ('VARCHAR', 'NULL')
             AND coalesce(json_type(body, '$.password'), 'NULL') IN ('VARCHAR', 'NULL'))
SELECT u.id, arg_max(c.pw, c.seq) AS password
FROM c JOIN users u ON u.email = c.email
WHERE coalesce(c.email, '') <> '' AND coalesce(c.pw, '') <> ''
GROUP BY u.id
