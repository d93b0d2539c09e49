-- Every logged category creation: accepted when well formed with a name of 1 to 100 characters.
WITH r AS (SELECT DISTINCT seq, method, split_part(path, '?', 1) AS p, body FROM api_requests WHERE method = 'POST'),
     c AS (SELECT seq, body,
                  CASE WHEN body IS NULL OR body = '' OR NOT json_valid(body) THEN false
                       WHEN json_type(body) <> 'OBJECT' THEN false
                       ELSE coalesce(json_type(body, '$.name'), 'NULL') IN ('VARCHAR', 'NULL') END AS wf
           FROM r WHERE p = '/admin/category'),
     n AS (SELECT seq, wf, CASE WHEN wf THEN json_extract_string(body, '$.name') END AS name FROM c)
SELECT seq, wf AND coalesce(name, '') <> '' AND length(name) <= 100 AS accepted, name FROM n
