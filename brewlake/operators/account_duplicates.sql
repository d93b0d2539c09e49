-- Emails that differ only in letter case or surrounding white space.
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, count(*) AS users, list_sort(list(id)) AS user_ids,
       min(id) AS first_user_id
FROM users WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
