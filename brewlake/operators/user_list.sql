-- Users with a profile, newest id first, pages of 10.
WITH r AS (SELECT u.id, p.id AS profile_id, u.email, u.role, p.username, p.phone, p.address,
                  coalesce(p.profile_picture, '') AS profile_picture,
                  row_number() OVER (ORDER BY u.id DESC, p.id) AS position
           FROM users u JOIN profile p ON p.users_id = u.id)
SELECT *, (position - 1) // 10 + 1 AS page FROM r
