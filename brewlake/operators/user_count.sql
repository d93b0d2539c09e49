-- User-profile pairs of the admin list and its pages of 10.
SELECT count(*) AS total_items, (count(*) + 9) // 10 AS total_page FROM users u JOIN profile p ON p.users_id = u.id
