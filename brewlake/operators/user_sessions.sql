-- Sessions of signed-in users: a gap of more than 30 minutes starts a new one.
WITH r AS (SELECT DISTINCT seq, ts, method, split_part(path, '?', 1) AS p, user_id FROM api_requests WHERE user_id IS NOT NULL),
     o AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS prev FROM r),
     s AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END AS st FROM o),
     g AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(*) FILTER (WHERE method = 'POST' AND p = '/cart') AS cart_adds,
       count(*) FILTER (WHERE method = 'POST' AND p = '/user/order') AS checkouts,
       count(*) FILTER (WHERE method = 'GET' AND p = '/products') AS searches
FROM g GROUP BY user_id, sid
