-- Monthly cohorts by first order month, and users active in each later month.
WITH a AS (SELECT DISTINCT users_id, date_trunc('month', order_date)::DATE AS m FROM shop_orders
           WHERE users_id IS NOT NULL AND order_date IS NOT NULL),
     f AS (SELECT users_id, min(m) AS c FROM a GROUP BY users_id),
     s AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY c)
SELECT strftime(f.c, '%Y-%m') AS cohort, date_diff('month', f.c, a.m)::INTEGER AS age, count(*) AS active,
       s.cohort_size, count(*)::DOUBLE / s.cohort_size AS rate
FROM a JOIN f ON f.users_id = a.users_id JOIN s ON s.c = f.c
GROUP BY f.c, a.m, s.cohort_size
