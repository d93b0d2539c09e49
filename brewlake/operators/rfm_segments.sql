-- Recency, frequency and spend scores 1-5 as of 2026-01-01.
WITH u AS (SELECT users_id AS user_id,
                  floor(epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(order_date)) / 86400000000)::INTEGER AS recency_days,
                  count(*) AS frequency, sum(coalesce(total, 0))::DECIMAL(20,2) AS monetary
           FROM shop_orders WHERE users_id IS NOT NULL AND order_date IS NOT NULL GROUP BY users_id),
     r AS (SELECT *, row_number() OVER (ORDER BY recency_days, user_id) AS rr,
                     row_number() OVER (ORDER BY frequency DESC, user_id) AS fr,
                     row_number() OVER (ORDER BY monetary DESC, user_id) AS mr,
                     count(*) OVER () AS n FROM u)
SELECT user_id, recency_days, frequency, monetary,
       (5 - floor((rr - 1) * 5 / n))::INTEGER AS r_score,
       (5 - floor((fr - 1) * 5 / n))::INTEGER AS f_score,
       (5 - floor((mr - 1) * 5 / n))::INTEGER AS m_score,
       concat((5 - floor((rr - 1) * 5 / n))::INTEGER, (5 - floor((fr - 1) * 5 / n))::INTEGER,
              (5 - floor((mr - 1) * 5 / n))::INTEGER) AS segment
FROM r
