-- Daily orders and revenue with trailing 7- and 28-day sums over calendar days.
WITH d AS (SELECT order_date::DATE AS day, count(*) AS orders, sum(coalesce(total, 0)) AS revenue
           FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1),
     cal AS (SELECT unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY))::DATE AS day),
     f AS (SELECT cal.day, coalesce(d.orders, 0)::BIGINT AS orders, coalesce(d.revenue, 0)::DECIMAL(20,2) AS revenue
           FROM cal LEFT JOIN d ON d.day = cal.day)
SELECT day, orders, revenue,
       sum(orders) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)::BIGINT AS orders_7d,
       sum(revenue) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)::DECIMAL(22,2) AS revenue_7d,
       sum(revenue) OVER (ORDER BY day RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)::DECIMAL(22,2) AS revenue_28d
FROM f
