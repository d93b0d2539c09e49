-- Lifetime order count, spend and activity dates for every user.
WITH g AS (SELECT users_id, count(*) AS orders, sum(coalesce(total, 0)) AS spend, min(order_date) AS f,
                  max(order_date) AS l, count(*) FILTER (WHERE shipping_id = 1) AS done
           FROM shop_orders GROUP BY users_id)
SELECT u.id AS user_id, coalesce(g.orders, 0)::BIGINT AS orders, coalesce(g.spend, 0)::DECIMAL(20,2) AS spend,
       g.f AS first_order, g.l AS last_order, coalesce(g.done, 0)::BIGINT AS done_orders,
       CASE WHEN coalesce(g.orders, 0) > 0 THEN g.spend::DOUBLE / g.orders END AS avg_spend
FROM users u LEFT JOIN g ON g.users_id = u.id
