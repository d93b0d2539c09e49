-- Product pairs on at least five baskets, with support and lift.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL AND order_id IS NOT NULL),
     n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM b),
     s AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id),
     p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_ab
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.product_a, p.product_b, p.orders_ab, p.orders_ab / n.n AS support, p.orders_ab * n.n / (sa.c * sb.c) AS lift
FROM p, n, s sa, s sb WHERE sa.product_id = p.product_a AND sb.product_id = p.product_b
