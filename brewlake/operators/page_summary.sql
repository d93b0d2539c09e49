-- Paging summary of every page of the admin order list.
WITH n AS (SELECT count(*) AS total_items, (count(*) + 9) // 10 AS total_page FROM shop_orders)
SELECT g.page, 10::BIGINT AS "limit", n.total_items, n.total_page, g.page > 1 AS has_prev,
       g.page < n.total_page AS has_next, least(10, n.total_items - (g.page - 1) * 10) AS rows_on_page
FROM n, (SELECT unnest(range(1, (SELECT total_page FROM n) + 1)) AS page) g
