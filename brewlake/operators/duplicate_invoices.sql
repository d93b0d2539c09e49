-- Invoice numbers shared by more than one order.
SELECT invoice, count(*) AS orders, list_sort(list(id)) AS order_ids, count(DISTINCT users_id) AS users
FROM shop_orders WHERE invoice IS NOT NULL GROUP BY invoice HAVING count(*) > 1
