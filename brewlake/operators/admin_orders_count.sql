-- All orders and pages of 10.
SELECT count(*) AS total_items, (count(*) + 9) // 10 AS total_page FROM shop_orders
