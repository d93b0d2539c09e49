-- Products whose name contains 'brew' (case ignored), and pages of 5.
WITH n AS (SELECT count(*) AS total_items FROM products WHERE contains(lower(name), 'brew'))
SELECT total_items, (total_items + 4) // 5 AS total_page FROM n
