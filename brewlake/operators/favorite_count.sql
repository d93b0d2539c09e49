-- Number of favourite products and pages of 4.
WITH n AS (SELECT count(DISTINCT id) AS total_items FROM products WHERE is_favorite)
SELECT total_items, (total_items + 3) // 4 AS total_page FROM n
