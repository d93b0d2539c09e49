-- Number of 'latte' search matches and pages of 10.
WITH cat AS (SELECT DISTINCT id, name FROM lookups WHERE kind = 'category'),
     n AS (SELECT count(*) AS total_items FROM products p LEFT JOIN cat c ON c.id = p.category_id
           WHERE contains(lower(p.name), 'latte') OR contains(lower(coalesce(c.name, '')), 'latte'))
SELECT total_items, (total_items + 9) // 10 AS total_page, (total_items + 9) // 10 > 1 AS has_next FROM n
