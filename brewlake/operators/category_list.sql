-- All categories, highest id first.
SELECT id, name, row_number() OVER (ORDER BY id DESC) AS position
FROM (SELECT DISTINCT id, name FROM lookups WHERE kind = 'category')
