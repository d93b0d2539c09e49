-- Every logged category deletion: absent, blocked by a promotion link of one of its products, or deleted with counts.
WITH r AS (SELECT DISTINCT seq, method, split_part(path, '?', 1) AS p FROM api_requests WHERE method = 'DELETE'),
     d AS (SELECT seq, try_cast(regexp_extract(p, '^/admin/category/([+-]?[0-9]+)$', 1) AS BIGINT) AS category_id
           FROM r WHERE regexp_matches(p, '^/admin/category/[+-]?[0-9]+$')),
     v AS (SELECT * FROM d WHERE category_id IS NOT NULL),
     f AS (SELECT category_id, min(seq) AS first_seq FROM v GROUP BY category_id),
     blocked AS (SELECT DISTINCT p.category_id FROM products p JOIN product_links l ON l.product_id = p.id
                 WHERE l.kind IN ('discount', 'promo') AND p.category_id IS NOT NULL),
     j AS (SELECT v.seq, v.category_id,
                  CASE WHEN v.category_id NOT IN (SELECT id FROM lookups WHERE kind = 'category' AND id IS NOT NULL) THEN 'absent'
                       WHEN v.category_id IN (SELECT category_id FROM blocked) THEN 'blocked'
                       WHEN v.seq = f.first_seq THEN 'deleted'
                       ELSE 'absent' END AS outcome
           FROM v JOIN f USING (category_id))
SELECT j.seq, j.category_id, j.outcome,
       CASE WHEN j.outcome = 'deleted' THEN (SELECT count(*) FROM products p WHERE p.category_id = j.category_id) ELSE 0 END AS products_removed,
       CASE WHEN j.outcome = 'deleted' THEN (SELECT count(*) FROM order_items o JOIN products p ON p.id = o.product_id
                                            WHERE p.category_id = j.category_id) ELSE 0 END AS order_lines_removed
FROM j
