-- Every logged product deletion: absent, blocked by a discount or promo link, or deleted with its cascade counts.
WITH r AS (SELECT DISTINCT seq, method, split_part(path, '?', 1) AS p FROM api_requests WHERE method = 'DELETE'),
     d AS (SELECT seq, try_cast(regexp_extract(p, '^/admin/product/([+-]?[0-9]+)$', 1) AS BIGINT) AS product_id
           FROM r WHERE regexp_matches(p, '^/admin/product/[+-]?[0-9]+$')),
     v AS (SELECT * FROM d WHERE product_id IS NOT NULL),
     f AS (SELECT product_id, min(seq) AS first_seq FROM v GROUP BY product_id),
     j AS (SELECT v.seq, v.product_id,
                  CASE WHEN v.product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL) THEN 'absent'
                       WHEN v.product_id IN (SELECT product_id FROM product_links
                                             WHERE kind IN ('discount', 'promo') AND product_id IS NOT NULL) THEN 'blocked'
                       WHEN v.seq = f.first_seq THEN 'deleted'
                       ELSE 'absent' END AS outcome
           FROM v JOIN f ON f.product_id = v.product_id)
SELECT j.seq, j.product_id, j.outcome,
       CASE WHEN j.outcome = 'deleted' THEN (SELECT count(*) FROM product_img i WHERE i.product_id = j.product_id) ELSE 0 END AS images_removed,
       CASE WHEN j.outcome = 'deleted' THEN (SELECT count(*) FROM product_links l
                                            WHERE l.product_id = j.product_id AND l.kind IN ('size', 'variant', 'method')) ELSE 0 END AS links_removed,
       CASE WHEN j.outcome = 'deleted' THEN (SELECT count(*) FROM cart_items c WHERE c.product_id = j.product_id) ELSE 0 END AS cart_lines_removed,
       CASE WHEN j.outcome = 'deleted' THEN (SELECT count(*) FROM order_items o WHERE o.product_id = j.product_id) ELSE 0 END AS order_lines_removed
FROM j
