-- Cart lines left after every logged removal of a line in the requester's only cart.
WITH r AS (SELECT DISTINCT seq, user_id, split_part(path, '?', 1) AS p FROM api_requests
           WHERE method = 'DELETE' AND user_id IS NOT NULL),
     d AS (SELECT user_id, try_cast(regexp_extract(p, '^/cart/delete/([+-]?[0-9]+)$', 1) AS BIGINT) AS item_id
           FROM r WHERE regexp_matches(p, '^/cart/delete/[+-]?[0-9]+$')),
     one AS (SELECT user_id, min(id) AS cart_id FROM cart GROUP BY user_id HAVING count(*) = 1),
     gone AS (SELECT DISTINCT d.item_id, one.cart_id FROM d JOIN one ON one.user_id = d.user_id WHERE d.item_id IS NOT NULL)
SELECT ci.id, ci.cart_id, ci.product_id, ci.variant_id, ci.size_id, ci.qty FROM cart_items ci
WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.item_id = ci.id AND g.cart_id = ci.cart_id)
